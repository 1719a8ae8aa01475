"""Scoring texts with a hashed maximum-entropy language model and with plain word counts.

Every frequent token is a symbol of its own, the others share one by their last letters. The softmax is
factored: three steps of 16 choices each lead to one of 4096 symbols. Without further knowledge a step
follows the symbols' shares in the training corpus. Features change that: the previous word, the one
before it (a skip over the previous one) and both together, hashed with the step's place into one table
of weights, which is larger for corpora of more distinct words. What is left, the share of a token within
its symbol, comes from the token counts, so the probabilities of all tokens, unseen ones included, add up
to one.

Counts cover the whole training corpus. Those of the most frequent tokens, a fixed number, are sent to
all tasks; the long tail is looked up by a join. Training runs in all tasks at once: each makes gradient
updates on its own texts, and their weights are averaged, each by how often a task met its feature.

Every group keeps a share for unseen tokens. On a few dozen training texts these shares can cost more than
the features gain, so that plain counts give slightly better scores there.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.texts import shared, text_slices, with_text_columns, written

#: A symbol is reached in three steps of 16 choices. The first 3072 are single tokens, the others groups.
CHOICES, STEPS, SINGLE = 16, 3, 3072
SYMBOLS = CHOICES**STEPS
#: Words are told apart as features by 16-bit codes: the most frequent ones have their own, others share those from here.
SHARED_CODES = 1 << 15
CODES_PER_GROUP = SHARED_CODES // (SYMBOLS - SINGLE)
#: Rows of the table of weights; between these bounds there is one for each distinct token.
FEWEST_ROWS, MOST_ROWS = 1 << 12, 1 << 17
SENT_TOKENS = 1 << 17
COUNTED_AT_ONCE = 300_000
TOKENS_AT_ONCE = 1 << 14
#: Tokens between two changes of the weights, few enough for a small corpus to cause many.
LEARNED_AT_ONCE = 1 << 11
#: What each feature's slopes begin with, so that a feature met once or twice changes little.
DAMPING = 16.0
#: Rows of weights that are averaged together.
BLOCK = 256
#: The token at the end of every text; no word is empty.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Runs without ASCII white space, A-Z lower-cased, then the end token."""
    return [*(text or b"").lower().split(), END]


def count_tokens(texts: DataFrame, text: str = "text") -> DataFrame:
    """``token, n`` over all rows; each task adds up its own tokens first."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def report():
            columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["token", "n"])

        for batch in batches:
            for part in text_slices(batch, 0):
                for t in part.column(0).to_pylist():
                    counts.update(tokens(t))
                if len(counts) > COUNTED_AT_ONCE:
                    yield report()
                    counts.clear()
        yield report()

    counted = texts.select(F.col(text).cast("binary")).mapInArrow(count, "token binary, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


def group_symbol(token: bytes) -> int:
    """The symbol that tokens with the same last two bytes share."""
    return SINGLE + zlib.crc32(token[-2:]) % (SYMBOLS - SINGLE)


def shared_code(token: bytes) -> int:
    """The code of a less frequent word; it tells the word's group, too."""
    return SHARED_CODES + (group_symbol(token) - SINGLE) * CODES_PER_GROUP + zlib.crc32(token) % CODES_PER_GROUP


@dataclass
class Vocabulary:
    """Counts and codes of the most frequent tokens, the symbol of every code, and every symbol's total.

    A symbol's total is what its tokens' shares refer to: their counts, one more for each of them, and in
    groups one for all unseen tokens. That of a symbol without tokens is next to nothing.
    """

    total: int
    distinct: int
    places: dict[bytes, int]
    counts: np.ndarray
    codes: np.ndarray
    symbols: np.ndarray
    symbol_totals: np.ndarray

    def encode(self, text: bytes | None) -> tuple:
        """Number of tokens, how many of them are frequent, the sum of their log10(count + 1), codes, other tokens, times."""
        found = tokens(text)
        at = np.fromiter(map(self.places.get, found, repeat(-1)), np.int32, len(found))
        rare = at < 0
        codes = self.codes[at]
        others = [found[i] for i in np.flatnonzero(rare)]
        codes[rare] = [shared_code(t) for t in others]
        logs = np.log10(self.counts[at] + 1.0)
        logs[rare] = 0
        times = Counter(others)
        return len(found), int((~rare).sum()), float(logs.sum()), codes.tobytes(), list(times), list(times.values())


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Read totals and the most frequent tokens from a table of counts.

    A histogram of the counts gives the least count that lets at most ``SENT_TOKENS`` tokens through,
    so only those leave the executors.
    """
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    fitting = [r["level"] for r, n in zip(levels, accumulate(r["count"] for r in levels)) if n <= SENT_TOKENS]
    top = counts.where(level >= (fitting[-1] if fitting else 1 << 30)).toPandas()
    top = top.sort_values(["n", "token"], ascending=[False, True], ignore_index=True)
    words = [bytes(t) for t in top["token"]]
    numbers = top["n"].to_numpy(np.int64) if len(top) else np.zeros(1, np.int64)
    codes = np.array([i if i < SHARED_CODES else shared_code(t) for i, t in enumerate(words)] or [0], np.uint16)
    symbols = np.concatenate([np.arange(SHARED_CODES), SINGLE + np.arange(SHARED_CODES) // CODES_PER_GROUP])
    symbols[SINGLE : min(len(words), SHARED_CODES)] = [group_symbol(t) for t in words[SINGLE:SHARED_CODES]]
    symbols[len(words) : SHARED_CODES] = 0  # no word has these codes

    symbol = F.crc32(F.substring("token", -2, 2)) % (SYMBOLS - SINGLE) + SINGLE
    totals = np.full(SYMBOLS, 1e-6)
    totals[SINGLE:] = 1
    for row in counts.groupBy(symbol.alias("symbol")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        totals[row["symbol"]] += row["n"]
    for i, (word, n) in enumerate(zip(words[:SINGLE], numbers)):
        totals[group_symbol(word)] -= n + 1
        totals[i] = n + 1
    return Vocabulary(int(total), int(distinct), {w: i for i, w in enumerate(words)}, numbers, codes, symbols.astype(np.uint16), totals)


class Model:
    """Weights of hashed features, one row for each with a weight for every choice of a step."""

    def __init__(self, symbols: np.ndarray, totals: np.ndarray, rows: int):
        self.symbols, self.rows = symbols, rows
        self.weights = np.zeros((rows, CHOICES), np.float32)
        self.slopes = np.full(rows, DAMPING, np.float32)
        self.met = np.zeros(rows, np.float32)
        # The last digit of a symbol's number is chosen first, so the most frequent words are spread evenly.
        shares = totals.reshape((CHOICES,) * STEPS).transpose()
        sums = [shares.sum(axis=tuple(range(step + 1, STEPS))).reshape(-1, CHOICES) for step in range(STEPS)]
        self.known = [np.log(x / x.sum(1, keepdims=True)).astype(np.float32) for x in sums]

    def features(self, codes: np.ndarray, ends: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        """For each step where it starts from, what it should choose, and the rows of its features.

        ``ends`` has the places of end tokens: what stands before a text's start is the end of another.
        """
        words = codes.astype(np.uint32) + np.uint32(1)
        before = np.concatenate([words[ends[-1:]], words[:-1]])
        skip = np.concatenate([words[ends[-1:]], before[:-1]])
        skip[ends[:-1] + 1] = words[ends[-1]]  # no text sees words of the one before it
        symbol = self.symbols[codes].astype(np.uint32)
        place, steps = np.zeros_like(symbol), []
        previous, skipped = before * np.uint32(0x9E3779B1), skip * np.uint32(0x85EBCA77)
        for step in range(STEPS):
            symbol, choice = np.divmod(symbol, np.uint32(CHOICES))
            own = (place + np.uint32(1 + 512 * step)) * np.uint32(0xC2B2AE3D)
            # The words further back help to choose the first steps; few texts tell more about the last.
            hashed = [previous + own, (skipped ^ own) + own, (previous ^ skipped) * np.uint32(0x27D4EB2F) + own][: STEPS - step]
            steps.append((place, choice, [self._row(h) for h in hashed]))
            place = place * np.uint32(CHOICES) + choice
        return steps

    def _row(self, hashed: np.ndarray) -> np.ndarray:
        mixed = (hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        return (mixed >> np.uint32(12)) & np.uint32(self.rows - 1)

    def log_probabilities(self, codes: np.ndarray, ends: np.ndarray, learn: float = 0.0) -> np.ndarray:
        """Natural log of the probability of each token's symbol; with ``learn`` the weights then take a step (Adagrad)."""
        result, each = np.zeros(len(codes), np.float32), np.arange(len(codes))
        for known, (place, choice, rows) in zip(self.known, self.features(codes, ends)):
            scores = known.take(place, 0)
            for r in rows:
                scores += self.weights.take(r, 0)
            np.clip(scores, -80, 80, out=scores)  # so that no exponential overflows
            shares = np.exp(scores)
            sums = shares @ np.ones(CHOICES, np.float32)
            result += scores[each, choice] - np.log(sums)
            if learn:
                shares *= (-1 / sums)[:, None]
                shares[each, choice] += 1
                for r in rows:
                    self._step(r, shares, learn)
        return result

    def _step(self, rows: np.ndarray, slope: np.ndarray, rate: float) -> None:
        """Sum the slopes of each row, then change its weights."""
        ordered = np.sort(rows.astype(np.int64) << 32 | np.arange(len(rows)))
        rows = ordered >> 32
        starts = np.flatnonzero(np.diff(rows, prepend=-1))
        times = np.diff(starts, append=len(rows)).astype(np.float32)
        summed = np.add.reduceat(slope.take(ordered & 0xFFFFFFFF, 0), starts, axis=0) / np.sqrt(times)[:, None]
        own = rows[starts]
        self.met[own] += times
        self.slopes[own] += np.einsum("ij,ij->i", summed, summed)
        self.weights[own] += summed * (rate / np.sqrt(self.slopes[own]))[:, None]


def text_batches(codes: Iterable[bytes], size: int = TOKENS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join the codes of texts to runs of ``size`` or a little more; also the place of each text's last one."""
    held, count = [], 0
    for one in codes:
        held.append(one)
        count += len(one) // 2
        if count >= size:
            yield np.frombuffer(b"".join(held), np.uint16), np.cumsum([len(x) // 2 for x in held]) - 1
            held, count = [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint16), np.cumsum([len(x) // 2 for x in held]) - 1


def train(spark: SparkSession, encoded: DataFrame, known: Vocabulary, rate: float = 1.5) -> Model:
    """One pass of updates over the ``codes`` of all rows in every task, then the mean of the tasks' weights.

    A feature's weights count by how often a task met it. They are averaged in blocks, by groups of tasks
    first, so no step holds more than a few thousand of them.
    """
    rows = min(MOST_ROWS, max(FEWEST_ROWS, 1 << known.distinct.bit_length()))
    load = shared(spark, (known.symbols, known.symbol_totals, rows))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*load())
        for batch in batches:
            for codes, ends in text_batches(batch.column(0).to_pylist(), LEARNED_AT_ONCE):
                model.log_probabilities(codes, ends, rate)
        if model.met.any():
            task, n = TaskContext.get().partitionId() // 64, rows // BLOCK
            columns = [pa.array(range(n), pa.int32()), pa.array([task] * n, pa.int32())]
            columns += [pa.array(list(model.met.reshape(n, -1))), pa.array(list(model.weights.reshape(n, -1)))]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "tasks", "met", "weights"])

    def mean(found: pd.DataFrame) -> pd.DataFrame:
        met = sum(found["met"])
        weights = sum(w.reshape(BLOCK, CHOICES) * m[:, None] for w, m in zip(found["weights"], found["met"]))
        weights = (weights / np.maximum(met, 1)[:, None]).astype(np.float32).ravel()
        return pd.DataFrame({"block": found["block"][:1], "tasks": found["tasks"][:1], "met": [met], "weights": [weights]})

    schema = "block int, tasks int, met array<float>, weights array<float>"
    learned = encoded.select("codes").mapInArrow(learn, schema)
    averaged = learned.groupBy("block", "tasks").applyInPandas(mean, schema).groupBy("block").applyInPandas(mean, schema)
    model, found = Model(known.symbols, known.symbol_totals, rows), averaged.select("block", "weights").toPandas()
    for block, weights in zip(found["block"], found["weights"]):
        model.weights[block * BLOCK : (block + 1) * BLOCK] = np.reshape(weights, (BLOCK, CHOICES))
    return model


def score_texts(
    spark: SparkSession, rows: DataFrame, held_out: str, row_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Learn from the rows that aren't ``held_out`` and score all of them.

    Returns ``row_id, held_out, n_tokens, n_known, train_tokens, base_score, score``: the number of tokens,
    how many of them occur in training, the number of training tokens, and the log10 probability of the
    text by add-one token shares and by the model. Null and empty texts are one end token. Rows that
    repeat an id are kept apart.
    """
    counts = written(spark, count_tokens(rows.where(~F.col(held_out)), text), "token-counts")
    known = vocabulary(counts)
    numbered = rows.select(
        F.monotonically_increasing_id().alias("row"), F.col(row_id).alias("row_id"), F.col(held_out).alias("held_out"), text
    )
    load = shared(spark, known)

    def encoder():
        own = load()
        return lambda texts: list(zip(*map(own.encode, texts)))

    fields = (
        "n_tokens long, n_sent long, sent_logs double, codes binary, "
        "others array<binary>, times array<long>"
    )
    encoded = written(spark, with_text_columns(numbered, text, encoder, fields, ["row", "row_id", "held_out"]), "codes")
    load_model = shared(spark, (train(spark, encoded.where("not held_out"), known), known.symbol_totals))

    def scorer():
        model, totals = load_model()
        return lambda texts: [score_codes(model, totals, texts)]

    kept = ["row", "row_id", "held_out", "n_tokens", "n_sent", "sent_logs"]
    scored = with_text_columns(encoded, "codes", scorer, "symbol_logs double", kept, 1 << 18)
    others = encoded.select("row", F.explode(F.arrays_zip("others", "times")).alias("other"))
    others = others.select("row", F.col("other.others").alias("token"), "other.times")
    looked_up = others.join(counts, "token", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times"))).alias("n_found"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("found_logs"),
    )
    found_logs = F.coalesce("found_logs", F.lit(0.0))
    share = float(np.log10(known.total + known.distinct + 1))
    return scored.join(looked_up, "row", "left").select(
        F.col("row_id").alias(row_id),
        F.col("held_out").alias(held_out),
        "n_tokens",
        (F.col("n_sent") + F.coalesce("n_found", F.lit(0))).alias("n_known"),
        F.lit(known.total).cast("long").alias("train_tokens"),
        (F.col("sent_logs") + found_logs - F.col("n_tokens") * F.lit(share)).alias("base_score"),
        (F.col("symbol_logs") + F.col("sent_logs") + found_logs).alias("score"),
    )


def score_codes(model: Model, totals: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Each text's log10 probability of its symbols, less the logs of the symbols' totals."""
    scores, logs = [], np.log10(totals)[model.symbols]
    for codes, ends in text_batches(texts):
        each = model.log_probabilities(codes, ends) / np.log(10) - logs[codes]
        scores.append(np.add.reduceat(each, np.concatenate([[0], ends[:-1] + 1]), dtype=np.float64))
    return np.concatenate(scores) if scores else np.empty(0)
