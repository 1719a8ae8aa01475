"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its distinct words and their first letters, which many forms of a word
share. The machine adds a weight for every term and, through
short vectors, one for every pair of terms, so an insult beside the mention of a group can weigh
more than the two apart, which additive weights can't express.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.texts import PLAIN_WORDS, shared, with_text_columns

BUCKETS = 1 << 22
#: Bytes of the beginnings that count as terms; a marker keeps them apart from whole words.
STEM = 5
#: Training texts are dealt into so many batches, each good for one step of a pass.
BATCHES = 8


def terms(text: bytes | None, buckets: int = BUCKETS) -> np.ndarray:
    """Hashed numbers of a text's distinct words and stems, sorted; none for null and empty texts."""
    words = set((text or b"").translate(PLAIN_WORDS).split())
    words |= {b"*" + word[:STEM] for word in words}
    return np.unique(np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % np.uint32(buckets)).astype(np.int32)


@dataclass
class FactorizationMachine:
    """Sorted term numbers with a weight and a vector each; other terms have no say."""

    known: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probability of label 1 for each text's terms."""
        flat, starts = _flatten([_places(self.known, r) for r in rows])
        return 1 / (1 + np.exp(-self._margins(flat, starts)))

    def _margins(self, flat: np.ndarray, starts: np.ndarray) -> np.ndarray:
        summed = _sums(self.vectors[flat], starts)
        pairs = (summed**2 - _sums(self.vectors[flat] ** 2, starts)).sum(1) / 2
        return np.clip(self.bias + _sums(self.weights[flat], starts) + pairs, -50, 50)


def _places(known: np.ndarray, row: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(known, row), max(0, len(known) - 1))
    return at[known[at] == row] if len(known) else at[:0]


def _flatten(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([*rows, np.empty(0, np.int64)]).astype(np.int64), np.cumsum([0, *map(len, rows)])


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each row's values; rows may be empty."""
    total = np.zeros((len(starts) - 1, *values.shape[1:]), values.dtype)
    full = np.flatnonzero(np.diff(starts))
    if len(full):
        total[full] = np.add.reduceat(values, starts[full], axis=0)
    return total


def fit(
    rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, passes: int = 40, rate: float = 0.03,
    decay: float = 1.5, least_texts: int = 5,
) -> FactorizationMachine:
    """Minimise the log loss with Adam, both labels weighing the same in total.

    Every term of at least ``least_texts`` texts takes part, whether or not it tells the labels apart
    by itself. Each step also moves weights and vectors toward zero, by ``decay`` times the noise in
    the term's slope, so terms that only fit noise end at zero and are dropped. With one label only,
    or no rows, every score leans to that label or is even.
    """
    labels = np.asarray(labels, np.float32)
    ids, texts = np.unique(np.concatenate([*rows, np.empty(0, np.int32)]), return_counts=True)
    known = ids[texts >= least_texts]
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    table = np.zeros((len(known) + 1, factors + 1), np.float32)  # the last row's weight is the bias
    if 0 < labels.sum() < len(labels):
        weigh = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share)).astype(np.float32)
        random = np.random.default_rng(7)
        chosen = [p for p in np.array_split(random.permutation(len(rows)), BATCHES) if len(p)]
        batches = [(p, *_by_text_and_term([_places(known, rows[i]) for i in p])) for p in chosen]
        noise = np.zeros((len(known), 1), np.float32)
        for p, _, _, owner, starts, own in batches:
            noise[own, 0] += _sums(weigh[p][owner] ** 2, starts)
        noise = np.sqrt(noise) / 2 / len(labels)
        table[:-1, 1:] = random.normal(0, 0.05, (len(known), factors))
        first, second = np.zeros_like(table), np.zeros_like(table)
        steps = passes * len(batches)
        for step in range(1, steps + 1):
            p, flat, ends, owner, starts, own = batches[step % len(batches)]
            model = FactorizationMachine(known, table[:-1, 0], table[:-1, 1:], table[-1, 0])
            error = (1 / (1 + np.exp(-model._margins(flat, ends))) - labels[p]) * weigh[p] / len(p)
            around = _sums(model.vectors[flat], ends)
            slopes = _sums((error[:, None] * np.column_stack([np.ones(len(p)), around])).astype(np.float32)[owner], starts)
            slopes[:, 1:] -= model.vectors[own] * slopes[:, :1]
            slope = np.zeros_like(table)
            slope[own], slope[-1, 0] = slopes, error.sum()
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            pace = rate * (1 - step / (steps + 1)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
            table -= pace * first / (1 - 0.9**step)
            # Vectors grow out of each other, so they are given a quarter of the steps to form.
            toward = decay * noise * pace[:-1]
            toward[:, 1:] *= min(1, 4 * step / steps)
            table[:-1] -= np.clip(table[:-1], -toward, toward)
    elif len(labels):
        table[-1, 0] = np.log(share / (1 - share))
    left = np.flatnonzero(table[:-1].any(1))
    return FactorizationMachine(known[left], table[left, 0], table[left, 1:], float(table[-1, 0]))


def _by_text_and_term(rows: list[np.ndarray]) -> tuple:
    """All terms with the texts' edges, then by term: the texts that hold it, the terms' edges and the terms."""
    flat, ends = _flatten(rows)
    order = np.argsort(flat, kind="stable")
    own, starts = np.unique(flat[order], return_index=True)
    owner = np.repeat(np.arange(len(rows)), np.diff(ends))[order]
    return flat.astype(np.int32), ends, owner.astype(np.int32), np.append(starts, len(flat)), own


def train(
    documents: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", label: str = "toxic",
    most_texts: int = 4000,
) -> FactorizationMachine:
    """Fit on labelled texts, about ``most_texts`` of either label at most, chosen by a hash of their id.

    Rows with a null id or label take no part; of several labels for one id the highest counts.
    """
    known = labels.where(f"{row_id} is not null and {label} is not null")
    known = known.groupBy(row_id).agg((F.max(label) > 0).alias("positive"))
    known = known.join(documents.select(row_id), row_id, "left_semi")  # labels of other documents play no part
    sizes = {r["positive"]: r["count"] for r in known.groupBy("positive").count().collect()}
    size = F.when(F.col("positive"), F.lit(sizes.get(True, 0))).otherwise(F.lit(sizes.get(False, 0)))
    part = F.pmod(F.xxhash64(row_id), F.lit(1 << 20))
    chosen = known.where(part * size < F.lit(most_texts << 20))
    texts = documents.select(row_id, text).join(F.broadcast(chosen), row_id)
    found = with_text_columns(texts, text, lambda: lambda x: [[terms(t) for t in x]], "terms array<int>", ["positive"])
    rows = found.toPandas()
    return fit([np.asarray(r, np.int32) for r in rows["terms"]], rows["positive"].to_numpy(float))


def scorer(spark: SparkSession, model: FactorizationMachine):
    """A task's function from texts to their scores."""
    load = shared(spark, model)

    def start():
        own = load()
        return lambda texts: [own.scores([terms(t) for t in texts])]

    return start


def score(
    spark: SparkSession, documents: DataFrame, model: FactorizationMachine, keep: list[str], text: str = "text"
) -> DataFrame:
    """The ``keep`` columns and ``score``, 0 to 1, of every row; null texts score as empty ones."""
    return with_text_columns(documents, text, scorer(spark, model), "score double", keep)
