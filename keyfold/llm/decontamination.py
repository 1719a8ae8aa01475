"""Finding benchmark items in training texts, with a BM25 index of the items and block-max pruning.

Texts are cut into overlapping passages, once for every scale of item lengths, so that any item lies
whole in a passage of at most four times its own length. Every passage is a query against an inverted
index of the items. An item's scores are divided by the score it gives itself, so 1 means that all its
words are there, and one threshold fits all.

Items of similar words share a block. As in block-max WAND, a passage first adds up the highest score
that each of its words has in a block, for the rarer words only, as the commonest words of an item
can't bring it over the threshold alone. Where that sum and what the other words can add at most stay
under the threshold, no item of the block is looked at. What is retrieved counts only if runs of words
from both the item's question and its answer are in the passage.

What is found of an item doesn't depend on the other items, but for the rarity of its words.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.texts import PLAIN_WORDS, keep_texts, shared, with_text_columns

#: BM25's saturation of repeated words. Passages are as long as their items ask, so length needs no correction.
SATURATION = 1.2
#: Share of an item's own score that its commonest words may have without being searched for.
COMMON_SHARE = 0.25
#: Bytes of item texts in one index; more items take another scan.
INDEX_BYTES = 16 << 20

#: With one word changed, up to three are in no run of three shared words; five of eight are then left.
LEAST_ANSWER = 8

#: Sums of shares may miss the threshold by as much.
ROUNDING = 1e-9

LEAK_FIELDS = ["item_id", "first_word", "score", "question_overlap", "answer_overlap"]


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(PLAIN_WORDS).split()


def question_words(text: bytes) -> int:
    """How many of an item's words are its question.

    That is all up to the last question mark, or else half of them. An answer of fewer than
    ``LEAST_ANSWER`` words takes in those before it, up to half of all, so that a word or two missing
    there can't hide an item that is otherwise whole.
    """
    body = text.rstrip(b" \t\r\n.?!")
    count, asked = len(words_of(text)), len(words_of(body[: body.rfind(b"?") + 1]))
    return min(asked, count - min(LEAST_ANSWER, -(-count // 2))) or count // 2


@dataclass
class Item:
    item_id: object
    words: list[bytes]
    question: int
    scores: dict[int, float]

    def overlap(self, passage: list[bytes], width: int) -> tuple[float, float]:
        """Shares of the question's and of the answer's words that runs of ``width`` shared words cover."""
        width = max(1, min(width, len(self.words)))
        there = set(zip(*(passage[i:] for i in range(width))))
        covered = np.zeros(len(self.words), bool)
        for i, run in enumerate(zip(*(self.words[i:] for i in range(width)))):
            if run in there:
                covered[i : i + width] = True
        question, answer = covered[: self.question], covered[self.question :]
        return float(question.mean()) if len(question) else 1.0, float(answer.mean()) if len(answer) else 1.0


@dataclass
class Scale:
    """Items of similar length in blocks, with postings of their rarer words: blocks and highest scores."""

    step: int
    items: list[Item]
    starts: np.ndarray
    blocks: np.ndarray
    highest: np.ndarray
    rest: np.ndarray


class ItemIndex:
    """Inverted index of items, given as ids and texts.

    ``texts`` says how many of ``total`` items hold each word; by default it is counted over the items given.
    """

    def __init__(
        self, items: list[tuple], threshold: float, overlap: float, width: int = 3, block: int = 8,
        texts: dict[bytes, int] | None = None, total: int | None = None,
    ):
        split = [(i, text, words) for i, text in items if (words := words_of(text))]
        texts, total = texts or Counter(w for _, _, words in split for w in set(words)), total or len(split)
        self.threshold, self.least_overlap, self.width, self.block = threshold, overlap, width, block
        self.places = {w: n for n, w in enumerate(sorted(set().union(*(words for _, _, words in split))))}
        rarity = {self.places[w]: float(np.log(1 + (total - texts[w] + 0.5) / (texts[w] + 0.5))) for w in self.places}
        scales: dict[int, list[Item]] = {}
        for i, text, words in split:
            counts = Counter(map(self.places.__getitem__, words))
            scores = {w: rarity[w] * n * (SATURATION + 1) / (n + SATURATION) for w, n in counts.items()}
            whole = sum(scores.values())
            scores = {w: x / whole for w, x in sorted(scores.items(), key=lambda x: (-rarity[x[0]], x[0]))}
            scales.setdefault((len(words) - 1).bit_length(), []).append(Item(i, words, question_words(text), scores))
        self.scales = [self._scale(1 << size, found) for size, found in sorted(scales.items())]

    def _scale(self, step: int, items: list[Item]) -> Scale:
        # Scores begin with the rarest word: copies and kindred items share blocks.
        items = sorted(items, key=lambda x: (next(iter(x.scores)), str(x.item_id)))
        highest: dict[tuple[int, int], float] = {}
        rest = np.zeros(-(-len(items) // self.block))
        for n, item in enumerate(items):
            left, at = 1.0, n // self.block
            for word, score in item.scores.items():
                if left <= COMMON_SHARE:
                    break
                highest[word, at] = max(highest.get((word, at), 0), score)
                left -= score
            rest[at] = max(rest[at], left)
        postings = sorted(highest)
        starts = np.searchsorted([w for w, _ in postings], np.arange(len(self.places) + 1))
        return Scale(step, items, starts, np.array([b for _, b in postings]), np.array([highest[x] for x in postings]), rest)

    def leaks(self, text: bytes | None) -> list[tuple]:
        """``(item_id, first word of the passage, score, question overlap, answer overlap)``, the best for each item."""
        words = words_of(text)
        places = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        known = np.flatnonzero(places >= 0)
        best: dict = {}
        for scale in self.scales if len(known) else []:
            for passage, block in self._open_blocks(scale, places[known], known):
                start = passage * scale.step
                own, there = words[start : start + 2 * scale.step], set(places[start : start + 2 * scale.step].tolist())
                for item in scale.items[block * self.block : (block + 1) * self.block]:
                    score = sum(x for w, x in item.scores.items() if w in there)
                    if score < self.threshold - ROUNDING:
                        continue
                    question, answer = item.overlap(own, self.width)
                    if min(question, answer) >= self.least_overlap:
                        leak = (item.item_id, start, score, question, answer)
                        best[id(item)] = max(best.get(id(item), leak), leak, key=lambda x: (round(x[2], 9), -x[1]))
        return sorted(best.values(), key=lambda x: (x[1], str(x[0])))

    def _open_blocks(self, scale: Scale, places: np.ndarray, at: np.ndarray) -> list[tuple[int, int]]:
        """Passages, each of two steps, and blocks with an item that may reach the threshold there."""
        searched = scale.starts[places + 1] > scale.starts[places]
        places, step, size = places[searched], at[searched] // scale.step, len(self.places)
        pairs = np.unique(np.concatenate([step, step - 1]) * size + np.tile(places, 2))
        passages, places = np.divmod(pairs[pairs >= 0], size)
        counts = scale.starts[places + 1] - scale.starts[places]
        postings = np.arange(counts.sum()) + np.repeat(scale.starts[places] - np.cumsum(counts) + counts, counts)
        keys, order = np.unique(np.repeat(passages, counts) * len(scale.rest) + scale.blocks[postings], return_inverse=True)
        passages, blocks = np.divmod(keys, len(scale.rest))
        reached = np.bincount(order, scale.highest[postings], len(keys)) + scale.rest[blocks] >= self.threshold - ROUNDING
        return list(zip(passages[reached].tolist(), blocks[reached].tolist()))


def indexes(
    items: DataFrame, item_id: str = "item_id", text: str = "text", threshold: float = 0.6, overlap: float = 0.6,
) -> list[ItemIndex]:
    """Indexes over all items with words, one for about every ``INDEX_BYTES`` of their texts.

    The rarity of words is that among all items. Null texts and texts without words match nothing.
    """
    known = items.where(F.col(text).isNotNull()).select(F.col(item_id).alias("i"), F.col(text).cast("binary").alias("t")).distinct()
    total, size = known.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()
    parts = -(-size // INDEX_BYTES)
    if parts <= 1:
        return [ItemIndex([(r.i, bytes(r.t)) for r in known.collect()], threshold, overlap)] if parts else []
    split = with_text_columns(known, "t", lambda: lambda texts: [[sorted(set(words_of(t))) for t in texts]], "words array<binary>", ["i", "t"])
    split = split.withColumn("part", F.pmod(F.xxhash64("i", "t"), F.lit(parts)))
    counts, found = split.select(F.explode("words").alias("word")).groupBy("word").count(), []
    for part in range(parts):
        own = split.where(F.col("part") == part)
        texts = own.select(F.explode("words").alias("word")).distinct().join(counts, "word").collect()
        rows = [(r.i, bytes(r.t)) for r in own.select("i", "t").collect()]
        found.append(ItemIndex(rows, threshold, overlap, texts={bytes(r["word"]): r["count"] for r in texts}, total=total))
    return found


def find_leaks(
    spark: SparkSession, documents: DataFrame, items: DataFrame, row_id: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """One row for each text and item found in it: where its best passage starts, its score and the overlaps.

    The columns are ``row_id, item_id, first_word, score, question_overlap, answer_overlap``. Null and
    empty texts hold no items.
    """
    item_type = items.select(item_id).schema[0].dataType.simpleString()
    leak = f"item_id:{item_type},first_word:long,score:double,question_overlap:double,answer_overlap:double"
    result = None
    for index in indexes(items, item_id, item_text) or [ItemIndex([], 1, 1)]:
        found = with_text_columns(documents, text, _finder(spark, index), f"leaks array<struct<{leak}>>", [row_id])
        rows = found.select(F.col(row_id).alias("row_id"), F.explode("leaks").alias("leak")).select("row_id", "leak.*")
        result = result.unionByName(rows) if result else rows
    return result.withColumnRenamed("row_id", row_id)


def without_leaks(
    spark: SparkSession, documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The documents, with all their columns, in which none of the items is found."""
    for index in indexes(items, item_id, item_text):
        documents = keep_texts(documents, text, _judge(spark, index))
    return documents


def _finder(spark: SparkSession, index: ItemIndex):
    load, names = shared(spark, index), LEAK_FIELDS

    def start():
        own = load()
        return lambda texts: [[[dict(zip(names, leak)) for leak in own.leaks(t)] for t in texts]]

    return start


def _judge(spark: SparkSession, index: ItemIndex):
    load = shared(spark, index)

    def start():
        own = load()
        return lambda texts: [[not own.leaks(t) for t in texts]]

    return start
