"""Ranked lexical search without an index of the texts: one automaton finds the terms of all items at once.

An Aho-Corasick automaton of all items' terms, each between two blanks, reads every text once and
reports how often each term occurs. A first scan counts the texts that hold each term, a second one
scores texts. A task keeps only the best texts of each item, so little leaves it.

Scores are BM25 in whole numbers, so they don't depend on the order in which they are added up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType

from keyfold.llm.texts import PLAIN_WORDS, quoted, shared, text_slices

#: Bytes of item texts that one automaton is made of; more items take another scan.
ITEM_BYTES = 8 << 20
#: Texts times items scored at once.
SCORES_AT_ONCE = 1 << 21
#: Groups in which an item's texts are compared before the last comparison.
GROUPS = 64


@dataclass
class Items:
    """Terms of a block of items; term ``t`` is in the items ``members[starts[t]:starts[t + 1]]``, ``times`` each."""

    ids: pa.Array
    terms: list[str]
    starts: np.ndarray
    members: np.ndarray
    times: np.ndarray

    def finder(self):
        """A function from a text to its number of terms, the items' terms in it and how often each occurs."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for i, term in enumerate(self.terms):
            automaton.add_word(f" {term} ", i)
        automaton.make_automaton()

        def find(text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
            plain = b" %b " % (text or b"").translate(PLAIN_WORDS)
            blank = np.frombuffer(plain, np.uint8) == 32
            found = np.fromiter(map(itemgetter(1), automaton.iter(plain.decode("latin-1"))), np.int64)
            return int(np.count_nonzero(blank[:-1] & ~blank[1:])), *np.unique(found, return_counts=True)

        return find


def read_items(rows: pa.Table) -> Items | None:
    """The terms of a table of ids and texts; None if there are no terms."""
    holders: dict[str, list[tuple[int, int]]] = {}
    for i, text in enumerate(rows.column(1).to_pylist()):
        for term, n in Counter((text or b"").translate(PLAIN_WORDS).decode("latin-1").split(" ")).items():
            if term:
                holders.setdefault(term, []).append((i, n))
    if not holders:
        return None
    pairs = np.array([pair for found in holders.values() for pair in found], np.int64)
    starts = np.cumsum([0, *map(len, holders.values())])
    return Items(rows.column(0).combine_chunks(), list(holders), starts, pairs[:, 0], pairs[:, 1])


def blocks(spark: SparkSession, items: DataFrame) -> Iterator[Items]:
    """The items in blocks of about ``ITEM_BYTES`` of text."""
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = -(-size // ITEM_BYTES)
    for block in range(count):
        found = read_items(items.where(F.pmod(F.xxhash64("id"), F.lit(count)) == block).toArrow())
        if found:
            yield found


def count_terms(spark: SparkSession, texts: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Texts that have terms, all their terms, and for each of the items' terms the texts that hold it."""
    load, size = shared(spark, items), len(items.terms)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, counts = load().finder(), np.zeros(size + 2, np.int64)
        for batch in batches:
            for part in text_slices(batch, 0):
                for text in part.column(0).to_pylist():
                    n, found, _ = find(text)
                    counts[found] += 1
                    counts[size:] += n > 0, n
        there = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(counts[there])], names=["term", "n"])

    counts = np.zeros(size + 2, np.int64)
    found = texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toPandas()
    counts[found.iloc[:, 0]] = found.iloc[:, 1]
    return int(counts[size]), int(counts[size + 1]), counts[:size]


def scored_schema(item_type: DataType, texts: DataFrame) -> StructType:
    return StructType([StructField("item_id", item_type), texts.schema["id"], StructField("score", LongType())])


def score_texts(spark: SparkSession, texts: DataFrame, items: Items, item_type: DataType, k: int) -> DataFrame:
    """``item_id, id, score`` of every task's ``k`` best texts of each item."""
    total, terms, holding = count_terms(spark, texts, items)
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
    load, width = shared(spark, (items, weights)), len(items.ids)
    schema = scored_schema(item_type, texts)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = load()
        find, best, least = items.finder(), None, np.ones(width, np.int64)
        for batch in batches:
            for part in text_slices(batch, 1):
                step = max(1, SCORES_AT_ONCE // width)
                for start in range(0, part.num_rows, step):
                    rows = part.slice(start, step)
                    scores = np.stack([score(find(t), items, weights) for t in rows.column(1).to_pylist()])
                    text, item = np.nonzero(scores >= least)
                    columns = [pa.array(item), rows.column(0).take(pa.array(text)), pa.array(scores[text, item])]
                    found = pa.table(columns, names=["item", "id", "score"])
                    best = highest(pa.concat_tables([best, found]) if best else found, k)
                    least = least_scores(best, width, k)
        if best:
            columns = [items.ids.take(best["item"].combine_chunks()), *(best[c].combine_chunks() for c in ("id", "score"))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def score(found: tuple[int, np.ndarray, np.ndarray], items: Items, weights: np.ndarray) -> np.ndarray:
        length, present, times = found
        spread = 12 * (75 + 25 * length * total // max(terms, 1))
        parts = weights[present] * (1_000_000_000 * times // (1000 * times + spread))
        counts = items.starts[present + 1] - items.starts[present]
        at = np.arange(counts.sum()) + np.repeat(items.starts[present] - np.cumsum(counts) + counts, counts)
        scores = np.zeros(width, np.int64)
        np.add.at(scores, items.members[at], np.repeat(parts, counts) * items.times[at])
        return scores

    return texts.select("id", "text").mapInArrow(run, schema)


def highest(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` first rows of each item by falling score, then by id."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    item = found["item"].to_numpy()
    return found.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < k))


def least_scores(best: pa.Table, width: int, k: int) -> np.ndarray:
    """The score that a text needs to be among an item's ``k`` best; 1 as long as there are fewer."""
    item, least = best["item"].to_numpy(), np.ones(width, np.int64)
    last = np.searchsorted(item, np.arange(width)) + k - 1
    full = np.flatnonzero(np.bincount(item, minlength=width) >= k)
    least[full] = best["score"].to_numpy()[last[full]]
    return least


def best_texts(
    spark: SparkSession, texts: DataFrame, items: DataFrame, k: int = 20,
    text_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
) -> DataFrame:
    """Each item's ``k`` highest-scoring texts: the two ids, ``rank`` from 1 on and ``score``.

    Terms are runs of digits, letters and non-ASCII characters; A-Z count as lower case. Only texts
    with a score above 0 are returned, equal scores by ascending id. Null and empty texts and items
    have no terms. Repeated texts rank one by one. Rows that share an item id make up one item, whose
    text is all their different texts. Empty tables give no rows.
    """
    texts = texts.select(F.col(quoted(text_id)).alias("id"), F.col(quoted(text)).cast("binary").alias("text"))
    items = items.groupBy(F.col(quoted(item_id)).alias("id")).agg(
        F.array_join(F.array_sort(F.collect_set(quoted(text))), " ").cast("binary").alias("text")
    )
    item_type = items.schema["id"].dataType
    found = [score_texts(spark, texts, block, item_type, k) for block in blocks(spark, items)]
    scored = reduce(DataFrame.unionByName, found, spark.createDataFrame([], scored_schema(item_type, texts)))
    order = F.desc("score"), "id"
    few = Window.partitionBy("item_id", F.pmod(F.xxhash64("id"), F.lit(GROUPS))).orderBy(*order)
    all_left = Window.partitionBy("item_id").orderBy(*order)
    scored = scored.withColumn("rank", F.row_number().over(few)).where(F.col("rank") <= k)
    ranked = scored.withColumn("rank", F.row_number().over(all_left)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_id), "rank", F.col("id").alias(text_id), "score")
