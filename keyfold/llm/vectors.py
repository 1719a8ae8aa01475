"""Exact search for the vectors with the highest inner products, in three phases with one uniform cutoff.

Vectors are cut into ``parts`` runs of components, and each task scores its rows part by part.

1. Tasks report short lists of the best partial scores. The full scores of what they name give each
   query a ``k``-th best score that the final one can't be below.
2. A sum of ``parts`` partial scores reaches that bound only if one of them reaches a ``parts``-th of
   it. This cutoff is sent out, and tasks report every entry that reaches it.
3. The full scores of the reported entries are worked out, and the ``k`` best are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.texts import shared, written

#: Queries sent to all tasks at once; more are searched for in several rounds.
QUERIES_AT_ONCE = 20_000
#: Partial scores that a task holds at once.
SCORES_AT_ONCE = 1 << 21


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` for every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(
    spark: SparkSession, rows: DataFrame, is_query: Column, k: int, row_id: str = "vec_id", vector: str = "vector",
    parts: int = 2, listed: int = 40,
) -> DataFrame:
    """``query_id, rank, row_id, score``: for each query the ``k`` other rows with the highest inner products.

    ``vector`` holds whole numbers; rows where it is null take no part, and shorter vectors count as
    filled up with zeros. Ties go to the smaller id. A query with fewer than ``k`` other rows gets all.
    """
    known = rows.where(F.col(vector).isNotNull()).select(F.col(row_id).alias("id"), F.col(vector).alias("v"), is_query.alias("q"))
    length = known.agg(F.max(F.size("v"))).first()[0] or 1
    width = -(-length // parts)
    filled = F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width * parts) - F.size("v")))
    known = written(spark, known.select("id", "q", filled.alias("v")), "vectors")
    # Of equal vectors only the first few can be among the best, as ties go to the smaller id.
    copies = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    candidates = written(spark, known.withColumn("copy", copies).where(F.col("copy") <= k + 1).select("id", "v"), "candidates")
    queries = known.where("q").select(F.col("id").alias("query_id"), F.col("v").alias("query"))
    rounds = -(-queries.count() // QUERIES_AT_ONCE)
    found = None
    for i in range(rounds):
        own = queries.where(F.pmod(F.xxhash64("query_id"), F.lit(rounds)) == i)
        best = _search(spark, candidates, own, k, parts, max(listed, k + 1))
        found = found.unionByName(best) if found else best
    if found is None:
        found = spark.createDataFrame([], "query_id long, rank int, id long, score long")
    return found.withColumnRenamed("id", row_id)


def _search(spark: SparkSession, candidates: DataFrame, queries: DataFrame, k: int, parts: int, listed: int) -> DataFrame:
    sent = queries.toPandas()
    ids, matrix = sent["query_id"].to_numpy(), np.array(sent["query"].to_list(), float).reshape(len(sent), -1)
    first = _partial_scores(spark, candidates, ids, matrix, parts, _Best(listed))
    bounds = _best(_full_scores(first, candidates, queries), k).where(f"rank = {k}").select("query_id", "score").toPandas()
    bound = dict(zip(bounds["query_id"], bounds["score"]))
    cutoff = np.array([bound.get(i, -np.inf) for i in ids], float) / parts
    reported = _partial_scores(spark, candidates, ids, matrix, parts, _AtLeast(cutoff))
    return _best(_full_scores(reported, candidates, queries), k)


def _best(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _full_scores(pairs: DataFrame, candidates: DataFrame, queries: DataFrame) -> DataFrame:
    products = F.zip_with("v", "query", lambda a, b: a * b)
    score = F.aggregate(products, F.lit(0).cast("long"), lambda total, x: total + x)
    known = pairs.distinct().where("id != query_id").join(candidates, "id").join(queries, "query_id")
    return known.select("query_id", "id", score.alias("score"))


class _Best:
    """Keeps each query's best partial scores over all rows of a task."""

    def __init__(self, listed: int):
        self.listed, self.held = listed, {}

    def add(self, part: int, ids: np.ndarray, scores: np.ndarray) -> None:
        every = np.broadcast_to(ids, scores.shape)
        if part in self.held:
            every, scores = (np.concatenate(x, axis=1) for x in zip(self.held[part], (every, scores)))
        if scores.shape[1] > self.listed:
            top = np.argpartition(scores, -self.listed, axis=1)[:, -self.listed :]
            every, scores = np.take_along_axis(every, top, 1), np.take_along_axis(scores, top, 1)
        self.held[part] = every, scores

    def report(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for ids, _ in self.held.values():
            yield np.repeat(np.arange(len(ids)), ids.shape[1]), ids.ravel()
        self.held = {}


class _AtLeast:
    """Keeps every partial score that reaches its query's cutoff."""

    def __init__(self, cutoff: np.ndarray):
        self.cutoff, self.held = cutoff[:, None], []

    def add(self, part: int, ids: np.ndarray, scores: np.ndarray) -> None:
        query, row = np.nonzero(scores >= self.cutoff)
        self.held.append((query, ids[row]))

    def report(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield from self.held
        self.held = []


def _partial_scores(
    spark: SparkSession, candidates: DataFrame, query_ids: np.ndarray, matrix: np.ndarray, parts: int, keeper
) -> DataFrame:
    """Pairs ``query_id, id`` that the keeper picks from the partial scores of all candidates."""
    load = shared(spark, (query_ids, matrix, keeper))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, queries, kept = load()
        width, at_once = queries.shape[1] // parts, max(1, SCORES_AT_ONCE // len(names))

        def rows(found):
            for query, ids in found:
                yield pa.RecordBatch.from_arrays([pa.array(names[query], pa.int64()), pa.array(ids, pa.int64())], names=["query_id", "id"])

        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                piece = batch.slice(start, at_once)
                ids = piece.column(0).to_numpy()
                values = piece.column(1).flatten().to_numpy().reshape(len(ids), -1).astype(float)
                for part in range(parts):
                    own = slice(part * width, (part + 1) * width)
                    kept.add(part, ids, queries[:, own] @ values[:, own].T)
                if isinstance(kept, _AtLeast):
                    yield from rows(kept.report())
        yield from rows(kept.report())

    return candidates.mapInArrow(run, "query_id long, id long")
