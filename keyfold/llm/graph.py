"""Connected components of a large undirected graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.texts import written


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of the edges ``a, b``; the root is the component's smallest node.

    Each round links every node's larger neighbours to its smallest one, then every node and its
    smaller neighbours to the smallest of them. That flattens a component of any shape to a star
    in a number of rounds that grows with the logarithm of its size. Minima are aggregated before
    the joins, so a node with very many neighbours is never gathered in one place. Loops and
    repeated edges do no harm; no edges give no rows.
    """
    links = written(spark, _clean(edges), "links")
    state = _state(links)
    while state[0]:
        links = written(spark, _small_star(_large_star(links)), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _clean(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger node ``a`` to the smaller node ``b``."""
    ends = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return ends.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _clean(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    around = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _clean(around.unionByName(smallest.withColumnRenamed("m", "b")))
