"""Sums along very long linked lists whose elements lie scattered over the cluster.

Every round half of the elements, by a coin toss, take over the next one if its toss was the other
side: about a quarter goes. When few are left, the list is walked; then the elements taken over are
put back, round by round, each behind the one that took it. The rounds grow with the logarithm of the
list, and all of them together move a few times its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.texts import written

#: Elements that are walked in one place.
WALKED = 4000


def sums_before(spark: SparkSession, links: DataFrame, weights: list[str], walked: int = WALKED) -> DataFrame:
    """``id`` and, for each weight, its sum over all earlier elements of the same list.

    ``links`` holds ``id``, the ``next`` element's id (null at the end of a list) and the weights, all
    long. Several lists are summed each on its own. No element may have two predecessors.
    """
    left, rounds = written(spark, links.select("id", "next", *weights), "list"), []
    while left.count() > walked:
        left = written(spark, taken_over(left, weights, len(rounds)), "list")
        rounds.append(left)
    found = spark.createDataFrame(walk(left.select("id", "next", *weights).collect()), left.select("id", *weights).schema)
    for merged in reversed(rounds):
        found = written(spark, put_back(merged, found, weights), "list")
    return found


def taken_over(links: DataFrame, weights: list[str], number: int) -> DataFrame:
    """The shorter list; an element that took over another one has its id in ``gone`` and its own sums as ``before_...``."""

    def takes(element: str) -> Column:
        return F.xxhash64(element, F.lit(number)).bitwiseAND(F.lit(1)) == 1

    takers = links.where(takes("id") & F.col("next").isNotNull() & ~takes("next"))
    others = links.where(takes("id") & (F.col("next").isNull() | takes("next")))
    taken = links.where(~takes("id")).select(*[F.col(c).alias(f"taken_{c}") for c in links.columns if c in {"id", "next", *weights}])
    both = takers.join(taken, F.col("next") == F.col("taken_id"), "full")
    merged = both.select(
        F.coalesce("id", "taken_id").alias("id"),
        F.col("taken_next").alias("next"),
        *[(F.coalesce(w, F.lit(0)) + F.col(f"taken_{w}")).alias(w) for w in weights],
        F.when(F.col("id").isNotNull(), F.col("taken_id")).alias("gone"),
        *[F.col(w).alias(f"before_{w}") for w in weights],
    )
    return merged.unionByName(others.select("id", "next", *weights), allowMissingColumns=True)


def walk(elements: list) -> list[tuple]:
    """Ids and sums of everything before them, from the rows of a short list."""
    by_id = {row[0]: row for row in elements}
    found = []
    for start in by_id.keys() - {row[1] for row in elements}:
        sums = [0] * (len(by_id[start]) - 2)
        while start is not None:
            found.append((start, *sums))
            _, start, *own = by_id[start]
            sums = [a + b for a, b in zip(sums, own)]
    return found


def put_back(merged: DataFrame, found: DataFrame, weights: list[str]) -> DataFrame:
    """Sums for the elements of a round and for those they took over in it."""
    known = found.select("id", *[F.col(w).alias(f"sum_{w}") for w in weights])
    own = F.struct("id", *[F.col(f"sum_{w}").alias(w) for w in weights])
    gone = F.struct(F.col("gone").alias("id"), *[(F.col(f"sum_{w}") + F.col(f"before_{w}")).alias(w) for w in weights])
    both = F.when(F.col("gone").isNull(), F.array(own)).otherwise(F.array(own, gone))
    return merged.join(known, "id").select(F.inline(both))
