"""Comparing two versions of a table by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``key, change, changed_columns`` for every key whose row was added, removed or changed.

    Columns are compared exactly, NULL being equal to NULL only; one that only one version has
    counts as changed where it holds a value. ``changed_columns`` is NULL for added and removed rows.
    """
    columns = [c for c in dict.fromkeys([*old.columns, *new.columns]) if c != key]

    def side(rows: DataFrame, name: str) -> DataFrame:
        here = [F.col(f"`{c}`").alias(c) if c in rows.columns else F.lit(None).alias(c) for c in columns]
        return rows.select(F.col(key), F.struct(F.lit(True).alias("is there"), *here).alias(name))

    both = side(old, "old").join(side(new, "new"), key, "full")
    differs = [F.when(~F.col("old")[c].eqNullSafe(F.col("new")[c]), F.lit(c)) for c in columns]
    changed = F.filter(F.array(*differs), lambda c: c.isNotNull())
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(changed) > 0, "changed")
    found = both.select(key, change.alias("change"), changed.alias("changed_columns")).where("change IS NOT NULL")
    return found.withColumn("changed_columns", F.when(F.col("change") == "changed", F.col("changed_columns")))
