"""Selecting rows by a flag computed in the same projection.

A ``where`` on a column computed by an expensive expression (a line parse) is
pushed below the projection by inlining that expression, where it runs again
without subexpression elimination. Keeping rows through a generator instead,
``explode(CASE WHEN flag THEN [true] END)``, emits one row when the flag is true
and none otherwise, reads the flag as an already computed column, and leaves the
whole parse in one projection that evaluates each part once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FLAG, _KEPT = "_keep_row", "_kept_row"


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true (NULL counts as false), columns unchanged."""
    marked = df.withColumn(_FLAG, F.coalesce(condition, F.lit(False)))
    kept = marked.select("*", F.explode(F.when(F.col(_FLAG), F.array(F.lit(True)))).alias(_KEPT))
    return kept.drop(_FLAG, _KEPT)
