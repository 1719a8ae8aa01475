"""Top-k rankings with a deterministic tie-break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``, ordered by rank.

    ``order`` must end in a unique key so ties break the same way on every run.
    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one merge
    of at most ``k`` rows per partition, so no full sort of the input happens; the
    rank is then numbered over those ``k`` rows only.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    top = df.orderBy(*order).limit(k)
    ranked = top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.orderBy(rank_col)
