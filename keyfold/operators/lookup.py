"""Many-to-one lookups of attributes in a dimension table.

The dimension is first reduced to one row per key by a partial aggregate (the latest by an
order column, or the only one), so the join can never multiply fact rows;
a match marker tells found keys from missing ones, and a missing key either
yields NULL attributes or fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MATCH = "_lookup_match"


def latest_per_key(dim: DataFrame, key: str, values: list[str], order_by: str) -> DataFrame:
    """One dimension row per key: the values of the row greatest in ``order_by``."""
    best = F.max_by(F.struct(*values), order_by).alias("_best")
    return dim.groupBy(key).agg(best).select(key, *[F.col("_best")[v].alias(v) for v in values])


def only_row_per_key(dim: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One dimension row per key; the job fails if a key has several. NULL keys, which nothing finds, are left out."""
    several = F.raise_error(F.concat(F.lit("several dimension rows for key "), F.first(F.col(key).cast("string"))))
    only = F.when(F.count(F.lit(1)) > 1, several).otherwise(F.first(F.struct(*values)))
    rows = dim.where(F.col(key).isNotNull()).groupBy(key).agg(only.alias("_only"))
    return rows.select(key, *[F.col("_only")[v].alias(v) for v in values])


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    values: list[str],
    order_by: str | None = None,
    on_missing: str = "null",
    match_col: str | None = None,
    broadcast_dim: bool = False,
) -> DataFrame:
    """Facts with ``values`` looked up in ``dim`` by ``key``.

    ``order_by`` picks the current row among repeated dimension keys (the greatest
    wins); without it a repeated key fails the job. ``on_missing`` is ``"null"``
    (missing keys get NULL values) or ``"error"`` (the job fails on the first
    missing key). ``match_col`` adds a boolean column telling whether the key was
    found. ``broadcast_dim`` is for dimensions of a proven small size only; by
    default Spark decides from the measured size.
    """
    if on_missing not in ("null", "error"):
        raise ValueError("on_missing must be 'null' or 'error'")
    reduced = latest_per_key(dim, key, values, order_by) if order_by else only_row_per_key(dim, key, values)
    side = reduced.withColumn(_MATCH, F.lit(True))
    if broadcast_dim:
        side = F.broadcast(side)
    joined = facts.join(side, key, "left")
    found = F.coalesce(F.col(_MATCH), F.lit(False))
    if on_missing == "error":
        # A filter is always evaluated (a dropped column would not be), so every row is checked.
        missing = F.raise_error(F.concat(F.lit("no dimension row for key "), F.col(key).cast("string")))
        joined = joined.where(F.when(found, F.lit(True)).otherwise(missing))
    extra = [found.alias(match_col)] if match_col else []
    return joined.select(*facts.columns, *[c for c in values if c not in facts.columns], *extra)
