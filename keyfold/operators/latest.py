"""Latest row per key, chosen by an ordering, as a plain aggregation.

``max(struct(order..., values...))`` is an ordinary aggregate with a map-side
partial step, so a key holding a third of all rows is reduced inside each input
task before the shuffle, unlike a window ranking that sorts every row of a key
in one task. Struct comparison orders NULL below any value, field by field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    values: list[str],
    extra_aggs: list[Column] | None = None,
) -> DataFrame:
    """One row per ``keys`` with ``values`` taken from the row greatest in ``order``.

    Rows that tie on ``order`` are broken by the ``values`` themselves, so the
    result is deterministic. ``extra_aggs`` are computed in the same aggregation.
    """
    order_fields = [
        (F.col(c) if isinstance(c, str) else c).alias(f"_order{i}") for i, c in enumerate(order)
    ]
    best = F.max(F.struct(*order_fields, *[F.col(v).alias(v) for v in values])).alias("_best")
    agg = df.groupBy(*keys).agg(best, *(extra_aggs or []))
    extra_names = [c for c in agg.columns if c not in keys and c != "_best"]
    return agg.select(*keys, *[F.col("_best")[v].alias(v) for v in values], *extra_names)
