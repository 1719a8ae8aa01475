"""The row before or after each one, when a single key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_neighbour(rows: DataFrame, key: str, block: str, order: list[str], column: str, name: str, after: bool = False) -> DataFrame:
    """Add ``name``: the ``column`` of the key's previous (or next) row by ``order``, NULL if there is none.

    ``block`` is a coarser form of the order, such as the month of a time. Windows hold one block of a
    key; between blocks only their last (or first) rows are compared. ``column`` must not hold NULLs.
    """
    step, edge_of = (F.lead, F.min_by) if after else (F.lag, F.max_by)
    edges = rows.groupBy(key, block).agg(edge_of(column, F.struct(*order)).alias("_edge"))
    edges = edges.withColumn("_edge", step("_edge").over(Window.partitionBy(key).orderBy(block)))
    inside = step(column).over(Window.partitionBy(key, block).orderBy(*order))
    return rows.withColumn(name, inside).join(edges, [key, block]).withColumn(name, F.coalesce(name, "_edge")).drop("_edge")
