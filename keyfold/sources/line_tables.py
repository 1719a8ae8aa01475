"""Line tables by name, read either as raw lines or as tables that were parsed before.

A folder of raw tables holds ``line_id, line``. A folder that
:func:`keyfold.plans.staging.parse_and_split` wrote holds typed columns and a ``rejected``
flag. Reports take either one, so text is parsed once however many reports follow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.rows import keep_rows
from keyfold.sources import json_lines, parsers
from keyfold.sources.tables import read_table

# Each parsed line table with the rule that decides whether a line counts.
PARSE_RULES = {
    "rating_lines": parsers.check_rating_lines,
    "title_lines": parsers.check_title_lines,
    "order_lines": parsers.check_order_lines,
    "weather_lines": parsers.check_weather_lines,
    "people_lines": parsers.check_people_lines,
    "people_json": json_lines.check_people_json,
}


def is_parsed(rows: DataFrame) -> bool:
    return "rejected" in rows.columns


def side(rows: DataFrame, rejected: bool) -> DataFrame:
    """The typed or the rejected rows of a parsed table; only that side's files are read."""
    # Partition values may be inferred as booleans or text; compare as text, which still prunes folders.
    return rows.where(F.col("rejected").cast("string") == ("true" if rejected else "false"))


def counting_lines(spark: SparkSession, tables_dir: str, table: str, condition: Column | None = None) -> DataFrame:
    """The typed rows of a table's counting lines that also meet ``condition``."""
    rows = read_table(spark, tables_dir, table)
    if is_parsed(rows):
        typed = side(rows, False)
        return typed if condition is None else typed.where(condition)
    counts = F.col("reason").isNull()
    return keep_rows(PARSE_RULES[table](rows), counts if condition is None else counts & condition)


def loosely_counted(
    spark: SparkSession, tables_dir: str, table: str,
    from_lines: Callable[[DataFrame], DataFrame], from_typed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Rows by a looser rule than the table's own, which some rejected lines meet too.

    ``from_lines`` applies the rule to raw lines, ``from_typed`` to typed rows.
    """
    rows = read_table(spark, tables_dir, table)
    if is_parsed(rows):
        return from_typed(side(rows, False)).unionByName(from_lines(side(rows, True)))
    return from_lines(rows)
