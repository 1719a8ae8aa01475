"""Parse every raw line table once into typed Parquet, with rejected lines kept apart.

At scale, parsing text again for every report costs more than the reports. Every report over
line tables also takes the folder that this load writes in place of the raw one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from keyfold.session import scratch_path
from keyfold.sinks.quarantine import PARSED_COLUMNS, split_tables
from keyfold.sources.tables import read_table

REPORT_SCHEMA = StructType(
    [StructField("source_table", StringType()), StructField("parsed", LongType()), StructField("rejected", LongType())]
)


def parse_and_split(spark: SparkSession, tables_dir: str, out_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Write each line table, parsed once, to ``<out_dir>/<table>.parquet``, split by the rejected flag.

    Returns one row per table with the number of parsed and rejected lines, counted
    from the written files.
    """
    report, names = [], tables or list(PARSED_COLUMNS)
    split_tables(spark, tables_dir, names, out_dir)
    for name in names:
        # Partition values come back as text or booleans depending on inference; compare as text.
        written = read_table(spark, out_dir, name).groupBy(F.col("rejected").cast("string").alias("side")).count().collect()
        counts = {r["side"]: r["count"] for r in written}
        report.append((name, counts.get("false", 0), counts.get("true", 0)))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def parsed_line_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all six line tables once into typed and rejected folders; report the counts."""
    return parse_and_split(spark, tables_dir, scratch_path(spark, "parsed-tables"))


# Jobs of this module that take (spark, tables_dir).
JOBS = ["parsed_line_tables"]


def _counts_sql() -> str:
    from keyfold.plans import orders, people, people_json, ratings, weather

    parsed = {
        "rating_lines": ratings.PARSED_RATINGS_SQL,
        "title_lines": ratings.PARSED_TITLES_SQL,
        "order_lines": orders.COUNTED_ORDERS_SQL,
        "weather_lines": weather.PARSED_WEATHER_SQL,
        "people_lines": people.PARSED_PEOPLE_SQL,
        "people_json": people_json.READ_PEOPLE_JSON_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS source_table, (SELECT count(*) FROM ({sql})) AS parsed, "
        f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM ({sql})) AS rejected"
        for name, sql in parsed.items()
    )


# Reference SQL (DuckDB): parsed and rejected line counts per table.
PARSED_LINE_TABLES_SQL = _counts_sql()
