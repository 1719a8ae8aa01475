"""Round trips through the text sinks: each job writes a table and reads it back.

The returned DataFrame is what a later reader of the written files sees, so
comparing it with the source proves the sink loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.functions.text import drop_cr
from keyfold.session import scratch_path
from keyfold.sinks.files import create_table_at, restore_empty_strings, table_format, write_files, write_text_lines
from keyfold.sources.catalog import create_database, quote
from keyfold.sources.tables import read_table, read_text_lines


# Jobs of this module that take (spark, tables_dir).
JOBS = [
    "csv_table_round_trip",
    "json_table_round_trip",
    "text_lines_round_trip",
]


def table_round_trip(spark: SparkSession, source: DataFrame, fmt: str, name: str, base: str) -> DataFrame:
    """Write ``source`` as a ``fmt`` table, register it with the source's schema, read it by name."""
    fmt = table_format(fmt)
    database = create_database(spark, "roundtrip", f"{base}/catalog")
    path = f"{base}/{name}"
    write_files(source, path, fmt)
    table = f"{quote(database)}.{quote(name)}"
    create_table_at(spark, table, source.schema, fmt, path)
    read_back = spark.table(table)
    return restore_empty_strings(read_back) if fmt == "csv" else read_back


def csv_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payments table written as CSV with a header and read back with its schema."""
    payments = read_table(spark, tables_dir, "src_payments")
    return table_round_trip(spark, payments, "csv", "payments", scratch_path(spark, "csv-table"))


def json_table_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accounts table written as JSON lines and read back with its schema."""
    accounts = read_table(spark, tables_dir, "src_accounts")
    return table_round_trip(spark, accounts, "json", "accounts", scratch_path(spark, "json-table"))


def text_lines_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Book lines written as plain text files and read back line by line.

    A stored trailing CR makes a CRLF ending; the reader splits at LF only and
    drops that one CR, so blank lines, tabs and long lines survive byte for byte.
    """
    path = scratch_path(spark, "text-lines")
    write_text_lines(read_table(spark, tables_dir, "book_lines").select("line"), path)
    return read_text_lines(spark, path).select(drop_cr("line").alias("line"))


# Reference SQL (DuckDB): a lossless round trip returns its source unchanged.
CSV_TABLE_ROUND_TRIP_SQL = "SELECT * FROM src_payments"
JSON_TABLE_ROUND_TRIP_SQL = "SELECT * FROM src_accounts"
TEXT_LINES_ROUND_TRIP_SQL = r"SELECT regexp_replace(line, '\r$', '') AS line FROM book_lines"
