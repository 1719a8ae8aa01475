"""Reading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one row per line (``line``); LF and CRLF endings both end a line.

    The reader splits at LF only, so a CRLF ending leaves one trailing CR that the
    parse rules drop; lines are never split or joined otherwise.
    """
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as a line table ``line_id, line``, lines exactly as stored.

    Lines split at LF only, so a CRLF file keeps one trailing CR per line, which the
    parse rules drop. ``line_id`` grows with the position of the line in its file
    (it is unique, but not contiguous), and files follow each other by name, so of two
    lines the later one has the larger id on every run.
    """
    return _numbered(spark.read.text(path, lineSep="\n")).select("line_id", F.col("value").alias("line"))


def _numbered(lines: DataFrame) -> DataFrame:
    """Add ``line_id``: the rank of the file's name, then the block's start in the file, then the place in the block.

    Spark packs blocks into tasks by size, so the number of a row within its task only orders rows of
    one block. The list of files and blocks is small next to their lines: one row for up to 128 MB.
    """
    block = ["_metadata.file_path", "_metadata.file_block_start"]
    placed = lines.select(
        "*", F.col(block[0]).alias("file"), F.col(block[1]).alias("start"), F.monotonically_increasing_id().alias("place")
    )
    blocks = placed.groupBy("file", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("file", "start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select("file", "start", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return placed.join(F.broadcast(offsets), ["file", "start"]).withColumn("line_id", F.col("place") + F.col("shift"))


def read_book_files(spark: SparkSession, path: str) -> DataFrame:
    """Book text files as ``line_id, book_id, line``; ``book_id`` is a stable hash of the file path."""
    return _numbered(spark.read.text(path, lineSep="\n")).select(
        "line_id",
        F.xxhash64("file").alias("book_id"),
        F.col("value").alias("line"),
    )


def stage_line_files(spark: SparkSession, sources: dict[str, str], tables_dir: str) -> None:
    """Load raw text files as the line tables every job reads, ``<tables_dir>/<name>.parquet``.

    ``sources`` maps a line-table name (``order_lines``, ``rating_lines``, ...) to a
    file, folder or glob of text files; ``book_lines`` gets a book id per file.
    Each table is written once to a new folder, never over an existing one.
    """
    for name, path in sources.items():
        lines = read_book_files(spark, path) if name == "book_lines" else read_line_files(spark, path)
        lines.write.mode("errorifexists").parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
