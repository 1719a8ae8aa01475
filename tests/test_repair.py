"""Repairs of published tables and exports clustered by two columns. All rows are made up for the tests."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from keyfold.plans.videos import range_filter_report
from keyfold.session import scratch_path
from keyfold.sinks.clustered import write_clustered


def test_filters_on_either_column_skip_most_row_groups(spark):
    hours = F.pmod(F.xxhash64("id"), F.lit(8000)).cast("int")
    views = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.floor(F.exp(F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1200)) / 100)))
    rows = spark.range(30_000).select("id", F.expr("timestamp_ntz'2024-01-01'") + F.make_dt_interval(hours=hours), views.alias("views")).toDF("id", "crawled_at", "views")
    path = scratch_path(spark, "clustered")
    write_clustered(rows, path, ("crawled_at", "views"))
    stored = spark.read.parquet(path)
    assert stored.dtypes == rows.dtypes and stored.exceptAll(rows).count() == rows.exceptAll(stored).count() == 0

    groups = []
    for file in glob.glob(f"{path}/*.parquet"):
        footer = pq.ParquetFile(file).metadata
        for g in (footer.row_group(i) for i in range(footer.num_row_groups)):
            groups.append((g.num_rows, *[g.column(c).statistics for c in (1, 2)]))
    report = {(r.filter_column, r.range_start): r for r in range_filter_report(stored).collect()}
    assert sum(r.rows for r in report.values() if r.filter_column == "crawled_at") == 30_000
    for power in range(18):
        low, high = 1 << power, 2 << power
        read = sum(n for n, _, s in groups if s.has_min_max and s.max >= low and s.min < high)
        row, matching = report.get(("views", str(low))), rows.where(f"views >= {low} AND views < {high}").count()
        assert (row.rows if row else 0) == matching
        if row:
            assert row.share_read == pytest.approx(read / 30_000) and read / 30_000 < matching / 30_000 + 1 / 3
    assert all(r.share_read < 1 / 3 for r in report.values() if r.filter_column == "crawled_at")


def test_clustering_without_rows_or_values(spark):
    for rows in (spark.range(0), spark.range(5)):
        rows = rows.select("id", F.lit(None).cast("double").alias("x"))
        path = scratch_path(spark, "clustered")
        write_clustered(rows, path, ("id", "x"))
        assert spark.read.parquet(path).count() == rows.count()
