"""Plan shape, sketch accuracy, snapshot ingestion and stream restarts."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.sql import functions as F

from keyfold.plans import books, ratings, similar, videos, weather
from keyfold.session import scratch_path
from keyfold.sources import parsers
from keyfold.sources.parsers import rated_movies


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, small):
    df = videos.category_view_totals(spark, small)
    schemas = [line for line in plan_text(df).splitlines() if "ReadSchema" in line]
    assert schemas and all("description" not in s and "thumbnail_link" not in s for s in schemas)


def test_approx_distinct_words_within_two_percent(spark, medium):
    exact = books.word_counts(spark, medium).count()
    approx = books.approx_distinct_words(spark, medium).collect()[0].approx_words
    assert abs(approx - exact) <= 0.02 * exact


def test_approx_raters_within_five_percent(spark, medium):
    exact = {r.movie_id: r.raters for r in ratings.movie_distinct_raters(spark, medium).collect()}
    approx = {r.movie_id: r.approx_raters for r in ratings.approx_movie_distinct_raters(spark, medium).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_approx_top_movies_match_exact_counts(spark, medium):
    exact = ratings.movie_popularity(spark, medium).orderBy(F.desc("n"), "movie_id").limit(10).collect()
    approx = ratings.approx_top_movies(spark, medium).collect()
    assert [(r.movie_id, float(r.n)) for r in exact] == [(r.movie_id, r.approx_n) for r in approx]


def test_folder_names_are_not_reused(spark):
    assert os.path.basename(scratch_path(spark, "a")) != os.path.basename(scratch_path(spark, "a"))


def _hashable(value):
    if isinstance(value, list):
        return tuple(_hashable(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_hashable(v) for v in value)
    return value


def test_period_percentiles_stay_within_a_hundredth_of_the_ranks(spark, medium):
    found = {(r.element, r.period): r for r in weather.weather_period_percentiles(spark, medium).collect()}
    readings = weather.station_daily_readings(spark, medium).groupBy("element").agg(F.sum("lines").alias("n")).collect()
    assert {r.element: r.n for r in readings} == {e: sum(r.n for (x, p), r in found.items() if x == e and len(p) == 4) for e in {k[0] for k in found}}
    lines = parsers.counted(parsers.check_weather_lines(spark.read.parquet(f"{medium}/weather_lines.parquet")))
    values: dict = {}
    for r in lines.select("element", "date_text", "value").where(r"date_text rlike '^[0-9]{8}$'").collect():
        for period in (r.date_text[:4], f"{r.date_text[:4]}-{r.date_text[4:6]}"):
            values.setdefault((r.element, period), []).append(r.value)
    assert values.keys() == found.keys()
    for key, own in values.items():
        assert found[key].n == len(own)
        for share, value in ((0.1, found[key].p10), (0.5, found[key].p50), (0.9, found[key].p90)):
            assert sum(v < value for v in own) <= (share + 0.01) * len(own) + 1e-9
            assert sum(v <= value for v in own) >= (share - 0.01) * len(own) - 1e-9

def test_tasks_are_dealt_by_pairs_of_movies(spark, monkeypatch):
    monkeypatch.setattr(similar, "PAIRS_PER_TASK", 2_000)
    # 100 users have each rated the same 40 movies: 4,000 rows, but 78,000 pairs.
    few = spark.range(4000).selectExpr("id % 100 AS user_id", "id div 100 AS movie_id", "100L AS raters", "0L AS left_out")
    met = similar.movies_that_meet(few)
    tasks = [r["count"] for r in met.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 78_000
    assert max(tasks) <= 10_000
