"""Trending-video jobs over a crawled catalog table (one row per video, day and country list).

A video trends on many days, so per-video figures come from its latest row: the
greatest ``crawled_at``, then the most views (NULL lowest), then the greatest
``trending_date`` text. Daily rows are never added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.latest import latest_per_key
from keyfold.operators.ranking import top_k
from keyfold.operators.schema import apply_mapping, drop_null_fields, resolve_choice, union_deliveries
from keyfold.session import scratch_path
from keyfold.sinks.clustered import write_clustered
from keyfold.sources.catalog import create_database, read_catalog_table, register_table
from keyfold.sources.tables import read_table

# The published columns of a trending-video export: (source, source type, target, target type).
VIDEO_EXPORT_MAPPING = [
    ("video_id", "string", "video_id", "string"),
    ("trending_date", "string", "trending_date", "string"),
    ("title", "string", "title", "string"),
    ("channel_title", "string", "channel_title", "string"),
    ("category_id", "long", "category_id", "long"),
    ("publish_time", "string", "publish_time", "string"),
    ("tags", "string", "tags", "string"),
    ("views", "long", "views", "long"),
    ("likes", "long", "likes", "long"),
    ("dislikes", "long", "dislikes", "long"),
    ("comment_count", "long", "comment_count", "long"),
    ("comments_disabled", "boolean", "comments_disabled", "boolean"),
    ("ratings_disabled", "boolean", "ratings_disabled", "boolean"),
    ("description", "string", "custom_column", "string"),
]

LATEST_ORDER = ["crawled_at", "views", "trending_date"]


# Jobs of this module that take (spark, tables_dir).
JOBS = [
    "video_latest_snapshot",
    "category_view_totals",
    "channel_engagement",
    "top_trending_channels",
    "video_tag_frequency",
    "video_clean_export",
    "video_trending_runs",
    "video_two_way_export",
]


def latest_video_rows(videos: DataFrame, values: list[str], extra_aggs=None) -> DataFrame:
    """One row per video with ``values`` from its latest row, plus any ``extra_aggs`` over all its rows."""
    rest = [v for v in values if v not in LATEST_ORDER]
    latest = latest_per_key(videos, ["video_id"], LATEST_ORDER, [*LATEST_ORDER, *rest], extra_aggs)
    return latest.drop(*[c for c in LATEST_ORDER if c not in values])


def video_latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest statistics of every trending video and its number of distinct trending days."""
    videos = read_table(spark, tables_dir, "trending_videos")
    values = ["channel_title", "category_id", "trending_date", "views", "likes", "dislikes", "comment_count", "crawled_at"]
    latest = latest_video_rows(videos, values, [F.count_distinct("trending_date").alias("trending_days")])
    return latest.select("video_id", *values, "trending_days")


def category_view_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Videos and summed latest views per category; each video counts once, in its latest category."""
    latest = latest_video_rows(read_table(spark, tables_dir, "trending_videos"), ["category_id", "views"])
    return latest.groupBy("category_id").agg(F.count(F.lit(1)).alias("videos"), F.sum("views").alias("total_views"))


def channel_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per channel: videos, summed latest likes, dislikes and comments, and the share of likes."""
    latest = latest_video_rows(
        read_table(spark, tables_dir, "trending_videos"), ["channel_title", "likes", "dislikes", "comment_count"]
    )
    sums = latest.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("likes").alias("likes"),
        F.sum("dislikes").alias("dislikes"),
        F.sum("comment_count").alias("comments"),
    )
    votes = F.col("likes") + F.col("dislikes")
    return sums.withColumn("like_share", F.when(votes != 0, F.col("likes") / votes))


def top_trending_channels(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` channels with the most distinct videos; ties to more entries, then the smaller title.

    Distinct entries are found first, then counted per (channel, video) and finally
    per channel. Every step is an aggregate that reduces rows inside each task
    before its shuffle, so a channel or a video holding a large share of all rows
    is never gathered into one task as raw rows.
    """
    videos = read_table(spark, tables_dir, "trending_videos")
    keys = ["channel_title", "video_id"]
    entries = videos.select(*keys, "trending_date", "country").distinct()
    per_video = entries.groupBy("channel_title", "video_id").agg(F.count(F.lit(1)).alias("entries"))
    per_channel = per_video.groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("entries").alias("entries")
    )
    ranked = top_k(per_channel, k, [F.desc("videos"), F.desc("entries"), F.asc("channel_title")])
    return ranked.select("rank", "channel_title", "videos", "entries")


def _unquote(piece):
    """The piece without one pair of surrounding double quotes."""
    quoted = (F.length(piece) >= 2) & piece.startswith('"') & piece.endswith('"')
    return F.when(quoted, piece.substr(F.lit(2), F.length(piece) - 2)).otherwise(piece)


def video_tags(tags):
    """Tags of a tag list: ``[none]`` means none; split at every pipe, one pair of
    surrounding double quotes removed from each piece, empty pieces dropped."""
    pieces = F.split(tags, r"\|", -1)
    unquoted = F.transform(pieces, _unquote)
    kept = F.filter(unquoted, lambda p: p != "")
    return F.when(tags == "[none]", F.array().cast("array<string>")).otherwise(kept)


def video_tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct videos whose latest row carries each tag (case kept)."""
    latest = latest_video_rows(read_table(spark, tables_dir, "trending_videos"), ["tags"])
    tags = latest.select("video_id", F.explode(F.array_distinct(video_tags(F.col("tags")))).alias("tag"))
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("videos"))


def video_trending_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unbroken run of days that a video stayed on a country's list, with its length and peak views.

    Rows are reduced to one per day first. Within a run, a day less its rank among the video's days
    is the same date, which tells the runs apart. Rows without a ``yy.dd.mm`` calendar date are left out.
    """
    text = F.when(F.col("trending_date").rlike(r"\A[0-9]{2}\.[0-9]{2}\.[0-9]{2}\z"), F.col("trending_date"))
    digits = F.concat(F.lit("20"), F.substring(text, 1, 2), F.substring(text, 7, 2), F.substring(text, 4, 2))
    day = F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")
    rows = read_table(spark, tables_dir, "trending_videos").select("video_id", "country", day.alias("day"), "views")
    days = rows.where("day IS NOT NULL").groupBy("video_id", "country", "day").agg(F.max("views").alias("views"))
    rank = F.row_number().over(Window.partitionBy("video_id", "country").orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", rank)).groupBy("video_id", "country", "run")
    return runs.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days"),
        F.max("views").alias("peak_views"),
    ).drop("run")


def clean_export(source: DataFrame, path: str) -> DataFrame:
    """Map a trending-video table to its fourteen published columns, resolve mixed-type
    columns, drop empty columns, and write one unpartitioned Parquet folder; returns the
    folder read back. Resolving acts only on columns mapped to VARIANT, so with the
    standard mapping it changes nothing and reads no data."""
    mapped = resolve_choice(apply_mapping(source, VIDEO_EXPORT_MAPPING))
    pruned = drop_null_fields(mapped)
    pruned.write.mode("errorifexists").parquet(path)
    return source.sparkSession.read.parquet(path)


def mixed_type_export(deliveries: list[DataFrame], path: str) -> DataFrame:
    """Export deliveries of the trending-video table that disagree on column types as one Parquet folder.

    The fourteen published columns are written; a column whose values came in several types becomes a
    struct with one member per type. Returns the folder read back.
    """
    renamed = {source: target for source, _, target, _ in VIDEO_EXPORT_MAPPING}
    published = [d.select(*[F.col(s).alias(t) for s, t in renamed.items()]) for d in deliveries]
    union_deliveries(published).write.mode("errorifexists").parquet(path)
    return deliveries[0].sparkSession.read.parquet(path)


def video_clean_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the trending-video catalog table as a cleaned Parquet folder."""
    base = scratch_path(spark, "video-export")
    database = create_database(spark, "videos", f"{base}/catalog")
    register_table(spark, database, "trending_videos", f"{tables_dir.rstrip('/')}/trending_videos.parquet")
    return clean_export(read_catalog_table(spark, database, "trending_videos"), f"{base}/export")


def range_filter_report(rows: DataFrame) -> DataFrame:
    """What filters on crawl time and on views find and read in a Parquet folder.

    ``filter_column, range_start, rows, share_read`` for every calendar month of ``crawled_at`` and every
    range of ``views`` from a power of two up to the next that holds rows. ``share_read`` is the share of
    all rows in files whose smallest and largest value don't rule the range out.
    """
    month = F.trunc(F.col("crawled_at").cast("date"), "month")
    # The number of binary digits, less one, is the power; it is exact for all numbers. -1 is below all ranges.
    power = F.when(F.col("views") >= 1, F.length(F.bin("views")) - 1).when(F.col("views") < 1, -1)
    ranged = rows.select(F.col("_metadata.file_path").alias("file"), month.alias("month"), power.alias("power"))
    counts = ranged.groupBy("file", "month", "power").agg(F.count(F.lit(1)).alias("rows"))
    files = counts.groupBy("file").agg(
        F.sum("rows").alias("rows"),
        F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"),
        F.when(F.max("power") >= 0, F.sequence(F.greatest(F.min("power"), F.lit(0)), F.max("power"))).alias("powers"),
    )
    reports = []
    for column, key, inside, covered, start in (
        ("crawled_at", "month", "month IS NOT NULL", "months", F.date_format("range", "yyyy-MM-dd")),
        ("views", "power", "power >= 0", "powers", F.expr("cast(shiftleft(1L, range) as string)")),
    ):
        found = counts.where(inside).groupBy(F.col(key).alias("range")).agg(F.sum("rows").alias("rows"))
        read = files.select(F.explode(covered).alias("range"), "rows").groupBy("range").agg(F.sum("rows").alias("read"))
        reports.append(found.join(read, "range").select(F.lit(column).alias("filter_column"), start.alias("range_start"), "rows", "read"))
    total = files.agg(F.sum("rows")).first()[0]
    return reports[0].unionByName(reports[1]).select(
        "filter_column", "range_start", "rows", (F.col("read") / F.lit(total)).alias("share_read")
    )


def video_two_way_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the trending videos so that filters on crawl time or on views skip most files, and report what they read."""
    path = f"{scratch_path(spark, 'two-way-export')}/videos"
    write_clustered(read_table(spark, tables_dir, "trending_videos"), path, ("crawled_at", "views"))
    return range_filter_report(spark.read.parquet(path))


# Reference SQL (DuckDB) for the video jobs, over the table ``trending_videos``.
LATEST_VIDEOS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY crawled_at DESC, views DESC NULLS LAST,
         trending_date DESC) AS _rn,
         count(DISTINCT trending_date) OVER (PARTITION BY video_id) AS _days
  FROM trending_videos) WHERE _rn = 1
"""

VIDEO_LATEST_SNAPSHOT_SQL = f"""
SELECT video_id, channel_title, category_id, trending_date, views, likes, dislikes, comment_count, crawled_at,
       _days AS trending_days FROM ({LATEST_VIDEOS_SQL})
"""

CATEGORY_VIEW_TOTALS_SQL = f"""
SELECT category_id, count(*) AS videos, sum(views) AS total_views FROM ({LATEST_VIDEOS_SQL}) GROUP BY category_id
"""

CHANNEL_ENGAGEMENT_SQL = f"""
SELECT channel_title, count(*) AS videos, sum(likes) AS likes, sum(dislikes) AS dislikes,
       sum(comment_count) AS comments,
       CASE WHEN sum(likes) + sum(dislikes) <> 0 THEN sum(likes) / (sum(likes) + sum(dislikes)) END AS like_share
FROM ({LATEST_VIDEOS_SQL}) GROUP BY channel_title
"""

TOP_TRENDING_CHANNELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY videos DESC, entries DESC, channel_title) AS INTEGER) AS rank,
       channel_title, videos, entries FROM (
  SELECT channel_title, count(DISTINCT video_id) AS videos,
         count(DISTINCT (video_id, trending_date, country)) AS entries
  FROM trending_videos GROUP BY channel_title)
ORDER BY videos DESC, entries DESC, channel_title LIMIT 10
"""

VIDEO_TAG_FREQUENCY_SQL = f"""
SELECT tag, count(DISTINCT video_id) AS videos FROM (
  SELECT video_id, CASE WHEN length(p) >= 2 AND starts_with(p, '"') AND ends_with(p, '"')
                        THEN substr(p, 2, length(p) - 2) ELSE p END AS tag
  FROM (SELECT video_id, unnest(string_split(tags, '|')) AS p FROM ({LATEST_VIDEOS_SQL}) WHERE tags <> '[none]'))
WHERE tag <> '' GROUP BY tag
"""

VIDEO_CLEAN_EXPORT_SQL = """
SELECT video_id, trending_date, title, channel_title, category_id, publish_time, tags, views, likes, dislikes,
       comment_count, comments_disabled, ratings_disabled, description AS custom_column FROM trending_videos
"""

VIDEO_TRENDING_RUNS_SQL = r"""
WITH days AS (
  SELECT video_id, country, CAST(try_strptime('20' || trending_date, '%Y.%d.%m') AS DATE) AS day, max(views) AS views
  FROM trending_videos WHERE regexp_matches(trending_date, '^[0-9]{2}\.[0-9]{2}\.[0-9]{2}$') GROUP BY ALL),
runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY video_id, country ORDER BY day) AS INTEGER) AS run
  FROM days WHERE day IS NOT NULL)
SELECT video_id, country, min(day) AS first_day, max(day) AS last_day, count(*) AS days, max(views) AS peak_views
FROM runs GROUP BY video_id, country, run
"""
