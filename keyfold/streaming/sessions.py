"""Sessions of activity over rating lines that arrive in batches, some of them years late.

The running state is the set of sessions that a line in time can still change. It is written anew with
every micro-batch, beside the sessions closed by it; the stream's checkpoint and the batch numbers tie
them together, so a batch that is run again starts from the state before it and counts nothing twice.
A line older than the state reaches back goes to a table of late lines. The result takes closed and open
sessions and late lines together, and merges what they join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.plans.ratings import PARSED_RATINGS_SQL
from keyfold.sources.parsers import check_rating_lines, counted
from keyfold.streaming.jobs import LINE_SCHEMA
from keyfold.streaming.running import EPOCH, attempt_path, file_stream, latest_attempts, with_trigger

GAP_DAYS = 30
#: The state keeps sessions that lines up to so many days older than the newest one can change.
LATE_DAYS = 180
DAY_SECONDS = 86_400
#: A session has one row per movie, with the session's own bounds and the movie's number of ratings in it.
SESSION = ["user_id", "started_at", "ended_at", "movie_id", "ratings"]


def as_sessions(ratings: DataFrame) -> DataFrame:
    """Each rating as a session of its own."""
    return ratings.select(
        "user_id", F.col("rated_at").alias("started_at"), F.col("rated_at").alias("ended_at"), "movie_id", F.lit(1).cast("long").alias("ratings")
    )


def merge_sessions(parts: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Join a user's sessions if one begins less than ``gap_days`` after the other ends.

    What begins on one day belongs together, so each user is first reduced to a row a day; only those
    are put in order, and the movies then look up the session of their day. Ratings without a valid time
    make up a session without times.
    """
    dated = parts.withColumn("day", F.to_date("started_at"))
    daily = dated.groupBy("user_id", "day").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    earlier = F.max("ended_at").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.unix_seconds("started_at") - F.unix_seconds(earlier) < gap_days * DAY_SECONDS
    begun = daily.withColumn("begins", F.when(joins, 0).otherwise(1))
    numbered = begun.withColumn("session", F.sum("begins").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    whole = Window.partitionBy("user_id", "session")
    bounds = numbered.select(
        F.col("user_id").alias("user"), F.col("day").alias("on"),
        F.min("started_at").over(whole).alias("started_at"), F.max("ended_at").over(whole).alias("ended_at"),
    )
    rated = dated.select("user_id", "day", "movie_id", "ratings")
    placed = rated.join(bounds, (F.col("user_id") == F.col("user")) & F.col("day").eqNullSafe(F.col("on")))
    return placed.groupBy("user_id", "started_at", "ended_at", "movie_id").agg(F.sum("ratings").alias("ratings"))


def rating_sessions_stream(
    spark: SparkSession, landing: str, checkpoint: str, output: str,
    available_now: bool = True, max_files_per_trigger: int = 100, late_days: int = LATE_DAYS,
) -> StreamingQuery:
    """Keep users' rating sessions up to date with the lines in a landing folder."""

    def advance(batch: DataFrame, epoch: int) -> None:
        # The lines are needed several times, but parsed once.
        ratings = counted(check_rating_lines(batch)).select("user_id", "movie_id", "rated_at").persist()
        try:
            write_sessions(batch.sparkSession, as_sessions(ratings), epoch)
        finally:
            ratings.unpersist()

    def write_sessions(session: SparkSession, new: DataFrame, epoch: int) -> None:
        state = new.limit(0)
        if epoch > 0:
            state = latest_attempts(session, f"{output}/sessions", [*SESSION, "open"], epoch - 1).where("open").select(*SESSION)
        before, now = (rows.agg(F.max(F.unix_seconds("ended_at"))).first()[0] for rows in (state, new))
        late = F.col("started_at").isNull()
        if before is not None:
            late |= F.unix_seconds("started_at") < before - late_days * DAY_SECONDS
        new.where(late).write.parquet(attempt_path(f"{output}/late", epoch))
        # A line in time comes at most late_days before the newest one, and joins what ended under a gap before it.
        reach = max(before or 0, now or 0) - (late_days + GAP_DAYS) * DAY_SECONDS
        merged = merge_sessions(state.unionByName(new.where(~late)))
        is_open = (F.unix_seconds("ended_at") > reach).alias("open")
        merged.select(*SESSION, is_open).write.parquet(attempt_path(f"{output}/sessions", epoch))

    lines = file_stream(spark, landing, LINE_SCHEMA, max_files_per_trigger)
    return with_trigger(lines.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint), available_now).start()


def late_ratings(spark: SparkSession, output: str) -> DataFrame:
    """Ratings that came too late for the running state, each as a session of its own."""
    return latest_attempts(spark, f"{output}/late", SESSION)


def rating_sessions(spark: SparkSession, output: str) -> DataFrame:
    """All sessions so far: ``user_id, started_at, ended_at, ratings`` and the number of distinct ``movies``."""
    written = latest_attempts(spark, f"{output}/sessions", [*SESSION, "open", EPOCH])
    last = written.agg(F.max(EPOCH)).first()[0]
    kept = written.where(~F.col("open") | (F.col(EPOCH) == last)).select(*SESSION)
    merged = merge_sessions(kept.unionByName(late_ratings(spark, output)))
    return merged.groupBy("user_id", "started_at", "ended_at").agg(F.sum("ratings").alias("ratings"), F.count("movie_id").alias("movies"))


# Reference SQL (DuckDB): one run over all of ``rating_lines``.
RATING_SESSIONS_SQL = f"""
WITH marked AS (SELECT *, CASE WHEN epoch(rated_at) - epoch(lag(rated_at) OVER u) < {GAP_DAYS * DAY_SECONDS} THEN 0 ELSE 1 END AS begins
                FROM ({PARSED_RATINGS_SQL}) WINDOW u AS (PARTITION BY user_id ORDER BY rated_at)),
     numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY rated_at ROWS UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS ratings, count(DISTINCT movie_id) AS movies
FROM numbered GROUP BY user_id, session
"""
