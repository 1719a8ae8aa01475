"""Pairs of movies rated by largely the same users, found without comparing all pairs.

Two movies can only be that similar if neither has more than four times the other's raters, and if they
share a rater among the less active ones of both: common raters make up at least a quarter of either
set, so they can't all be among its most active quarter. Only movies that share such a rater are
compared in full. Users and movies with very many ratings thus bring few pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.lookup import lookup
from keyfold.plans.ratings import LATEST_TITLES_SQL, PARSED_RATINGS_SQL, counted_ratings, counted_titles
from keyfold.session import scratch_path

# Jobs of this module that take (spark, tables_dir).
JOBS = ["similar_movies"]

# About so many pairs of movies that share a rater are made in one task, which counts them in memory.
PAIRS_PER_TASK = 5_000_000


def less_active_raters(raters: DataFrame) -> DataFrame:
    """Of each movie's raters the least active ones, so many that under a quarter of all is left out.

    Adds ``raters`` (all of the movie's) and ``left_out``. Users of equal activity are taken together, so
    each movie is put in order by levels of activity, not by user.
    """
    activity = raters.groupBy("user_id").agg(F.count(F.lit(1)).alias("activity"))
    active = raters.join(activity, "user_id")
    levels = active.groupBy("movie_id", "activity").agg(F.count(F.lit(1)).alias("n"))
    movie = Window.partitionBy("movie_id")
    below = F.coalesce(F.sum("n").over(movie.orderBy("activity").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.select("movie_id", "activity", "n", below.alias("below"), F.sum("n").over(movie).alias("raters"))
    needed = F.col("raters") - F.ceil(F.col("raters") / 4) + 1
    kept = levels.where(F.col("below") < needed)
    limits = kept.groupBy("movie_id", "raters").agg(F.max("activity").alias("limit"), F.sum("n").alias("kept"))
    limits = limits.withColumn("left_out", F.col("raters") - F.col("kept"))
    return active.join(limits, "movie_id").where(F.col("activity") <= F.col("limit")).select("user_id", "movie_id", "raters", "left_out")


def movies_that_meet(few: DataFrame) -> DataFrame:
    """Each user's pairs of movies whose numbers of raters are within a factor of four.

    A few rows of ``few`` can make very many pairs, so the tasks are dealt by the number of pairs, not by
    the size of the rows.
    """

    def sided(rows: DataFrame, side: str) -> DataFrame:
        rows = rows.select("user_id", "band", *[F.col(c).alias(f"{c}_{side}") for c in ("movie_id", "raters", "left_out")])
        return rows.repartition(tasks, "user_id", "band")

    # Movies within a factor of four are in the same band of sizes or in neighbouring ones.
    few = few.withColumn("band", F.floor((F.length(F.bin("raters")) - 1) / 2))
    around = few.withColumn("band", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)))
    # n movies of a band make n * n / 2 pairs, and with those of the next band at most twice as many again.
    squares = few.groupBy("user_id", "band").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    tasks = max(int(few.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(1.5 * squares / PAIRS_PER_TASK))
    near = F.greatest("raters_a", "raters_b") <= 4 * F.least("raters_a", "raters_b")
    return sided(few, "a").join(sided(around, "b"), ["user_id", "band"]).where((F.col("movie_id_a") < F.col("movie_id_b")) & near)


def similar_pairs(raters: DataFrame) -> DataFrame:
    """``movie_a, movie_b, raters_a, raters_b, common_raters`` of all pairs whose cosine is at least a half.

    ``raters`` has one row per ``user_id`` and ``movie_id``.
    """

    def alike(common):
        return 4 * common * common >= F.col("raters_a") * F.col("raters_b")

    path = scratch_path(raters.sparkSession, "less-active-raters")
    less_active_raters(raters).write.parquet(path)
    met = movies_that_meet(raters.sparkSession.read.parquet(path))
    shared = met.groupBy("movie_id_a", "movie_id_b", "raters_a", "raters_b", "left_out_a", "left_out_b").agg(F.count(F.lit(1)).alias("shared"))
    hopeful = shared.where(alike(F.col("shared") + F.greatest("left_out_a", "left_out_b")))
    pairs = hopeful.select("movie_id_a", "movie_id_b", "raters_a", "raters_b")
    both = pairs.join(raters.withColumnRenamed("movie_id", "movie_id_a"), "movie_id_a").join(
        raters.withColumnRenamed("movie_id", "movie_id_b"), ["movie_id_b", "user_id"]
    )
    counted = both.groupBy("movie_id_a", "movie_id_b", "raters_a", "raters_b").agg(F.count(F.lit(1)).alias("common_raters"))
    return counted.where(alike(F.col("common_raters"))).withColumnsRenamed({"movie_id_a": "movie_a", "movie_id_b": "movie_b"})


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pairs of movies with largely the same raters, with their titles and the cosine of their rater sets."""
    path = scratch_path(spark, "raters")
    counted_ratings(spark, tables_dir).select("user_id", "movie_id").distinct().write.parquet(path)
    pairs = similar_pairs(spark.read.parquet(path))
    titles = counted_titles(spark, tables_dir)
    for side in ("a", "b"):
        named = titles.withColumnsRenamed({"movie_id": f"movie_{side}", "title": f"title_{side}"})
        pairs = lookup(pairs, named, f"movie_{side}", [f"title_{side}"], order_by="line_id")
    similarity = F.col("common_raters") / F.sqrt(F.col("raters_a") * F.col("raters_b"))
    return pairs.select(
        "movie_a", "movie_b", "title_a", "title_b", "raters_a", "raters_b", "common_raters", similarity.alias("similarity")
    )


# Reference SQL (DuckDB), over ``rating_lines`` and ``title_lines``: all pairs with a common rater.
SIMILAR_MOVIES_SQL = f"""
WITH raters AS (SELECT DISTINCT user_id, movie_id FROM ({PARSED_RATINGS_SQL})),
     sizes AS (SELECT movie_id, count(*) AS n FROM raters GROUP BY movie_id),
     titles AS ({LATEST_TITLES_SQL}),
     common AS (SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS common_raters
                FROM raters a JOIN raters b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL)
SELECT movie_a, movie_b, ta.title AS title_a, tb.title AS title_b, a.n AS raters_a, b.n AS raters_b, common_raters,
       common_raters / sqrt(CAST(a.n * b.n AS DOUBLE)) AS similarity
FROM common JOIN sizes a ON a.movie_id = movie_a JOIN sizes b ON b.movie_id = movie_b
LEFT JOIN titles ta ON ta.movie_id = movie_a LEFT JOIN titles tb ON tb.movie_id = movie_b
WHERE 4 * common_raters * common_raters >= a.n * b.n
"""
