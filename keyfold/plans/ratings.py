"""Movie rating jobs over raw blank-separated rating lines and pipe-separated title lines.

Rating lines are ``user, movie, score, Unix seconds`` separated by runs of blanks.
Popularity counts look only at the movie field; the per-movie and per-user
statistics use the full four-field rule. Titles come from the latest title line
of each movie id (largest ``line_id``), so a corrected title replaces an older one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.operators.lookup import lookup
from keyfold.operators.ranking import top_k
from keyfold.session import scratch_path
from keyfold.sinks.quarantine import parse_and_route
from keyfold.sources.line_tables import counting_lines, loosely_counted
from keyfold.sources.parsers import rated_movies


# Jobs of this module that take (spark, tables_dir).
JOBS = [
    "parse_rating_lines",
    "parse_title_lines",
    "latest_title_per_movie",
    "most_popular_movie",
    "top_movies_with_titles",
    "movie_counts_with_titles",
    "ratings_missing_titles",
    "movie_mean_score",
    "movie_distinct_raters",
    "user_rating_activity",
    "approx_movie_distinct_raters",
    "approx_top_movies",
    "ratings_by_month",
    "movie_recommendations",
]


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rating lines as ``line_id, user_id, movie_id, score, rated_at``; bad lines go to the quarantine."""
    return parse_and_route(spark, tables_dir, "rating_lines", ["user_id", "movie_id", "score", "rated_at"])


def parse_title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw title lines as ``line_id, movie_id, title``, one row per counting line; bad lines go to the quarantine."""
    return parse_and_route(spark, tables_dir, "title_lines", ["movie_id", "title"])


def counted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines that count, as typed rows."""
    return counting_lines(spark, tables_dir, "rating_lines")


def counted_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title lines that count, as ``line_id, movie_id, title``."""
    return counting_lines(spark, tables_dir, "title_lines").select("line_id", "movie_id", "title")


def movie_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of rating lines per movie (``movie_id, n``); the score is ignored."""
    movies = loosely_counted(spark, tables_dir, "rating_lines", rated_movies, lambda typed: typed.select("movie_id"))
    return movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def latest_titles(titles: DataFrame) -> DataFrame:
    """Current title and number of title lines per movie id; the largest ``line_id`` wins.

    ``max_by`` is a plain aggregate with a map-side partial step, so this needs one
    shuffle and no sort of the title lines.
    """
    return titles.groupBy("movie_id").agg(
        F.max_by("title", "line_id").alias("title"), F.count(F.lit(1)).alias("versions")
    )


def latest_title_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current title of every movie in the title list, with its number of title lines."""
    return latest_titles(counted_titles(spark, tables_dir))


def most_popular_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single movie rated on the most lines, ties to the smallest id."""
    counts = movie_popularity(spark, tables_dir)
    return counts.orderBy(F.desc("n"), F.asc("movie_id")).limit(1)


def top_movies_with_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` movies rated on the most lines, with their current titles.

    The ranking is taken before the lookup, so only ``k`` ids meet the title lines:
    the top-k (at most ``k`` rows, a proven bound) is broadcast to a semi-join that
    keeps just their title lines, and the latest title is chosen among those.
    A movie without a title line keeps a NULL title.
    """
    top = top_k(movie_popularity(spark, tables_dir), k, [F.desc("n"), F.asc("movie_id")])
    wanted = F.broadcast(top.select("movie_id"))
    titles = counted_titles(spark, tables_dir).join(wanted, "movie_id", "left_semi")
    named = lookup(top, titles, "movie_id", ["title"], order_by="line_id", broadcast_dim=True)
    return named.select("rank", "movie_id", "title", "n").orderBy("rank")


def movie_counts_with_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count of every rated movie with its current title and a ``has_title`` marker.

    Both sides are aggregated to one row per movie before the join, so the join is
    one-to-one: it can neither drop nor multiply rated movies, and a hot movie is
    already a single row when it reaches the join.
    """
    counts = movie_popularity(spark, tables_dir)
    titles = counted_titles(spark, tables_dir)
    named = lookup(counts, titles, "movie_id", ["title"], order_by="line_id", match_col="has_title")
    return named.select("movie_id", "title", "has_title", "n")


def ratings_missing_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies with no counting title line, most-rated first.

    Both sides are reduced to one row per movie before the anti-join (counts, and
    distinct titled ids), so a movie id on many lines never crosses the shuffle as raw lines.
    """
    counts = movie_popularity(spark, tables_dir)
    titled = counted_titles(spark, tables_dir).select("movie_id").distinct()
    return counts.join(titled, "movie_id", "left_anti").orderBy(F.desc("n"), F.asc("movie_id"))


def movie_mean_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of ratings and mean score per movie."""
    ratings = counted_ratings(spark, tables_dir)
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("mean_score"))


def movie_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct users who rated each movie.

    Spark plans the distinct count as two aggregations, first by (movie, user) and
    then by movie, both with partial steps, so a popular movie is never gathered
    into one task as raw rows.
    """
    ratings = counted_ratings(spark, tables_dir)
    return ratings.groupBy("movie_id").agg(F.count_distinct("user_id").alias("raters"))


def user_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, and first and last rating time."""
    ratings = counted_ratings(spark, tables_dir)
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("movie_id").alias("movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def approx_movie_distinct_raters(spark: SparkSession, tables_dir: str, log_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct users per movie, from one HyperLogLog sketch each.

    A sketch lists its users exactly while they are few and grows to 2^14 small buckets at most,
    so tasks send a sketch per movie instead of every pair of movie and user. Its standard error
    is under 1%, which puts a 5% miss out of reach.
    """
    raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(log_buckets)))
    ratings = counted_ratings(spark, tables_dir)
    return ratings.groupBy("movie_id").agg(raters.cast("double").alias("approx_raters"))


def approx_top_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies and their counts.

    Counting per movie is an aggregate with a map-side partial step, and the number of
    movies is bounded by the catalogue, not by the ratings; so the counts are kept
    exact and the estimate is the exact count, inside any stated error.
    """
    top = top_k(movie_popularity(spark, tables_dir), k, [F.desc("n"), F.asc("movie_id")])
    return top.select("movie_id", F.col("n").cast("double").alias("approx_n"))


def ratings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating activity per calendar month (UTC): ratings, distinct users and movies, mean score.

    Each line counts in the month of its own rating time, so lines that arrive late
    land in the month they were made, not the month they were written down.
    """
    ratings = counted_ratings(spark, tables_dir)
    month = F.date_format(F.to_utc_timestamp(F.col("rated_at"), F.current_timezone()), "yyyy-MM")
    return ratings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("movie_id").alias("movies"),
        F.avg("score").alias("mean_score"),
    )


def movie_recommendations(spark: SparkSession, tables_dir: str, k: int = 10, listed: int = 200) -> DataFrame:
    """Up to ``k`` unseen movies for each user, from the genre whose movies they rate highest above the average.

    Movies are ranked within their genre by mean score, drawn toward the overall mean while ratings
    are few. Of a genre in which a user has seen n movies, the ``n + k`` best hold ``k`` unseen ones, or
    the genre ends before; so a user meets no more than these, and the work grows with the number
    of ratings and users. Only the ``listed`` best of each genre, which all users share, are broadcast.
    """
    path = scratch_path(spark, "user-scores")  # read four times below, parsed once
    ratings = counted_ratings(spark, tables_dir)
    ratings.groupBy("user_id", "movie_id").agg(F.avg("score").alias("score")).write.parquet(path)
    scores = spark.read.parquet(path)
    mean = scores.agg(F.avg("score")).first()[0] or 0.0
    current = counting_lines(spark, tables_dir, "title_lines").groupBy("movie_id").agg(
        F.max_by(F.struct("title", "genres"), "line_id").alias("current")
    )
    genre = F.explode(F.array_distinct(F.transform(F.split("current.genres", ","), lambda g: F.trim(g))))
    genres = current.select("movie_id", F.col("current.title").alias("title"), genre.alias("genre")).where("genre != ''")
    above = F.sum(F.col("score") - mean)
    reach = (F.count(F.lit(1)) + k).cast("int")
    taste = scores.join(genres.select("movie_id", "genre"), "movie_id").groupBy("user_id", "genre").agg(
        above.alias("above"), reach.alias("reach")
    )
    best = taste.groupBy("user_id").agg(F.max(F.struct("above", "genre", "reach")).alias("best"))
    favourite = best.select("user_id", "best.genre", "best.reach")
    drawn = (F.sum("score") + 5 * mean) / (F.count(F.lit(1)) + 5)
    rated = scores.groupBy("movie_id").agg(drawn.alias("rating")).join(genres, "movie_id")
    place = F.row_number().over(Window.partitionBy("genre").orderBy(F.desc("rating"), "movie_id"))
    ranked = rated.withColumn("place", place)
    # At most ``listed`` rows for each genre, whatever the number of ratings.
    first = favourite.join(F.broadcast(ranked.where(F.col("place") <= listed)), "genre").where("place <= reach")
    places = F.explode(F.sequence(F.lit(listed + 1), "reach")).alias("place")
    further = favourite.where(F.col("reach") > listed).select("*", places).join(ranked, ["genre", "place"])
    unseen = first.unionByName(further).join(scores, ["user_id", "movie_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    return unseen.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "user_id", "rank", "movie_id", "title", "genre", "rating"
    )


# Reference SQL (DuckDB) for the rating jobs, over ``rating_lines`` and ``title_lines``.
RATED_MOVIES_SQL = r"""
SELECT CAST(f[2] AS BIGINT) AS movie_id
FROM (SELECT regexp_extract_all(line, '[^ \t\r]+') AS f FROM rating_lines)
WHERE len(f) >= 2 AND regexp_matches(f[2], '^[+-]?[0-9]+$')
"""

MOVIE_POPULARITY_SQL = f"SELECT movie_id, count(*) AS n FROM ({RATED_MOVIES_SQL}) GROUP BY movie_id"

PARSED_RATINGS_SQL = r"""
SELECT line_id, CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS score,
       to_timestamp(CAST(f[4] AS BIGINT)) AS rated_at
FROM (SELECT line_id, regexp_extract_all(line, '[^ \t\r]+') AS f FROM rating_lines)
WHERE len(f) >= 4 AND regexp_matches(f[1], '^[+-]?[0-9]+$') AND regexp_matches(f[2], '^[+-]?[0-9]+$')
  AND regexp_matches(f[3], '^[+-]?[0-9]+(\.[0-9]+)?$') AND regexp_matches(f[4], '^[+-]?[0-9]+$')
"""

PARSED_TITLES_SQL = r"""
SELECT line_id, CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) AS movie_id, f[2] AS title
FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), '|') AS f FROM title_lines)
WHERE len(f) >= 2 AND regexp_matches(f[1], '^[ \t]*[+-]?[0-9]+[ \t]*$')
"""

LATEST_TITLES_SQL = f"""
SELECT movie_id, arg_max(title, line_id) AS title, count(*) AS versions FROM ({PARSED_TITLES_SQL}) GROUP BY movie_id
"""

PARSE_RATING_LINES_SQL = PARSED_RATINGS_SQL

PARSE_TITLE_LINES_SQL = PARSED_TITLES_SQL

LATEST_TITLE_PER_MOVIE_SQL = LATEST_TITLES_SQL

MOST_POPULAR_MOVIE_SQL = f"SELECT movie_id, n FROM ({MOVIE_POPULARITY_SQL}) ORDER BY n DESC, movie_id LIMIT 1"

TOP_MOVIES_WITH_TITLES_SQL = f"""
SELECT CAST(t.rank AS INTEGER) AS rank, t.movie_id, l.title, t.n FROM (
  SELECT movie_id, n, row_number() OVER (ORDER BY n DESC, movie_id) AS rank
  FROM ({MOVIE_POPULARITY_SQL}) ORDER BY n DESC, movie_id LIMIT 10) t
LEFT JOIN ({LATEST_TITLES_SQL}) l USING (movie_id) ORDER BY rank
"""

MOVIE_COUNTS_WITH_TITLES_SQL = f"""
SELECT c.movie_id, l.title, l.movie_id IS NOT NULL AS has_title, c.n
FROM ({MOVIE_POPULARITY_SQL}) c LEFT JOIN ({LATEST_TITLES_SQL}) l USING (movie_id)
"""

RATINGS_MISSING_TITLES_SQL = f"""
SELECT movie_id, n FROM ({MOVIE_POPULARITY_SQL})
WHERE movie_id NOT IN (SELECT movie_id FROM ({PARSED_TITLES_SQL})) ORDER BY n DESC, movie_id
"""

MOVIE_MEAN_SCORE_SQL = f"""
SELECT movie_id, count(*) AS ratings, avg(score) AS mean_score FROM ({PARSED_RATINGS_SQL}) GROUP BY movie_id
"""

MOVIE_DISTINCT_RATERS_SQL = f"""
SELECT movie_id, count(DISTINCT user_id) AS raters FROM ({PARSED_RATINGS_SQL}) GROUP BY movie_id
"""

USER_RATING_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS ratings, count(DISTINCT movie_id) AS movies,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ({PARSED_RATINGS_SQL}) GROUP BY user_id
"""

RATINGS_BY_MONTH_SQL = f"""
SELECT strftime(rated_at, '%Y-%m') AS month, count(*) AS ratings, count(DISTINCT user_id) AS users,
       count(DISTINCT movie_id) AS movies, avg(score) AS mean_score
FROM ({PARSED_RATINGS_SQL}) GROUP BY 1
"""
