"""Social-network people jobs over raw comma-separated people lines.

People lines are ``id, name, age, friends``; some files pad each field with a blank
after the comma, which the integer rule accepts. Means are computed from an exact
integer sum and count; the floored mean rounds toward negative infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import floor_div
from keyfold.sinks.quarantine import parse_and_route
from keyfold.sources.line_tables import counting_lines


PEOPLE_COLUMNS = ["id", "name", "age", "friends"]

# Jobs of this module that take (spark, tables_dir).
JOBS = [
    "parse_people_lines",
    "friends_by_age",
    "exact_mean_friends_by_age",
    "friends_stats_by_age",
    "age_histogram",
    "teen_people",
]


def parse_people_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw people lines as a named, typed table ``line_id, id, name, age, friends``; bad lines go to the quarantine."""
    return parse_and_route(spark, tables_dir, "people_lines", PEOPLE_COLUMNS)


def counted_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People lines that count, as typed rows."""
    return counting_lines(spark, tables_dir, "people_lines").select("line_id", *PEOPLE_COLUMNS)


def _sums_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        counted_people(spark, tables_dir)
        .groupBy("age")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.col("friends").cast("decimal(38,0)")).alias("friends_sum"),
            F.min("friends").alias("min_friends"),
            F.max("friends").alias("max_friends"),
        )
    )


def friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean friend count per age, floored toward negative infinity (-3.5 gives -4)."""
    sums = _sums_by_age(spark, tables_dir)
    return sums.select("age", floor_div(F.col("friends_sum"), F.col("n")).alias("mean_friends"))


def exact_mean_friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, unrounded mean friend count per age."""
    sums = _sums_by_age(spark, tables_dir)
    return sums.select("age", (F.col("friends_sum").cast("double") / F.col("n")).alias("mean_friends"))


def friends_stats_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per age: number of people, smallest, largest and exact mean friend count."""
    sums = _sums_by_age(spark, tables_dir)
    return sums.select(
        "age", "n", "min_friends", "max_friends", (F.col("friends_sum").cast("double") / F.col("n")).alias("mean_friends")
    )


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of people per age, ordered by age."""
    people = counted_people(spark, tables_dir)
    return people.groupBy("age").agg(F.count(F.lit(1)).alias("n")).orderBy("age")


# Parameterised SQL over the registered view of parsed people.
TEEN_PEOPLE_QUERY = "SELECT * FROM {people} WHERE age BETWEEN :low AND :high"


def teen_people(
    spark: SparkSession, tables_dir: str, low: int = 13, high: int = 19, view: str = "parsed_people"
) -> DataFrame:
    """People aged ``low`` to ``high`` inclusive, answered by Spark SQL over a named view.

    The parsed people are registered as the session's temporary view ``view`` so any
    SQL user can query them by name; the bounds are bound as named parameters, not
    pasted into the text.
    """
    counted_people(spark, tables_dir).createOrReplaceTempView(view)
    return spark.sql(TEEN_PEOPLE_QUERY.format(people=view), args={"low": low, "high": high})


# Reference SQL (DuckDB) for the people jobs, over the table ``people_lines``.
PARSED_PEOPLE_SQL = r"""
SELECT line_id, CAST(trim(f[1], ' ' || chr(9)) AS BIGINT) AS id, f[2] AS name,
       CAST(trim(f[3], ' ' || chr(9)) AS BIGINT) AS age, CAST(trim(f[4], ' ' || chr(9)) AS BIGINT) AS friends
FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM people_lines)
WHERE len(f) >= 4
  AND regexp_matches(f[1], '^[ \t]*[+-]?[0-9]+[ \t]*$')
  AND regexp_matches(f[3], '^[ \t]*[+-]?[0-9]+[ \t]*$')
  AND regexp_matches(f[4], '^[ \t]*[+-]?[0-9]+[ \t]*$')
"""

FRIENDS_BY_AGE_SQL = f"""
SELECT age, CAST(floor(sum(friends) / count(*)) AS BIGINT) AS mean_friends
FROM ({PARSED_PEOPLE_SQL}) GROUP BY age
"""

EXACT_MEAN_FRIENDS_BY_AGE_SQL = f"""
SELECT age, CAST(sum(friends) AS DOUBLE) / count(*) AS mean_friends FROM ({PARSED_PEOPLE_SQL}) GROUP BY age
"""

FRIENDS_STATS_BY_AGE_SQL = f"""
SELECT age, count(*) AS n, min(friends) AS min_friends, max(friends) AS max_friends,
       CAST(sum(friends) AS DOUBLE) / count(*) AS mean_friends
FROM ({PARSED_PEOPLE_SQL}) GROUP BY age
"""

AGE_HISTOGRAM_SQL = f"SELECT age, count(*) AS n FROM ({PARSED_PEOPLE_SQL}) GROUP BY age ORDER BY age"

TEEN_PEOPLE_SQL = f"SELECT * FROM ({PARSED_PEOPLE_SQL}) WHERE age BETWEEN 13 AND 19"
