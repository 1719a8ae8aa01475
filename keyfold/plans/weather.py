"""Weather station jobs over raw comma-separated daily readings.

Readings are ``station, date, element, value, flags..., time``; values are integer
tenths kept unconverted. Element names are matched exactly as written: the minimum
takes ``TMIN`` by equality, the maximum takes any element containing ``TMAX``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import field, fields
from keyfold.operators.asof import latest_before
from keyfold.operators.rows import keep_rows
from keyfold.session import scratch_path
from keyfold.sinks.quarantine import parse_and_route
from keyfold.sources.line_tables import counting_lines, loosely_counted


# Jobs of this module that take (spark, tables_dir).
JOBS = [
    "parse_weather_lines",
    "station_min_temperature",
    "station_max_temperature",
    "station_min_temperature_text",
    "station_temperature_range",
    "station_element_counts",
    "station_yearly_extremes",
    "station_daily_readings",
    "station_highs_after_lows",
    "weather_period_percentiles",
]


def parse_weather_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw weather lines as typed readings ``line_id, station, element, value``; bad lines go to the quarantine."""
    return parse_and_route(spark, tables_dir, "weather_lines", ["station", "element", "value"])


def _readings(spark: SparkSession, tables_dir: str, condition) -> DataFrame:
    """Counting readings that also meet ``condition``, selected in the parse's own projection."""
    return counting_lines(spark, tables_dir, "weather_lines", condition)


def _is_tmin(element):
    return element == F.lit("TMIN")


def _is_tmax(element):
    return element.contains("TMAX")


def station_min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN reading per station, compared as numbers."""
    readings = _readings(spark, tables_dir, _is_tmin(F.col("element")))
    return readings.groupBy("station").agg(F.min("value").alias("min_value"))


def station_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest reading per station over elements containing TMAX (case-sensitive)."""
    readings = _readings(spark, tables_dir, _is_tmax(F.col("element")))
    return readings.groupBy("station").agg(F.max("value").alias("max_value"))


def station_min_temperature_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest TMIN value per station compared as text, never parsed.

    Text order is code-point order, so ``-135`` sorts below ``-148`` and ``10`` below
    ``9``; this reproduces jobs that compare the raw field instead of its number.
    """

    def from_lines(lines: DataFrame) -> DataFrame:
        f = fields("line", ",")
        raw = lines.select(
            field(f, 0).alias("station"), field(f, 2).alias("element"), field(f, 3).alias("value_text"), F.size(f).alias("n")
        )
        return keep_rows(raw, (F.col("n") >= 4) & _is_tmin(F.col("element"))).select("station", "value_text")

    def from_typed(typed: DataFrame) -> DataFrame:
        return typed.where(_is_tmin(F.col("element"))).select("station", "value_text")

    counted = loosely_counted(spark, tables_dir, "weather_lines", from_lines, from_typed)
    return counted.groupBy("station").agg(F.min("value_text").alias("min_text"))


def station_temperature_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: lowest TMIN, highest TMAX and the spread between them, in one pass."""
    is_min, is_max = _is_tmin(F.col("element")), _is_tmax(F.col("element"))
    ranges = (
        _readings(spark, tables_dir, is_min | is_max)
        .groupBy("station")
        .agg(
            F.min(F.when(is_min, F.col("value"))).alias("min_tmin"),
            F.max(F.when(is_max, F.col("value"))).alias("max_tmax"),
        )
    )
    return ranges.withColumn("spread", F.col("max_tmax") - F.col("min_tmin"))


def station_element_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings per station and element (element exactly as written); the value is not examined."""

    def from_lines(lines: DataFrame) -> DataFrame:
        f = fields("line", ",")
        raw = lines.select(field(f, 0).alias("station"), field(f, 2).alias("element"), F.size(f).alias("n_fields"))
        return keep_rows(raw, F.col("n_fields") >= 3).select("station", "element")

    counted = loosely_counted(spark, tables_dir, "weather_lines", from_lines, lambda typed: typed.select("station", "element"))
    return counted.groupBy("station", "element").agg(F.count(F.lit(1)).alias("n"))


def station_daily_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per station, date and element, with its first and last reading and how many there are.

    Late and repeated lines fall to their own date, so both readings can be checked against the
    original lines. Lines whose date is no calendar date written as eight digits are left out.
    """
    day = F.try_to_timestamp("date_text", F.lit("yyyyMMdd")).cast("date")
    readings = _readings(spark, tables_dir, F.col("date_text").rlike(r"\A[0-9]{8}\z")).withColumn("reading_date", day)
    return readings.where("reading_date IS NOT NULL").groupBy("station", "reading_date", "element").agg(
        F.min_by("value", "line_id").alias("value"),
        F.min("line_id").alias("first_line_id"),
        F.max_by("value", "line_id").alias("last_value"),
        F.max("line_id").alias("last_line_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("value").alias("distinct_values"),
    )


def station_highs_after_lows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's daily high with the latest low of an earlier day, however long ago, and the rise between them."""
    is_min, is_max = _is_tmin(F.col("element")), _is_tmax(F.col("element"))
    day = F.try_to_timestamp("date_text", F.lit("yyyyMMdd")).cast("date")
    readings = _readings(spark, tables_dir, F.col("date_text").rlike(r"\A[0-9]{8}\z") & (is_min | is_max))
    days = readings.withColumn("reading_date", day).where("reading_date IS NOT NULL").groupBy("station", "reading_date").agg(
        F.max(F.when(is_max, F.col("value"))).alias("high"), F.min(F.when(is_min, F.col("value"))).alias("low")
    )
    highs = days.where("high IS NOT NULL").select("station", "reading_date", "high")
    lows = days.where("low IS NOT NULL").select("station", "reading_date", "low")
    found = latest_before(highs, lows, "station", "reading_date", ["low"], "low_date")
    return found.withColumn("rise", F.col("high") - F.col("low"))


#: Size of a day's sketch: its ranks are off by about 0.2%, and it holds a few thousand values at most.
SKETCH_SIZE = 2000


def daily_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quantile sketch of all stations' readings per element and day."""
    day = F.try_to_timestamp("date_text", F.lit("yyyyMMdd")).cast("date")
    readings = _readings(spark, tables_dir, F.col("date_text").rlike(r"\A[0-9]{8}\z")).withColumn("reading_date", day)
    sketch = F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch")
    return readings.where("reading_date IS NOT NULL").groupBy("element", "reading_date").agg(sketch)


def period_percentiles(summaries: DataFrame) -> DataFrame:
    """``element, period, n, p10, p50, p90`` for every month (``yyyy-mm``) and year (``yyyy``), from daily summaries alone."""
    month = F.date_format("reading_date", "yyyy-MM")
    months = summaries.groupBy("element", month.alias("period")).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    years = months.groupBy("element", F.substring("period", 1, 4).alias("period")).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    shares = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return months.unionByName(years).select(
        "element", "period", F.kll_sketch_get_n_double("sketch").alias("n"),
        *[F.kll_sketch_get_quantile_double("sketch", F.lit(share)).alias(name) for name, share in shares.items()],
    )


def weather_period_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentiles of the readings of every month and year, answered from stored daily summaries."""
    path = scratch_path(spark, "daily-summaries")
    daily_summaries(spark, tables_dir).write.parquet(path)
    return period_percentiles(spark.read.parquet(path))


def station_yearly_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar year: lowest TMIN, highest TMAX and the number of such readings.

    The year is the first four digits of the ``yyyymmdd`` date field; readings whose
    date is not eight digits are left out. Late readings count in their own year.
    """
    is_min, is_max = _is_tmin(F.col("element")), _is_tmax(F.col("element"))
    dated = F.col("date_text").rlike(r"\A[0-9]{8}\z")
    readings = _readings(spark, tables_dir, (is_min | is_max) & dated)
    return readings.groupBy("station", F.substring("date_text", 1, 4).cast("int").alias("year")).agg(
        F.min(F.when(is_min, F.col("value"))).alias("min_tmin"),
        F.max(F.when(is_max, F.col("value"))).alias("max_tmax"),
        F.count(F.lit(1)).alias("readings"),
    )


# Reference SQL (DuckDB) for the weather jobs, over the table ``weather_lines``.
WEATHER_FIELDS_SQL = r"""
SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM weather_lines
"""

PARSED_WEATHER_SQL = rf"""
SELECT line_id, f[1] AS station, f[3] AS element, CAST(trim(f[4], ' ' || chr(9)) AS DOUBLE) AS value, f[2] AS date_text
FROM ({WEATHER_FIELDS_SQL})
WHERE len(f) >= 4 AND regexp_matches(f[4], '^[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*$')
"""

PARSE_WEATHER_LINES_SQL = f"SELECT line_id, station, element, value FROM ({PARSED_WEATHER_SQL})"

STATION_YEARLY_EXTREMES_SQL = f"""
SELECT station, CAST(substr(date_text, 1, 4) AS INTEGER) AS year,
       min(CASE WHEN element = 'TMIN' THEN value END) AS min_tmin,
       max(CASE WHEN contains(element, 'TMAX') THEN value END) AS max_tmax, count(*) AS readings
FROM ({PARSED_WEATHER_SQL})
WHERE (element = 'TMIN' OR contains(element, 'TMAX')) AND regexp_matches(date_text, '^[0-9]{{8}}$')
GROUP BY 1, 2
"""

STATION_MIN_TEMPERATURE_SQL = f"""
SELECT station, min(value) AS min_value FROM ({PARSED_WEATHER_SQL}) WHERE element = 'TMIN' GROUP BY station
"""

STATION_MAX_TEMPERATURE_SQL = f"""
SELECT station, max(value) AS max_value FROM ({PARSED_WEATHER_SQL}) WHERE contains(element, 'TMAX') GROUP BY station
"""

STATION_MIN_TEMPERATURE_TEXT_SQL = f"""
SELECT f[1] AS station, min(f[4]) AS min_text FROM ({WEATHER_FIELDS_SQL})
WHERE len(f) >= 4 AND f[3] = 'TMIN' GROUP BY f[1]
"""

STATION_TEMPERATURE_RANGE_SQL = f"""
SELECT station, min_tmin, max_tmax, max_tmax - min_tmin AS spread FROM (
  SELECT station, min(CASE WHEN element = 'TMIN' THEN value END) AS min_tmin,
         max(CASE WHEN contains(element, 'TMAX') THEN value END) AS max_tmax
  FROM ({PARSED_WEATHER_SQL}) WHERE element = 'TMIN' OR contains(element, 'TMAX') GROUP BY station)
"""

STATION_ELEMENT_COUNTS_SQL = f"""
SELECT f[1] AS station, f[3] AS element, count(*) AS n FROM ({WEATHER_FIELDS_SQL})
WHERE len(f) >= 3 GROUP BY f[1], f[3]
"""

STATION_DAILY_READINGS_SQL = r"""
WITH readings AS (
  SELECT line_id, f[1] AS station, f[3] AS element, CAST(trim(f[4], ' ' || chr(9)) AS DOUBLE) AS value,
         CAST(try_strptime(f[2], '%Y%m%d') AS DATE) AS reading_date
  FROM (SELECT line_id, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM weather_lines)
  WHERE len(f) >= 4 AND regexp_matches(f[4], '^[ \t]*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?[ \t]*$')
    AND regexp_matches(f[2], '^[0-9]{8}$'))
SELECT station, reading_date, element, arg_min(value, line_id) AS value, min(line_id) AS first_line_id,
       arg_max(value, line_id) AS last_value, max(line_id) AS last_line_id, count(*) AS lines,
       count(DISTINCT value) AS distinct_values
FROM readings WHERE reading_date IS NOT NULL GROUP BY station, reading_date, element
"""

STATION_HIGHS_AFTER_LOWS_SQL = f"""
WITH days AS (SELECT * FROM ({PARSED_WEATHER_SQL.strip()}) WHERE regexp_matches(date_text, '^[0-9]{{8}}$')),
     dated AS (SELECT *, CAST(try_strptime(date_text, '%Y%m%d') AS DATE) AS reading_date FROM days),
     highs AS (SELECT station, reading_date, max(value) AS high FROM dated
               WHERE contains(element, 'TMAX') AND reading_date IS NOT NULL GROUP BY ALL),
     lows AS (SELECT station, reading_date AS low_date, min(value) AS low FROM dated
              WHERE element = 'TMIN' AND reading_date IS NOT NULL GROUP BY ALL)
SELECT h.station, reading_date, high, low_date, low, high - low AS rise
FROM highs h ASOF LEFT JOIN lows l ON h.station = l.station AND h.reading_date > l.low_date
"""
