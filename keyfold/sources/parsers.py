"""Parse rules for the raw line tables.

Each ``check_*`` function takes a line table (``line_id``, ``line``) and returns every
line with its typed fields and a ``reason`` column: NULL when the line counts,
otherwise short text naming the first rule it breaks. ``parse_*`` keeps the lines
that count and ``rejects`` keeps the others, so every line lands in exactly one of
the two, and both are computed by the same expressions in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import (
    EXACT_DECIMAL,
    EXACT_LIMIT,
    PLAIN_NUMBER_PATTERN,
    blank_fields,
    drop_cr,
    field,
    fields,
    integer_text,
    number_double,
    number_text,
    split_literal,
)
from keyfold.operators.rows import keep_rows

# Blank characters that separate rating fields.
_B = r"[ \t\r]"
# A counting rating line: user, movie (integers), score (sign, digits, optional fraction),
# Unix seconds (integer), separated by blank runs, then optionally more fields.
RATING_LINE = (
    rf"\A{_B}*[+-]?[0-9]+{_B}+[+-]?[0-9]+{_B}+[+-]?[0-9]+(?:\.[0-9]+)?{_B}+[+-]?[0-9]+(?:{_B}[\s\S]*)?\z"
)
# A counting people line (trailing CR dropped): integer id, any name without a comma,
# integer age and friend count, each integer with optional blanks; then optionally more fields.
_INT = r"[ \t]*[+-]?[0-9]+[ \t]*"
PEOPLE_LINE = rf"\A{_INT},[^,]*,{_INT},{_INT}(?:,[\s\S]*)?\z"

# Unix seconds between years 1 and 9999, beyond which many readers know no timestamps.
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300799


def _reasons(*rules: tuple[Column, str]) -> Column:
    """First failing rule's text, NULL when none fails."""
    out = None
    for failed, text in rules:
        out = F.when(failed, F.lit(text)) if out is None else out.when(failed, F.lit(text))
    return out


def check_order_lines(raw: DataFrame) -> DataFrame:
    """Comma-separated orders: customer id, item id, amount; at least three fields, amount a number.

    Every number counts, whatever its size. ``amount_exact`` is NULL for the rare amount that
    the decimal type can't hold exactly or that could make a sum overflow.
    """
    f = fields("line", ",")
    text = number_text(field(f, 2))
    amount = text.try_cast("double")
    exact = text.try_cast(EXACT_DECIMAL)
    fits = (F.abs(amount) < EXACT_LIMIT) & (exact.cast("double") == amount)
    return raw.select(
        "line_id",
        "line",
        field(f, 0).alias("customer_id"),
        field(f, 1).alias("item_id"),
        amount.alias("amount"),
        F.when(fits, exact).alias("amount_exact"),
        _reasons(
            (F.size(f) < 3, "fewer than 3 fields"),
            (text.isNull(), "amount is not a number"),
        ).alias("reason"),
    )


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Typed order lines: ``line_id, customer_id, item_id, amount`` (double)."""
    return counted(check_order_lines(raw)).select("line_id", "customer_id", "item_id", "amount")


def check_people_lines(raw: DataFrame) -> DataFrame:
    """Comma-separated people: id, name, age, friends; fields 0, 2 and 3 integers.

    One anchored pattern validates a whole line; the casts then parse the already
    validated fields, and the per-field reason is worked out only for rejected lines.
    """
    text = drop_cr("line")
    f = split_literal(text, ",")
    shaped = text.rlike(PEOPLE_LINE)
    pid, age, friends = (field(f, i).try_cast("bigint") for i in (0, 2, 3))
    ok = shaped & pid.isNotNull() & age.isNotNull() & friends.isNotNull()
    return raw.select(
        "line_id",
        "line",
        F.when(ok, pid).alias("id"),
        F.when(ok, field(f, 1)).alias("name"),
        F.when(ok, age).alias("age"),
        F.when(ok, friends).alias("friends"),
        F.when(
            ~ok,
            _reasons(
                (F.size(f) < 4, "fewer than 4 fields"),
                (integer_text(field(f, 0)).isNull(), "id is not an integer"),
                (integer_text(field(f, 2)).isNull(), "age is not an integer"),
                (integer_text(field(f, 3)).isNull(), "friends is not an integer"),
            ),
        ).alias("reason"),
    )


def parse_people_lines(raw: DataFrame) -> DataFrame:
    """Typed people: ``line_id, id, name, age, friends``; the name keeps any leading blank."""
    return counted(check_people_lines(raw)).select("line_id", "id", "name", "age", "friends")


def check_weather_lines(raw: DataFrame) -> DataFrame:
    """Comma-separated readings: station, date, element, value; value a number."""
    f = fields("line", ",")
    value = number_double(field(f, 3))
    return raw.select(
        "line_id",
        "line",
        field(f, 0).alias("station"),
        field(f, 1).alias("date_text"),
        field(f, 2).alias("element"),
        value.alias("value"),
        field(f, 3).alias("value_text"),
        _reasons(
            (F.size(f) < 4, "fewer than 4 fields"),
            (value.isNull(), "value is not a number"),
        ).alias("reason"),
    )


def parse_weather_lines(raw: DataFrame) -> DataFrame:
    """Typed readings: ``line_id, station, element, value``; element kept exactly as written."""
    return counted(check_weather_lines(raw)).select("line_id", "station", "element", "value")


def check_rating_lines(raw: DataFrame) -> DataFrame:
    """Blank-separated ratings: user, movie, score, Unix seconds.

    One anchored pattern validates a whole line; the casts then parse the already
    validated fields, and the per-field reason is worked out only for rejected lines.
    A time outside years 1 to 9999 counts, but its ``rated_at`` is NULL.
    """
    f = blank_fields("line")
    shaped = F.col("line").rlike(RATING_LINE)
    user, movie, secs = (field(f, i).try_cast("bigint") for i in (0, 1, 3))
    score = field(f, 2).try_cast("double")
    ok = shaped & user.isNotNull() & movie.isNotNull() & secs.isNotNull()
    return raw.select(
        "line_id",
        "line",
        F.when(ok, user).alias("user_id"),
        F.when(ok, movie).alias("movie_id"),
        F.when(ok, score).alias("score"),
        F.when(ok & secs.between(_MIN_SECONDS, _MAX_SECONDS), F.timestamp_seconds(secs)).alias("rated_at"),
        F.when(
            ~ok,
            _reasons(
                (F.size(f) < 4, "fewer than 4 fields"),
                (integer_text(field(f, 0)).isNull(), "user id is not an integer"),
                (integer_text(field(f, 1)).isNull(), "movie id is not an integer"),
                (number_double(field(f, 2), PLAIN_NUMBER_PATTERN).isNull(), "score is not a number"),
                (F.lit(True), "time is not an integer"),
            ),
        ).alias("reason"),
    )


def parse_rating_lines(raw: DataFrame) -> DataFrame:
    """Typed ratings: ``line_id, user_id, movie_id, score, rated_at`` (UTC instant)."""
    return counted(check_rating_lines(raw)).select("line_id", "user_id", "movie_id", "score", "rated_at")


def rated_movies(raw: DataFrame) -> DataFrame:
    """Movie id of every rating line whose second blank-separated field is an integer.

    This is the looser rule of the popularity counts: no other field is examined.
    """
    movie = integer_text(field(blank_fields("line"), 1))
    return keep_rows(raw.select(movie.alias("movie_id")), F.col("movie_id").isNotNull())


def check_title_lines(raw: DataFrame) -> DataFrame:
    """Pipe-separated titles: movie id, title, release date, genres; id an integer."""
    f = fields("line", "|")
    movie = integer_text(field(f, 0))
    return raw.select(
        "line_id",
        "line",
        movie.alias("movie_id"),
        field(f, 1).alias("title"),
        field(f, 3).alias("genres"),
        _reasons(
            (F.size(f) < 2, "fewer than 2 fields"),
            (movie.isNull(), "movie id is not an integer"),
        ).alias("reason"),
    )


def parse_title_lines(raw: DataFrame) -> DataFrame:
    """Typed titles, one row per counting line: ``line_id, movie_id, title``."""
    return counted(check_title_lines(raw)).select("line_id", "movie_id", "title")


def counted(checked: DataFrame) -> DataFrame:
    """The lines of a checked table that count."""
    return keep_rows(checked, F.col("reason").isNull())


def rejects(checked: DataFrame, source_table: str) -> DataFrame:
    """Lines that do not count, as ``source_table, line_id, line, reason``."""
    return keep_rows(checked, F.col("reason").isNotNull()).select(
        F.lit(source_table).alias("source_table"), "line_id", "line", "reason"
    )
