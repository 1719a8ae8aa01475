"""Column expressions for reading raw text lines by field position.

Everything here builds native Spark expressions (regex, split, try_cast), so a
parse stays inside whole-stage code generation and never leaves the JVM.
Blanks are spaces and tabs unless a rule says otherwise.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# One integer after trimming blanks: optional sign, then ASCII digits.
INTEGER_PATTERN = r"\A[ \t]*[+-]?[0-9]+[ \t]*\z"
# One number after trimming blanks: optional sign, digits, optional fraction, optional exponent.
NUMBER_PATTERN = r"\A[ \t]*[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?[ \t]*\z"
# A score: optional sign, digits, optional fraction; no exponent.
PLAIN_NUMBER_PATTERN = r"\A[ \t]*[+-]?[0-9]+(?:\.[0-9]+)?[ \t]*\z"
BLANKS = " \t"

# Exact decimal type used for money sums, and the size up to which single amounts are held
# in it: 10^13 such amounts still add up without overflow.
EXACT_DECIMAL = "decimal(38,10)"
EXACT_LIMIT = 1e15


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_cr(line: Column | str) -> Column:
    """Remove exactly one trailing carriage return (a CRLF file read as LF lines)."""
    return F.regexp_replace(_col(line), r"\r\z", "")


def split_literal(text: Column | str, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty pieces."""
    return F.split(_col(text), re.escape(sep), -1)


def fields(line: Column | str, sep: str) -> Column:
    """Fields of a delimited line: one trailing CR dropped, split at every literal separator."""
    return split_literal(drop_cr(line), sep)


def blank_fields(line: Column | str) -> Column:
    """Fields separated by runs of spaces, tabs or CRs, ignoring leading and trailing runs."""
    return F.regexp_extract_all(_col(line), F.lit(r"[^ \t\r]+"), 0)


def field(arr: Column, i: int) -> Column:
    """Zero-based field, NULL when the line is too short."""
    return F.get(arr, i)


def trim_blanks(text: Column) -> Column:
    """Text without leading and trailing spaces and tabs."""
    return F.btrim(text, F.lit(BLANKS))


def integer_text(text: Column) -> Column:
    """BIGINT value of an integer field, or NULL when it is not one or does not fit 64 bits.

    The pattern only tests the field (no capture), and the cast does the parsing.
    """
    return F.when(text.rlike(INTEGER_PATTERN), trim_blanks(text).try_cast("bigint"))


def number_text(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """The trimmed text of a numeric field, or NULL when the field is not a number."""
    return F.when(text.rlike(pattern), trim_blanks(text))


def number_double(text: Column, pattern: str = NUMBER_PATTERN) -> Column:
    """Nearest double of a numeric field, or NULL."""
    return number_text(text, pattern).try_cast("double")


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward negative infinity, for b > 0 (``-7 floor_div 2 = -4``)."""
    # a - pmod(a, b) is an exact multiple of b, so the decimal quotient is an exact integer.
    return ((a - F.pmod(a, b)).cast("decimal(38,0)") / b).cast("bigint")


def words(line: Column | str) -> Column:
    """The minimal word tokeniser: one trailing CR dropped, full stops deleted, split at
    each single space; empty pieces are kept, so a blank line is one empty word."""
    return F.split(F.replace(drop_cr(line), F.lit("."), F.lit("")), " ", -1)
