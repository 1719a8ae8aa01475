"""Finding where two copies of a table differ, by digests over ranges of their key.

Ranges form a binary tree: cutting the last bit off a range's number gives the range above it, so
range ``n`` at height ``h`` holds the keys from ``n * 2**h`` up to, but without, ``(n + 1) * 2**h``.
Digests of the lowest ranges are added up in one aggregate for each copy, and only these sums are
compared. The few ranges further up serve to tell a source which stretches of keys are wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.sinks.files import MICROS_NTZ, MICROS_TZ
from keyfold.sources.catalog import quote

#: Rows that a lowest range has on average: what is reloaded around each damaged row.
ROWS_PER_RANGE = 32
#: Most ranges near the top of the tree that one filter names.
WANTED_STRETCHES = 64

_WHOLE = {"ignoreNullFields": "false", "timestampNTZFormat": MICROS_NTZ, "timestampFormat": MICROS_TZ}


def key_range(key: str, height: int) -> Column:
    """The number of a key's range at a height of the tree; NULL keys have a range of their own, NULL."""
    return F.shiftright(F.col(quote(key)).cast("long"), height)


def range_height(rows: DataFrame, key: str) -> int:
    """The height at which ranges hold about ``ROWS_PER_RANGE`` rows, from the spread of the keys."""
    low, high, n = rows.agg(F.min(quote(key)), F.max(quote(key)), F.count(quote(key))).first()
    return max(0, (int(high) - int(low) + 1) * ROWS_PER_RANGE // n).bit_length() - 1 if n else 0


def range_digests(rows: DataFrame, key: str, height: int) -> DataFrame:
    """``key_range, rows, low, high``: the number of rows in each range and the sums of their 64-bit digests' halves.

    A digest covers names and values of all columns, nested NULLs included. Sums don't depend on the
    order of rows, and repeated rows count each time.
    """
    digest = F.xxhash64(F.to_json(F.struct(*[F.col(quote(c)) for c in rows.columns]), _WHOLE))
    each = rows.select(key_range(key, height).alias("key_range"), digest.alias("digest"))
    return each.groupBy("key_range").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("digest").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
        F.sum(F.shiftright("digest", 32)).alias("high"),
    )


def differing_ranges(one: DataFrame, other: DataFrame, key: str, height: int) -> DataFrame:
    """``key_range`` of every range in which the two copies don't hold the same rows."""
    sums = ["rows", "low", "high"]
    signed = [range_digests(one, key, height), range_digests(other, key, height).select("key_range", *[(-F.col(c)).alias(c) for c in sums])]
    both = signed[0].unionByName(signed[1]).groupBy("key_range").agg(*[F.sum(c).alias(c) for c in sums])
    return both.where(" OR ".join(f"{c} != 0" for c in sums)).select("key_range")


def in_stretches(ranges: DataFrame, key: str, height: int) -> Column:
    """A filter on the key that a source can use to skip data; it lets through all keys of the given ranges.

    It names the ranges at the lowest height where there are at most ``WANTED_STRETCHES`` of them, so
    it stays short however many ranges there are, and may let through keys between them.
    """
    low, high, missing = ranges.agg(F.min("key_range"), F.max("key_range"), F.count_if(F.isnull("key_range"))).first()
    wanted = F.col(quote(key)).isNull() if missing else F.lit(False)
    if low is None:
        return wanted
    up = 0
    while (high >> up) - (low >> up) >= WANTED_STRETCHES:
        up += 1
    top = sorted(r["top"] for r in ranges.where("key_range IS NOT NULL").select(F.shiftright("key_range", up).alias("top")).distinct().collect())
    for n in top:
        first, last = n << up + height, (n + 1 << up + height) - 1
        wanted = wanted | F.col(quote(key)).between(F.lit(first), F.lit(last))
    return wanted
