"""Parquet folders sorted along a space-filling curve, so that range filters on either of two columns skip files.

Both columns are turned into ranks, so that skewed values spread evenly, and the bits of the two ranks
take turns in a row's place on the curve. A stretch of the curve is a small rectangle: each file holds
a narrow range of both columns, which its statistics tell to readers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from keyfold.sources.catalog import quote

#: Each column is cut into 2 to this many ranks.
RANK_BITS = 8
#: With fewer files a filter on one of two columns would have to read too large a share of them.
LEAST_FILES = 256
ROWS_PER_FILE = 1_000_000


def _number(column: str, kind: DataType) -> Column:
    """The column's values as doubles in the same order."""
    value = F.col(quote(column))
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        value = F.unix_micros(value.cast("timestamp"))
    elif isinstance(kind, DateType):
        value = F.unix_date(value)
    return value.cast("double")


def curve_place(first: Column, second: Column, bits: int = RANK_BITS) -> Column:
    """The two ranks' bits by turns, the highest of ``first`` in front."""
    one = F.lit(1)
    pairs = [
        F.shiftleft(F.shiftright(rank, bit).bitwiseAND(one), 2 * bit + ahead)
        for bit in range(bits)
        for rank, ahead in ((first, 1), (second, 0))
    ]
    return reduce(Column.bitwiseOR, pairs)


def write_clustered(rows: DataFrame, path: str, columns: tuple[str, str]) -> None:
    """Write all rows and columns, unchanged, to a new Parquet folder clustered by two columns.

    The columns hold numbers, dates or times; NULLs come last. Rows that share both values may be spread
    over several files, so none grows beyond its share.
    """
    levels, names = 1 << RANK_BITS, ["first number", "second number"]
    numbers = [_number(c, rows.schema[c].dataType).alias(n) for c, n in zip(columns, names)]
    measured = rows.select(*numbers)
    quantiles = measured.approxQuantile(names, [i / levels for i in range(1, levels)], 1 / (4 * levels))
    # A frequent value is a bound for several ranks; it counts as the last of them.
    bounds = [sorted(set(found)) for found in quantiles]
    splits = [[-float("inf"), *(b for b in found if abs(b) != float("inf")), float("inf")] for found in bounds]
    splits = [found if len(found) > 2 else [-float("inf"), 0.0, float("inf")] for found in splits]
    buckets = ["first bucket", "second bucket"]
    cut = Bucketizer(inputCols=names, outputCols=buckets, splitsArray=splits, handleInvalid="keep")
    ranks = []
    for bucket, found, split in zip(buckets, quantiles, splits):
        of_split = [sum(q <= s for q in found) for s in split[:-1]] + [levels - 1]
        ranks.append(F.get(F.lit(of_split), F.col(bucket).cast("int")))
    placed = cut.transform(rows.select("*", *numbers)).withColumn("curve place", curve_place(*ranks))
    files = max(LEAST_FILES, -(-rows.count() // ROWS_PER_FILE))
    spread = F.xxhash64(*[F.col(quote(c)) for c in rows.columns])
    parts = placed.repartitionByRange(files, "curve place", spread).sortWithinPartitions("curve place")
    parts.select(*[quote(c) for c in rows.columns]).write.mode("errorifexists").parquet(path)
