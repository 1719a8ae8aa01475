"""Repairing a published table: only the key ranges in which it differs from its source are loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from keyfold.operators.digests import differing_ranges, in_stretches, key_range, range_height
from keyfold.plans.ingest import IngestJob, read_source, stable_name, store_version, target_name
from keyfold.session import scratch_path
from keyfold.sources.catalog import quote


def repair_table(spark: SparkSession, job: IngestJob, source: str, key: str) -> DataFrame:
    """Publish a version that equals the source, made of the published one and reloaded key ranges.

    Returns the new version's rows with ``reloaded``, which tells whether a row's key lies in a reloaded
    range. The version before stays readable by its own name. Where nothing differs, no version is added.
    ``key`` is a column of whole numbers; it may repeat and hold NULLs. The source must not change
    meanwhile. A table whose columns changed needs a full load instead and raises.
    """
    wanted, stable = read_source(spark, job, source), stable_name(job, target_name(job, source))
    published = spark.table(stable)
    if [(f.name, f.dataType) for f in wanted.schema] != [(f.name, f.dataType) for f in published.schema]:
        raise ValueError(f"the columns of {source!r} have changed since it was published; load it again")
    if not isinstance(wanted.schema[key].dataType, IntegralType):
        raise ValueError(f"ranges need a key of whole numbers, not {wanted.schema[key].dataType.simpleString()}")

    height = range_height(wanted, key)
    path = scratch_path(spark, "differing-ranges")
    differing_ranges(published, wanted, key, height).write.parquet(path)
    ranges = spark.read.parquet(path)
    # Names with a blank can't clash with the table's own columns.
    marked = ranges.select(F.col("key_range").alias("damaged range"), F.lit(True).alias("is damaged"))
    damaged = key_range(key, height).eqNullSafe(F.col("damaged range"))
    if not ranges.isEmpty():
        reloaded = wanted.where(in_stretches(ranges, key, height)).join(marked, damaged, "left_semi")
        store_version(spark, job, source, published.join(marked, damaged, "left_anti").unionByName(reloaded))
    rows = spark.table(stable)
    found = F.coalesce(F.col("is damaged"), F.lit(False)).alias("reloaded")
    return rows.join(marked, damaged, "left").select(*[rows[quote(c)] for c in rows.columns], found)
