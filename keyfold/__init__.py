"""keyfold: keyed analytics and table ingestion on Spark DataFrames.

The library turns raw text tables (one row per line) and catalog tables into
typed DataFrames, computes keyed aggregates, rankings and lookups with native
Spark expressions, and publishes versioned table snapshots and incremental
loads. Every job is a plain function that returns a lazy DataFrame, so Catalyst
plans the whole job and nothing but schema-sized metadata reaches the driver.
"""

__version__ = "0.1.0"
