"""Catalogue of the batch jobs by name, for running them from the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keyfold.plans import (
    accounts,
    books,
    ingest,
    orders,
    people,
    people_json,
    quality,
    ratings,
    roundtrip,
    similar,
    staging,
    videos,
    weather,
)

_MODULES = [orders, people, weather, ratings, similar, books, people_json, quality, videos, accounts, roundtrip, ingest, staging]


def batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, tables_dir)`` job of the plan modules, by function name."""
    found = {}
    for module in _MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
