"""As-of joins: each row with the latest earlier event of its key, however long ago."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(facts: DataFrame, events: DataFrame, key: str, at: str, values: list[str], event_at: str) -> DataFrame:
    """All facts with ``event_at`` and ``values`` of the key's latest event strictly before ``at``, else NULLs.

    Facts and events are put in one order per key and the last event is carried forward, so no range
    condition is joined and rows grow with neither gaps nor matches. A key's rows are ordered in one
    task: reduce them first where a key holds very many. Of events at the same time the one with the
    greatest values counts.
    """
    event = F.struct(F.col(at).alias(event_at), *values)
    both = facts.withColumns({"_event": F.lit(None).cast(events.select(event.alias("e")).schema["e"].dataType), "_fact": F.lit(True)})
    both = both.unionByName(events.select(key, at, event.alias("_event"), F.lit(False).alias("_fact")), allowMissingColumns=True)
    # At equal times facts come first, so they don't see events of their own time.
    so_far = Window.partitionBy(key).orderBy(at, F.desc("_fact"), "_event").rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("_event", F.last("_event", ignorenulls=True).over(so_far)).where("_fact")
    return found.select(*facts.columns, *[F.col("_event")[c].alias(c) for c in (event_at, *values)])
