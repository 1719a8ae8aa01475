"""Session helpers: a local session for tests and scripts, and shared scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


# Settings for large inputs on a cluster. Adaptive execution picks the number of
# reduce tasks from the measured shuffle size (start high, coalesce to ~128 MB
# partitions), splits skewed join partitions, and broadcasts a join side only when
# its measured size is below the threshold; file splits stay at 128 MB.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state for all keys lives on local disk with a small cache, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_cluster_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`CLUSTER_SETTINGS` to a running session (all are runtime SQL settings)."""
    for key, value in CLUSTER_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


# Runtime settings for small inputs on one machine.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(
    app_name: str = "keyfold", cores: str = "*", shuffle_partitions: int = 8, settings: dict[str, str] | None = None
) -> SparkSession:
    """A local session tuned for small inputs: few shuffle partitions, AQE on, UI off, UTC clock.

    ``settings`` are added, such as ``spark.checkpoint.dir``, which can't be set later.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name).config("spark.ui.enabled", "false")
    for key, value in {**LOCAL_SETTINGS, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(settings or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Lineage cuts, stream checkpoints and written intermediate tables live there,
    because a machine-local folder disappears with the executor that wrote it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        base = jdir.get() if jdir.isDefined() else None
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/keyfold-{name}-{uuid.uuid4().hex[:12]}"
