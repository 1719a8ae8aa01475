"""Session helpers: the shared checkpoint folder and the settings for large inputs."""

from __future__ import annotations

from keyfold.session import CLUSTER_SETTINGS, apply_cluster_settings, scratch_path, shared_dir


def test_scratch_paths_live_under_the_shared_folder(spark):
    base = shared_dir(spark)
    assert base == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    path = scratch_path(spark, "probe")
    assert path.startswith(base + "/keyfold-probe-")


def test_cluster_settings_are_runtime_settings(spark):
    before = {k: spark.conf.get(k, None) for k in CLUSTER_SETTINGS}
    try:
        apply_cluster_settings(spark)
        assert all(spark.conf.get(k) == v for k, v in CLUSTER_SETTINGS.items())
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
