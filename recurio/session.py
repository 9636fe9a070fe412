"""A SparkSession configured for the schedule jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: UTC timestamps, adaptive execution with
# skew-join splitting and partition coalescing, streaming state kept in
# RocksDB (off-heap, so per-rule state can grow past executor memory), and no
# web UI.
DEFAULT_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "recurio",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
