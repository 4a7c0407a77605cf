"""Session helpers: the flow assumes UTC clock arithmetic everywhere."""

from __future__ import annotations

from pyspark.sql import SparkSession


SKEW_THRESHOLD = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC, and let Spark split the partitions of large customers.

    Hour buckets (``date_trunc``) and calendar days follow the session zone; the feeds carry
    explicit offsets and every report is defined on UTC hours and dates.

    Most reports group by customer after joining on the customer. Adaptive execution leaves such a
    join's skewed partitions whole, to save the exchange before the grouping, unless it is told that
    splitting them is worth it. One customer can hold a tenth of all trades, so it is.

    Shuffled trades take over twenty times their size when a join sorts them, so partitions are split from 64 MB on
    instead of 256 MB, unless the session has a threshold of its own.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    if spark.conf.get(SKEW_THRESHOLD, None) is None:
        spark.conf.set(SKEW_THRESHOLD, "64m")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


# State of streams lives on the executors' disks. Spark's default keeps it in their heaps, where the ids of some tens of
# millions of trades leave no room to work. All stores of an executor share a bounded buffer.
STREAM_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def keep_state_on_disk(spark: SparkSession) -> None:
    """Let new streams keep their state on disk; one that has a checkpoint goes on with the store it began with."""
    for key, value in STREAM_STATE.items():
        spark.conf.set(key, value)


def build_session(app_name: str = "tradelake", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session configured the way the flow expects.

    Adaptive execution is on so that joins are re-planned from measured sizes (a small side is
    broadcast only once its size is known) and skewed join partitions are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        **STREAM_STATE,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return ensure_utc(builder.getOrCreate())
