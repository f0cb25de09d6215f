"""A SparkSession configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, **conf) -> SparkSession:
    """A session with adaptive execution, UTC time and no web UI.

    Adaptive execution coalesces small shuffle partitions, splits skewed ones
    and turns joins with a small side into broadcast joins at run time. Without
    ``shuffle_partitions`` the cluster's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName("platewise")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()
