"""Session settings that tune how work is distributed. None of them affects results."""

from __future__ import annotations

from pyspark.sql import SparkSession

HOT_GROUP_ROWS = "spark.blotter.hotGroupRows"
BROADCAST_BYTES = "spark.blotter.broadcastBytes"
BULK_ROWS = "spark.blotter.bulkRows"


def hot_group_rows(spark: SparkSession) -> int:
    """Return the skew threshold in rows. Smaller groups are never split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS, "50000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(8 * 1024 * 1024)))


def bulk_rows(spark: SparkSession) -> int:
    """Return the row count above which a batch is cleaned and loaded in buckets of up to roughly that size."""
    return int(spark.conf.get(BULK_ROWS, "750000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
