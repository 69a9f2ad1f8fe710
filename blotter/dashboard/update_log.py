"""Refresh history and outages for the update log tab. Runs are ordered by ID, not timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_if, desc, struct, when

from blotter.functions.dates import epoch_second
from blotter.operators.skew import OrderedGroups
from blotter.schemas import SUCCESS, UPDATE_LOG
from blotter.sources.store import open_tables


def last_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of the latest run regardless of status, or no rows if the log is empty."""
    return _get_last_refresh(open_tables(spark, data_dir)[UPDATE_LOG])


def update_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all refresh runs, numbered newest first, with the timestamp of the latest run."""
    log_df = open_tables(spark, data_dir)[UPDATE_LOG]
    runs_df = log_df.withColumn("age", bitwise_not("log_id"))
    numbered_df = OrderedGroups(runs_df, [], ["age"]).number(runs_df, "position")
    detail_columns = [name for name in log_df.columns if name != "log_id"]
    return numbered_df.select(
        "position",
        *detail_columns,
        _get_last_refresh(log_df).scalar().alias("last_refresh"),
    )


def refresh_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive unsuccessful runs into outages and compute how long the data was stale in each."""
    log_df = open_tables(spark, data_dir)[UPDATE_LOG].withColumn(
        "is_good", col("status").eqNullSafe(SUCCESS)
    )
    is_success = col("is_good")
    run_timestamp = col("run_timestamp")
    runs_df = OrderedGroups(log_df, [], ["log_id"]).scan(
        log_df, sums={"good_runs": is_success}, previous={"before": run_timestamp}
    )

    # Gaps and islands: an outage's failed runs and its recovery run have the same number of preceding successes.
    outage_id = (col("good_runs") - is_success.cast("long")).alias("series")
    outages_df = runs_df.groupBy(outage_id).agg(
        F.min(when(~is_success, struct("log_id", "errors", "before"))).alias("onset"),
        F.max(when(~is_success, col("log_id"))).alias("last_log_id"),
        count_if(~is_success).alias("failed_runs"),
        F.max(when(is_success, run_timestamp)).alias("recovered_at"),
    )
    last_success_at = col("onset.before")
    return outages_df.filter("failed_runs > 0").select(
        col("onset.log_id").alias("first_log_id"),
        "last_log_id",
        "failed_runs",
        col("onset.errors").alias("first_error"),
        last_success_at.alias("last_good_at"),
        "recovered_at",
        (epoch_second(col("recovered_at")) - epoch_second(last_success_at)).alias(
            "stale_seconds"
        ),
    )


def _get_last_refresh(log_df: DataFrame) -> DataFrame:
    return (
        log_df.orderBy(desc("log_id"))
        .limit(1)
        .select(col("run_timestamp").alias("last_refresh"))
    )
