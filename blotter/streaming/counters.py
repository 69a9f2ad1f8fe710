"""Streaming aggregations. Each micro-batch updates the stored aggregates incrementally, without a full recompute."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from blotter.concurrency import run_concurrently
from blotter.operators.cleaning import clean_values
from blotter.operators.merge import upsert
from blotter.operators.star import to_stored_schema
from blotter.schemas import KEY
from blotter.sources.scratch import save
from blotter.sources.store import Transaction, Store, Tables, open_tables
from blotter.streaming.runner import backfill, start_job
from blotter.streaming.state import (
    PRECEDENCE,
    record_precedence,
    lookup_stored_rows,
    select_latest_records,
)

LIVE_KPIS = "live_kpis"
KPI_RECORDS = "kpi_records"
KPI_INCIDENTS = "kpi_incidents"
DAILY_COUNTS = "daily_counts"
LATE_ARRIVALS = "late_arrivals"

# Maximum age on arrival, in days, for each lateness bucket except the last, which is unbounded.
LATENESS_THRESHOLD_DAYS = {"future": -1, "week": 7, "month": 31, "year": 365}

_KPI_GROUP_KEYS = ["incident_year", "force_level"]
_INCIDENT_GROUP_KEYS = ["incident_num", *_KPI_GROUP_KEYS]
_DAILY_GROUP_KEYS = ["precinct", "incident_date"]


def keep_live_kpis(
    deliveries: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain record and distinct incident counts per year and force level in ``live_kpis``, counting each key once."""
    return start_job(LIVE_KPIS, deliveries, store, _update_kpis, interval)


def stream_live_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return KPIs by year and force level, retracting corrected records from their old groups."""
    return backfill(keep_live_kpis, open_tables(spark, data_dir)["feed_batches"])[
        LIVE_KPIS
    ]


def keep_daily_counts(
    deliveries: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of the distinct records and incidents ever reported per precinct and day in ``daily_counts``.

    Stateful deduplication emits each key, incident and force level only once per precinct and day.
    """
    valid_df = (
        clean_values(deliveries)
        .dropna(subset=[KEY, *_DAILY_GROUP_KEYS])
        .withColumn("level", expr("string(force_level)"))
    )
    distinct_df = (
        valid_df.unpivot(
            _DAILY_GROUP_KEYS, [KEY, "incident_num", "level"], "kind", "value"
        )
        .dropna()
        .dropDuplicates()
    )
    counts_df = distinct_df.groupBy(*_DAILY_GROUP_KEYS).agg(
        count_if(col("kind") == KEY).alias("reported_records"),
        count_if(col("kind") == "incident_num").alias("reported_incidents"),
        F.max(when(col("kind") == "level", col("value")).cast("long")).alias(
            "top_level"
        ),
    )
    return _publish_counts(DAILY_COUNTS, counts_df, store, interval)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and return the counts per precinct and incident date, including all late data."""
    return backfill(keep_daily_counts, open_tables(spark, data_dir)["feed_batches"])[
        DAILY_COUNTS
    ]


def keep_late_arrivals(
    deliveries: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Maintain arrival statistics per fetch date and lateness bucket in ``late_arrivals``."""
    age_days = datediff("fetch_date", "incident_date").cast("long")
    lateness = when(age_days.isNull(), "undated")
    for bucket, max_days in LATENESS_THRESHOLD_DAYS.items():
        lateness = lateness.when(age_days <= max_days, bucket)
    counts_df = (
        clean_values(deliveries)
        .withColumn("fetch_date", col("fetched_at").cast("date"))
        .groupBy("fetch_date", lateness.otherwise("older").alias("lateness"))
        .agg(
            count("*").alias("deliveries"),
            count_if(isnull(KEY)).alias("null_keys"),
            F.max(age_days).alias("max_age_days"),
        )
    )
    return _publish_counts(LATE_ARRIVALS, counts_df, store, interval)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all deliveries and count on-time, late, undated, future-dated and null-key rows per fetch date."""
    return backfill(keep_late_arrivals, open_tables(spark, data_dir)["feed_batches"])[
        LATE_ARRIVALS
    ]


def _publish_counts(
    table_name: str, counts: DataFrame, store: Store, interval: str | None
) -> StreamingQuery:
    """Write a streaming aggregate to a table. It has only a few rows per day, so each micro-batch overwrites it."""

    def overwrite_table(draft: Transaction, totals_df: DataFrame) -> None:
        draft.replace(table_name, totals_df.hint("rebalance"))

    return start_job(
        table_name, counts, store, overwrite_table, interval, output_mode="complete"
    )


def _update_kpis(draft: Transaction, portion: DataFrame) -> None:
    """Apply a micro-batch to ``live_kpis`` and its state tables.

    ``kpi_records`` holds the latest record per key, and ``kpi_incidents`` the record count per incident and KPI group.
    """
    records_df = to_stored_schema(clean_values(portion.filter(isnotnull(KEY)))).select(
        KEY,
        *_INCIDENT_GROUP_KEYS,
        record_precedence("batch_id", "arrival_seq").alias(PRECEDENCE),
    )
    with (
        select_latest_records(draft, KPI_RECORDS, records_df) as latest,
        save(_compute_count_deltas(draft, latest.rows)) as deltas,
        save(_apply_count_deltas(draft, deltas.rows)) as incident_counts,
    ):
        active_incidents_df = incident_counts.rows.filter("records > 0").drop("before")
        writes = [
            partial(
                draft.replace,
                LIVE_KPIS,
                _compute_updated_kpis(draft, incident_counts.rows),
            ),
            partial(
                upsert,
                draft,
                KPI_INCIDENTS,
                active_incidents_df,
                _INCIDENT_GROUP_KEYS,
                deltas.rows,
            ),
            partial(upsert, draft, KPI_RECORDS, latest.rows, [KEY], latest.rows),
        ]
        run_concurrently(draft.spark, writes)


def _compute_count_deltas(tables: Tables, latest_df: DataFrame) -> DataFrame:
    """Return the net count change per incident and KPI group: +1 per incoming record, -1 per replaced record."""
    replaced_df = lookup_stored_rows(tables, KPI_RECORDS, latest_df, [KEY])
    changes_df = latest_df.withColumn("change", lit(1)).unionByName(
        replaced_df.withColumn("change", lit(-1))
    )
    deltas_df = (
        changes_df.filter(isnotnull("incident_year"))
        .groupBy(*_INCIDENT_GROUP_KEYS)
        .agg(F.sum("change").alias("records"))
    )
    return deltas_df.filter("records <> 0")


def _apply_count_deltas(tables: Tables, deltas_df: DataFrame) -> DataFrame:
    """Return the updated (``records``) and previous (``before``) counts for each changed incident and KPI group."""
    previous_df = lookup_stored_rows(
        tables, KPI_INCIDENTS, deltas_df, _INCIDENT_GROUP_KEYS
    ).withColumnRenamed("records", "before")
    joined_df = deltas_df.join(previous_df, _INCIDENT_GROUP_KEYS, "left").fillna(
        {"before": 0}
    )
    return joined_df.withColumn("records", col("before") + col("records"))


def _compute_updated_kpis(tables: Tables, incident_counts_df: DataFrame) -> DataFrame:
    """Return the updated KPIs. An incident counts towards a group only while its record count there is positive."""
    incident_delta_sql = "bigint(records > 0) - bigint(before > 0)"
    deltas_df = incident_counts_df.selectExpr(
        *_KPI_GROUP_KEYS,
        "records - before AS records",
        f"{incident_delta_sql} AS distinct_incidents",
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("records", "distinct_incidents")]
    return (
        deltas_df.unionByName(tables.get(LIVE_KPIS, deltas_df.schema))
        .groupBy(*_KPI_GROUP_KEYS)
        .agg(*sum_exprs)
        .filter("records > 0")
    )
