"""Streaming alerts for officers reported in several incidents in quick succession."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_add,
    date_from_unix_date,
    datediff,
    lag,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from blotter.concurrency import run_concurrently
from blotter.frames import broadcast_if_small
from blotter.operators.cleaning import with_calendar
from blotter.operators.merge import build_pushdown_filter, upsert
from blotter.operators.skew import SkewedGroups
from blotter.schemas import KEY
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import Transaction, Store, Tables, open_tables
from blotter.streaming.runner import backfill, start_job
from blotter.streaming.state import append_new_rows

OFFICER_ALERTS = "officer_alerts"
OFFICER_SERIES = "officer_series"
OFFICER_SIGHTINGS = "officer_sightings"

MAX_GAP_DAYS = 3
MIN_INCIDENTS = 3

_OFFICER_DAY_KEYS = ["incident_date", "officer_id"]
_OFFICER_INCIDENT_KEYS = [*_OFFICER_DAY_KEYS, "incident_num"]
_SERIES_KEYS = ["first_date", "officer_id"]


def keep_officer_alerts(
    deliveries: DataFrame,
    store: Store,
    interval: str | None = None,
    max_gap_days: int = MAX_GAP_DAYS,
    min_incidents: int = MIN_INCIDENTS,
) -> StreamingQuery:
    """Start a job that maintains ``officer_alerts``. Alerts are replaced when a late row extends or merges them."""
    process_batch = partial(
        _update_alerts, max_gap_days=max_gap_days, min_incidents=min_incidents
    )
    return start_job(OFFICER_ALERTS, deliveries, store, process_batch, interval)


def stream_officer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all weekly deliveries and return the final alerts."""
    return backfill(keep_officer_alerts, open_tables(spark, data_dir)["feed_batches"])[
        OFFICER_ALERTS
    ]


def sessionize_officer_incidents(
    incidents: MaterializedFrame, max_gap_days: int
) -> DataFrame:
    """Split each officer's incidents into series at gaps over ``max_gap_days`` and count distinct incidents in each.

    The window input has one row per officer and day, so partition size is bounded by the number of days.
    """
    date = col("incident_date")
    officer_window = Window.partitionBy("officer_id").orderBy("incident_date")
    within_gap = datediff(date, lag(date).over(officer_window)) <= max_gap_days
    starts_df = (
        incidents.rows[_OFFICER_DAY_KEYS]
        .distinct()
        .withColumn("start", when(within_gap, None).otherwise(date))
    )
    series_by_day_df = starts_df.select(
        *_OFFICER_DAY_KEYS, F.max("start").over(officer_window).alias("first_date")
    )
    return (
        SkewedGroups(incidents.rows, _OFFICER_DAY_KEYS, incidents.count)
        .join(incidents.rows, series_by_day_df, "incident_num")
        .groupBy("officer_id", "first_date")
        .agg(
            F.max(date).alias("last_date"),
            count_distinct("incident_num").alias("incident_count"),
        )
    )


def _update_alerts(
    draft: Transaction, portion: DataFrame, max_gap_days: int, min_incidents: int
) -> None:
    """Recompute only the series a micro-batch can affect. ``officer_series`` includes those below the alert threshold."""
    incidents_df = (
        with_calendar(portion)
        .dropna(subset=[KEY, *_OFFICER_INCIDENT_KEYS])
        .select(*_OFFICER_INCIDENT_KEYS)
        .distinct()
    )
    with save(incidents_df) as batch, save(
        _get_affected_periods(draft, batch.rows, max_gap_days)
    ) as affected:
        append_new_rows(draft, OFFICER_SIGHTINGS, batch, _OFFICER_INCIDENT_KEYS)
        history_df = _filter_overlapping(
            draft[OFFICER_SIGHTINGS], "incident_date", "incident_date", affected.rows
        )
        with save(history_df) as history, save(
            sessionize_officer_incidents(history, max_gap_days)
        ) as series:
            alerts_df = series.rows.filter(col("incident_count") >= min_incidents)
            updates = {OFFICER_SERIES: series.rows, OFFICER_ALERTS: alerts_df}
            writes = [
                partial(upsert, draft, name, df, _SERIES_KEYS, affected.rows)
                for name, df in updates.items()
            ]
            run_concurrently(draft.spark, writes)


def _get_affected_periods(
    tables: Tables, batch_df: DataFrame, max_gap_days: int
) -> DataFrame:
    """Return the date range around each new incident, plus stored series overlapping the officer's overall range."""
    start, end = (
        date_add("incident_date", offset) for offset in (-max_gap_days, max_gap_days)
    )
    periods_df = batch_df.select(
        "officer_id", start.alias("first_date"), end.alias("last_date")
    )
    if OFFICER_SERIES not in tables:
        return periods_df
    return periods_df.union(
        _filter_overlapping(
            tables[OFFICER_SERIES], "first_date", "last_date", periods_df
        ).select(*periods_df.columns)
    )


def _filter_overlapping(
    stored_df: DataFrame, start_col: str, end_col: str, periods_df: DataFrame
) -> DataFrame:
    """Return the stored rows that overlap their officer's overall date range in ``periods_df``."""
    bound_exprs = F.min("first_date").alias("since"), F.max("last_date").alias("until")
    epoch_days = (
        periods_df.agg(*bound_exprs)
        .selectExpr("unix_date(since)", "unix_date(until)")
        .first()
    )
    min_date, max_date = (date_from_unix_date(lit(day)) for day in epoch_days)
    candidates_df = stored_df.filter(
        build_pushdown_filter(periods_df, ["officer_id"])
        & (col(end_col) >= min_date)
        & (col(start_col) <= max_date)
    )
    joined_df = candidates_df.join(
        broadcast_if_small(periods_df.groupBy("officer_id").agg(*bound_exprs)),
        "officer_id",
    )
    return joined_df.filter(f"{end_col} >= since AND {start_col} <= until").select(
        *stored_df.columns
    )
