"""Full refresh job: download, snapshot, clean, checkpoint, load and audit.

A refresh never raises on a failed download or an invalid batch. It records the failure in ``update_log``
and leaves all other tables unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.frames import create_literal_df
from blotter.functions.dates import utc_now
from blotter.operators.cleaning import with_arrival_order
from blotter.operators.upsert import LoadCounts
from blotter.plans.clean import (
    FeedRejectedError,
    clean_feed,
    read_latest_download,
    write_checkpoint,
)
from blotter.plans.download import download_snapshots, read_snapshots
from blotter.plans.load import DEFAULT_RUN_TIME, BatchMetadata, stage_load
from blotter.schemas import (
    ARRIVAL,
    FAILED,
    FEED_FIELDS,
    NUMBER,
    STORED_TABLES,
    SUCCESS,
    TABLE_SCHEMAS,
    UPDATE_LOG,
    struct_of,
)
from blotter.sources.scratch import create_session_folder
from blotter.sources.store import Transaction, Store, open_tables, create_temp_store

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """One row of the update log."""

    log_id: int
    run_timestamp: datetime
    records_fetched: int
    records_new: int
    records_updated: int
    errors: str | None
    status: str


def log_run(
    txn: Transaction, run_time: datetime, counts: LoadCounts, error: str | None = None
) -> Run:
    """Append a run to the update log with the next ID. Only a store's first run scans the log for the last ID."""
    last_id = (
        txn.state.get("last_log_id")
        or txn[UPDATE_LOG].agg(F.max("log_id")).first()[0]
        or 0
    )
    txn.state["last_log_id"] = last_id + 1
    status = SUCCESS if error is None else FAILED
    run = Run(
        last_id + 1, run_time, counts.total, counts.new, counts.updated, error, status
    )
    txn.append(
        UPDATE_LOG,
        create_literal_df(txn.spark, [astuple(run)], TABLE_SCHEMAS[UPDATE_LOG]),
    )
    return run


def refresh_from(
    store: Store, raw_df: DataFrame, checkpoint_dir: str, run_time: datetime
) -> Run:
    """Clean, checkpoint and load one download. The load and its audit row are committed atomically."""
    store.create_missing()
    try:
        with clean_feed(raw_df, checkpoint_dir) as cleaned, store.update() as txn:
            checkpoint_task = partial(
                write_checkpoint, cleaned.rows, checkpoint_dir, cleaned.count
            )
            load_task = partial(
                stage_load,
                txn,
                cleaned.rows,
                run_time,
                BatchMetadata(cleaned.measures["bounds"]),
            )
            _, counts = run_concurrently(store.spark, [checkpoint_task, load_task])
            return log_run(txn, run_time, counts)
    except FeedRejectedError as exc:
        return _log_failure(store, run_time, str(exc))
    except Exception as exc:
        logger.exception("The load failed")
        return _log_failure(store, run_time, f"{type(exc).__name__}: {exc}")


def refresh(
    store: Store, fetch_pages: Callable[[], DataFrame], work_dir: str
) -> dict[int | None, Run]:
    """Run one refresh for each pull returned by ``fetch_pages``, oldest first.

    ``fetch_pages`` is typically ``lambda: request_live(spark, urls)``. Snapshots are written to ``raw``
    and the CSV checkpoint to ``cleaned``, both under ``work_dir``. The returned runs are keyed by pull ID,
    or by None if the download failed before any pull was identified.
    """
    store.create_missing()
    snapshot_dir = f"{work_dir}/raw"
    try:
        pulls = download_snapshots(fetch_pages(), snapshot_dir)
    except Exception as exc:
        logger.exception("The download failed")
        return {None: _log_failure(store, utc_now(), f"{type(exc).__name__}: {exc}")}
    runs = {}
    for pull in pulls:
        if pull.error:
            runs[pull.pull_id] = _log_failure(store, pull.finished_at, pull.error)
            continue
        snapshot_df = read_snapshots(store.spark, snapshot_dir, pull.pull_id)
        raw_df = with_arrival_order(snapshot_df, "source_id", "record_pos").select(
            ARRIVAL, *FEED_FIELDS
        )
        runs[pull.pull_id] = refresh_from(
            store, raw_df, f"{work_dir}/cleaned", pull.finished_at
        )
    return runs


def batch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the store from each logged pull and return the new audit rows."""
    input_tables = open_tables(spark, data_dir)
    store = create_temp_store(spark, input_tables, STORED_TABLES)
    runs = refresh(
        store,
        lambda: input_tables["feed_pages"],
        create_session_folder(spark, "refresh"),
    )
    log_ids = [(pull_id, run.log_id) for pull_id, run in runs.items()]
    pulls_df = create_literal_df(
        spark, log_ids, struct_of(pull_id=NUMBER, log_id=NUMBER)
    )
    log_df = store.tables()[UPDATE_LOG]
    return log_df.join(pulls_df, "log_id").select("pull_id", *log_df.columns)


def audit_log_append(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Refresh a copy of the store from the latest download and return the full update log."""
    input_tables = open_tables(spark, data_dir)
    store = create_temp_store(spark, input_tables, STORED_TABLES)
    refresh_from(
        store,
        read_latest_download(input_tables),
        create_session_folder(spark, "cleaned"),
        run_time,
    )
    return store.tables()[UPDATE_LOG]


def _log_failure(store: Store, run_time: datetime, error: str) -> Run:
    with store.update() as txn:
        return log_run(txn, run_time, LoadCounts(), error)
