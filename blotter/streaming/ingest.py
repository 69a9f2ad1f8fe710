"""Streaming ingestion into the cleaned log, the current records table and the star schema."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from blotter.concurrency import run_concurrently
from blotter.frames import union_all
from blotter.operators.cleaning import clean_values, with_arrival_order
from blotter.operators.lookups import grow_lookups
from blotter.operators.merge import upsert
from blotter.operators.star import to_stored_schema, full_view
from blotter.operators.upsert import with_audit_timestamps, upsert_facts
from blotter.schemas import CLEANED_RECORD, KEY, STAR_TABLES, STAR_VIEW
from blotter.sources.json_files import (
    accepted_records,
    rejected_files,
    scan_files,
    skipped_files,
    watch_json_files,
)
from blotter.sources.scratch import save
from blotter.sources.store import (
    FILE,
    POSITION,
    Transaction,
    Store,
    open_tables,
    create_temp_store,
)
from blotter.streaming.runner import backfill, start_job
from blotter.streaming.state import (
    PRECEDENCE,
    append_arrivals,
    append_new_rows,
    record_precedence,
    select_latest_records,
)

CLEANED_LOG = "cleaned_log"
QUARANTINE = "quarantine"
CURRENT_RECORDS = "current_records"
REJECTED_FILES = "rejected_files"
APPLIED_VERSIONS = "applied_versions"


def keep_cleaned_log(
    deliveries: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Clean and append each row to ``cleaned_log`` exactly once. Rows with a null key go to ``quarantine`` unchanged."""
    return start_job("cleaned_log", deliveries, store, _append_cleaned_batch, interval)


def stream_clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all weekly deliveries and return the cleaned log."""
    return backfill(keep_cleaned_log, open_tables(spark, data_dir)["feed_batches"])[
        CLEANED_LOG
    ]


def keep_current_records(
    files: DataFrame | str, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert records from accepted JSON files into ``current_records`` and log the other files in ``rejected_files``.

    ``files`` is either a stream with the ``raw_files`` schema or the path of a folder to watch.
    """
    folder = files if isinstance(files, str) else None
    stream_df = watch_json_files(store.spark, folder) if folder else files
    return start_job(
        "current_records",
        stream_df,
        store,
        partial(_ingest_files, folder=folder),
        interval,
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all raw files and return each key's cleaned record from the latest accepted file that contains it."""
    return backfill(keep_current_records, open_tables(spark, data_dir)["raw_files"])[
        CURRENT_RECORDS
    ].drop(PRECEDENCE)


def keep_star(
    deliveries: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert records into the star schema, timestamped with their fetch time. Null-key rows go to ``quarantine``.

    ``applied_versions`` tracks each key's source delivery so that stale data cannot overwrite a newer record.
    """
    store.create_missing()
    return start_job("star", deliveries, store, _upsert_batch, interval)


def stream_star_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all weekly deliveries into a clone of the star schema and return its joined view."""
    source_tables = open_tables(spark, data_dir)
    return full_view(
        backfill(
            keep_star,
            source_tables["feed_batches"],
            create_temp_store(spark, source_tables, STAR_TABLES),
        )
    )


def _quarantine_null_keys(draft: Transaction, portion: DataFrame) -> None:
    append_arrivals(draft, QUARANTINE, portion.filter(isnull(KEY)))


def _append_cleaned_batch(draft: Transaction, portion: DataFrame) -> None:
    cleaned_df = clean_values(portion.filter(isnotnull(KEY))).select(
        "arrival_seq", "batch_id", *CLEANED_RECORD.names
    )
    run_concurrently(
        draft.spark,
        [
            partial(append_arrivals, draft, CLEANED_LOG, cleaned_df),
            partial(_quarantine_null_keys, draft, portion),
        ],
    )


def _ingest_files(draft: Transaction, files: DataFrame, folder: str | None) -> None:
    skipped_dfs = [skipped_files(draft.spark, folder)] if folder else []
    with save(scan_files(files)) as scanned, save(
        union_all([rejected_files(scanned.rows), *skipped_dfs])
    ) as rejected:
        append_new_rows(draft, REJECTED_FILES, rejected, ["file_id"])
        records_df = accepted_records(scanned.rows).withColumn(
            PRECEDENCE, record_precedence("file_id", "record_pos")
        )
        with select_latest_records(draft, CURRENT_RECORDS, records_df) as latest:
            cleaned_df = clean_values(latest.rows).select(
                *CLEANED_RECORD.names, "file_id", PRECEDENCE
            )
            upsert(draft, CURRENT_RECORDS, cleaned_df, [KEY], latest.rows)


def _upsert_batch(draft: Transaction, portion: DataFrame) -> None:
    run_concurrently(
        draft.spark,
        [
            partial(step, draft, portion)
            for step in (_upsert_latest_records, _quarantine_null_keys)
        ],
    )


def _upsert_latest_records(draft: Transaction, portion: DataFrame) -> None:
    valid_df = portion.filter(isnotnull(KEY)).withColumn(
        PRECEDENCE, record_precedence("batch_id", "arrival_seq")
    )
    cleaned_df = to_stored_schema(clean_values(valid_df)).select(
        *STAR_VIEW.names, "arrival_seq", "fetched_at", PRECEDENCE
    )
    with select_latest_records(
        draft, APPLIED_VERSIONS, cleaned_df, located=True
    ) as latest:
        records_df = with_audit_timestamps(
            with_arrival_order(latest.rows.drop(FILE, POSITION), "arrival_seq"),
            col("fetched_at"),
        )
        upsert_versions = partial(
            upsert,
            draft,
            APPLIED_VERSIONS,
            records_df.select(KEY, PRECEDENCE),
            [KEY],
            latest.rows,
        )
        run_concurrently(
            draft.spark, [partial(grow_lookups, draft, records_df), upsert_versions]
        )
        upsert_facts(draft, records_df, latest.measures["bounds"])
