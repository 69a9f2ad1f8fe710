"""Backfill weekly batches, either in full or incrementally from a watermark.

Loading batches sequentially would require one fact table merge per batch. The result can be derived
from the batches alone: each key takes its values from the last batch containing it and its creation
time from the first. The whole backlog is therefore applied in one merge and one commit.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    isnull,
    lead,
    lit,
    when,
)

from blotter.frames import broadcast_if_small, create_literal_df
from blotter.operators.cleaning import clean_values, with_arrival_order
from blotter.operators.keys import keep_first, find_new_rows
from blotter.operators.lookups import grow_lookups
from blotter.operators.star import to_stored_schema
from blotter.operators.upsert import LoadCounts, upsert_facts
from blotter.schemas import (
    FACTS,
    FAILED,
    KEY,
    NUMBER,
    STAR_TABLES,
    SUCCESS,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import Transaction, Store, open_tables, create_temp_store

logger = logging.getLogger(__name__)

WATERMARK_RUNS = "watermark_runs"

# Limits the number of batch summaries held in driver memory; a longer backlog takes multiple commits.
BATCHES_PER_COMMIT = 1000

_STEP_SCHEMA = struct_of(
    batch_id=NUMBER,
    run_time=TIMESTAMP,
    status=TEXT,
    watermark_before=TIMESTAMP,
    watermark_after=TIMESTAMP,
)
_RUN_SCHEMA = struct_of(
    batch_id=NUMBER,
    status=TEXT,
    watermark_before=TIMESTAMP,
    rows_selected=NUMBER,
    rows_skipped=NUMBER,
    records_new=NUMBER,
    records_updated=NUMBER,
    watermark_after=TIMESTAMP,
)


@dataclass(frozen=True)
class _WatermarkStep:
    batch_id: int
    run_time: datetime
    status: str
    watermark_before: datetime | None
    watermark_after: datetime | None


def filter_valid_batches(batches_df: DataFrame) -> DataFrame:
    """Log and drop batches containing null keys; return the remaining rows with their batch's ``run_time``."""
    summary_df = batches_df.groupBy("batch_id").agg(
        F.max("fetched_at").alias("run_time"), count_if(isnull(KEY)).alias("null_keys")
    )
    stats_df = save(summary_df).rows
    for batch in stats_df.filter("null_keys > 0").toLocalIterator():
        logger.warning(
            "Skipped batch %d: %d records have a null %s",
            batch.batch_id,
            batch.null_keys,
            KEY,
        )
    return batches_df.join(
        broadcast_if_small(stats_df).filter("null_keys = 0").drop("null_keys"),
        "batch_id",
    )


def replay(store: Store, batches_df: DataFrame) -> LoadCounts:
    """Apply batches as if each were loaded sequentially at its fetch time, skipping any with a null key.

    Replaying the same batches is idempotent.
    """
    store.create_missing()
    with _clean_by_batch(
        filter_valid_batches(batches_df)
    ) as records, store.update() as txn:
        return _stage_batches(txn, records)


def load_since_watermark(store: Store, batches_df: DataFrame) -> DataFrame:
    """Load only the rows modified after the watermark from each batch, and return the report of all runs.

    The watermark, last processed batch ID and report are committed atomically with the tables, so a later call
    resumes exactly where this one ended.
    """
    store.create_missing()
    while _advance_watermark(store, batches_df) == BATCHES_PER_COMMIT:
        logger.info("Took %d batches; looking for more", BATCHES_PER_COMMIT)
    return store.tables().get(WATERMARK_RUNS, _RUN_SCHEMA)


def replay_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weekly batches into a copy of the star schema and return the resulting fact table."""
    input_tables = open_tables(spark, data_dir)
    store = create_temp_store(spark, input_tables, STAR_TABLES)
    replay(store, input_tables["feed_batches"])
    return store.tables()[FACTS]


def incremental_watermark_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load weekly batches into a copy of the star schema; report rows selected and skipped per batch."""
    input_tables = open_tables(spark, data_dir)
    return load_since_watermark(
        create_temp_store(spark, input_tables, STAR_TABLES),
        input_tables["feed_batches"],
    )


def _clean_by_batch(rows: DataFrame) -> MaterializedFrame:
    """Keep the first record per key in each batch, then clean and materialize the result in the stored schema."""
    deduped_df = keep_first(rows, ["batch_id", KEY], "arrival_seq")
    return save(
        with_arrival_order(
            to_stored_schema(clean_values(deduped_df)), "batch_id", "arrival_seq"
        )
    )


def _stage_batches(txn: Transaction, records: MaterializedFrame) -> LoadCounts:
    """Upsert the latest record per key. Superseded records still add lookup names, as in a sequential load."""
    if not records.count:
        return LoadCounts()
    grow_lookups(txn, records.rows)
    key_window = Window.partitionBy(KEY).orderBy("batch_id")
    versions_df = records.rows.withColumns(
        {
            "created_at": first("run_time").over(key_window),
            "updated_at": col("run_time"),
            "is_latest": lead("batch_id").over(key_window).isNull(),
        }
    )
    return upsert_facts(txn, versions_df.filter("is_latest"))


def _advance_watermark(store: Store, batches_df: DataFrame) -> int:
    """Process the next pending batches in one commit and return the number processed."""
    with store.update() as txn:
        if "last_batch_id" in txn.state:
            batches_df = batches_df.filter(col("batch_id") > txn.state["last_batch_id"])
        watermark_iso = txn.state.get("watermark")
        steps = list(
            _plan_steps(
                _summarise_batches(batches_df),
                watermark_iso and datetime.fromisoformat(watermark_iso),
            )
        )
        if not steps:
            return 0
        steps_df = broadcast(
            create_literal_df(store.spark, map(astuple, steps), _STEP_SCHEMA)
        )
        should_load = coalesce(col("modified_at") > col("watermark_before"), lit(True))
        rows = batches_df.join(steps_df, "batch_id").withColumn("is_due", should_load)
        with _clean_by_batch(
            rows.filter(col("is_due") & (col("status") == SUCCESS))
        ) as records:
            txn.append(
                WATERMARK_RUNS, _build_batch_report(rows, records.rows, txn[FACTS])
            )
            _stage_batches(txn, records)
        watermark = steps[-1].watermark_after
        txn.state.update(
            last_batch_id=steps[-1].batch_id,
            watermark=watermark and watermark.isoformat(),
        )
    return len(steps)


def _summarise_batches(batches_df: DataFrame) -> list[Row]:
    """Collect each batch's latest change time, overall and for null keys, to determine its status at any watermark."""
    is_null_key = isnull(KEY)
    modified_at = col("modified_at")
    summary_df = batches_df.groupBy("batch_id").agg(
        F.max("fetched_at").alias("run_time"),
        F.max(modified_at).alias("latest"),
        F.max(when(is_null_key, modified_at)).alias("latest_keyless"),
        bool_or(is_null_key & modified_at.isNull()).alias("has_undated_keyless"),
    )
    return summary_df.orderBy("batch_id").limit(BATCHES_PER_COMMIT).collect()


def _plan_steps(
    summaries: Iterable[Row], watermark: datetime | None
) -> Iterator[_WatermarkStep]:
    for batch in summaries:
        prev_watermark = watermark
        failed = batch.has_undated_keyless or _is_after_watermark(
            batch.latest_keyless, prev_watermark
        )
        if not failed and _is_after_watermark(batch.latest, prev_watermark):
            watermark = batch.latest
        yield _WatermarkStep(
            batch.batch_id,
            batch.run_time,
            FAILED if failed else SUCCESS,
            prev_watermark,
            watermark,
        )


def _is_after_watermark(timestamp: datetime | None, watermark: datetime | None) -> bool:
    return timestamp is not None and (watermark is None or timestamp > watermark)


def _build_batch_report(
    rows: DataFrame, records: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Compute per-batch load counts. A key is new in the first batch that loads it, unless it already exists."""
    row_counts_df = (
        rows.select(*_STEP_SCHEMA.names, "arrival_seq", "is_due")
        .distinct()
        .groupBy(*_STEP_SCHEMA.names)
        .agg(
            count_if("is_due").alias("rows_selected"),
            count_if(~col("is_due")).alias("rows_skipped"),
        )
    )
    load_counts_df = records.groupBy("batch_id").agg(count("*").alias("loaded"))
    new_keys_df = (
        find_new_rows(records, existing_df, [KEY])
        .groupBy(KEY)
        .agg(F.min("batch_id").alias("batch_id"))
    )
    new_counts_df = new_keys_df.groupBy("batch_id").agg(count("*").alias("records_new"))
    report_df = (
        row_counts_df.join(load_counts_df, "batch_id", "left")
        .join(new_counts_df, "batch_id", "left")
        .fillna(0)
    )
    return report_df.withColumn("records_updated", expr("loaded - records_new")).select(
        *_RUN_SCHEMA.names
    )
