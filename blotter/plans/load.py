"""Load job: insert new lookup values and upsert the fact table in one atomic transaction."""

from __future__ import annotations

import logging
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from blotter.concurrency import run_concurrently
from blotter.frames import union_all
from blotter.functions.dates import timestamp_literal, utc_now
from blotter.operators.cleaning import deduplicate_and_clean
from blotter.operators.lookups import grow_lookups
from blotter.operators.merge import Bounds
from blotter.operators.star import to_stored_schema
from blotter.operators.upsert import (
    FACT_LAYOUT,
    LoadCounts,
    with_audit_timestamps,
    upsert_facts,
)
from blotter.plans.clean import (
    FeedRejectedError,
    validate_feed,
    clean_feed,
    read_latest_download,
)
from blotter.schemas import FACTS, LOOKUPS, STAR_TABLES, STORED_TABLES, TYPES
from blotter.sources.scratch import MaterializedFrame
from blotter.sources.store import (
    Transaction,
    Store,
    Tables,
    open_tables,
    create_temp_store,
)

logger = logging.getLogger(__name__)

# Loads into a temporary store default to a fixed timestamp so that their results are comparable.
DEFAULT_RUN_TIME = datetime(2025, 1, 13, 6)


@dataclass(frozen=True)
class BatchMetadata:
    """Precomputed key range and lookup names of a cleaned batch. The load scans the batch for any that are missing."""

    bounds: Bounds | None = None
    sightings: MaterializedFrame | None = None


def stage_load(
    draft: Transaction,
    cleaned: DataFrame,
    run_time: datetime,
    outline: BatchMetadata = BatchMetadata(),
) -> LoadCounts:
    """Stage a cleaned batch in an open transaction, so callers can include other writes in the same commit."""
    records_df = with_audit_timestamps(
        to_stored_schema(cleaned), timestamp_literal(run_time)
    )
    grow_lookups(draft, records_df, outline.sightings)
    counts = upsert_facts(draft, records_df, outline.bounds)
    logger.info(
        "Loading %d records: %d new, %d updated",
        counts.total,
        counts.new,
        counts.updated,
    )
    return counts


def load_cleaned(
    store: Store,
    cleaned: DataFrame,
    run_time: datetime | None = None,
    outline: BatchMetadata = BatchMetadata(),
) -> LoadCounts:
    """Load a cleaned batch, committing the lookup and fact tables atomically."""
    store.create_missing()
    with store.update() as txn:
        return stage_load(txn, cleaned, run_time or utc_now(), outline)


def load_feed(
    store: Store, raw: DataFrame, run_time: datetime | None = None
) -> LoadCounts:
    """Clean and load a raw batch. The store is unchanged if ``FeedRejectedError`` is raised."""
    with clean_feed(raw, f"{store.location}/reports") as cleaned:
        return load_cleaned(
            store, cleaned.rows, run_time, BatchMetadata(cleaned.measures["bounds"])
        )


def compact(store: Store) -> None:
    """Rewrite all tables as evenly sized, sorted files to speed up reads after many small loads. Rows are unchanged."""
    with store.update() as txn:
        for name, layout in txn.layouts.items():
            txn.replace(
                name,
                txn[name].hint("rebalance"),
                FACT_LAYOUT if name == FACTS else layout,
            )


def load_star(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Load the latest download into a copy of the star schema and return the resulting fact table."""
    input_tables = open_tables(spark, data_dir)
    store = create_temp_store(spark, input_tables, STAR_TABLES)
    with suppress(FeedRejectedError):
        load_feed(store, read_latest_download(input_tables), run_time)
    return store.tables()[FACTS]


def dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new names from the latest download into copies of the five lookup tables and return all their rows."""
    updated_tables = _with_upserted_lookups(open_tables(spark, data_dir))
    return union_all(
        updated_tables[lookup.table].select(
            lit(lookup.table).alias("lookup"),
            col(lookup.id).alias("id"),
            col(lookup.name).alias("name"),
            (col("force_level") if lookup == TYPES else lit(None).cast("long")).alias(
                "force_level"
            ),
        )
        for lookup in LOOKUPS
    )


def type_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type lookup after upserting the latest download. A type's force level is set only on insert."""
    return _with_upserted_lookups(open_tables(spark, data_dir))[TYPES.table]


def create_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty store and one with an existing star schema, twice each, and describe their tables."""
    stores = {
        "new": create_temp_store(spark),
        "existing": create_temp_store(spark, open_tables(spark, data_dir), STAR_TABLES),
    }
    return union_all(
        run_concurrently(
            spark, [partial(_initialize_twice, *item) for item in stores.items()]
        )
    )


def describe_tables(tables: Tables) -> DataFrame:
    """Return the name, columns and row count of each of the seven stored tables."""
    dfs_by_name = {name: tables[name] for name in STORED_TABLES}
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for name, df in dfs_by_name.items()
    )


def _initialize_twice(label: str, store: Store) -> DataFrame:
    store.create_missing()
    store.create_missing()
    return describe_tables(store.tables()).select(lit(label).alias("store"), "*")


def _with_upserted_lookups(input_tables: Tables) -> Tables:
    store = create_temp_store(input_tables.spark, input_tables, STAR_TABLES)
    raw_df = read_latest_download(input_tables)
    with suppress(FeedRejectedError), store.update() as txn:
        validate_feed(raw_df)
        grow_lookups(txn, to_stored_schema(deduplicate_and_clean(raw_df)))
    return store.tables()
