"""A restart test on real data: an interrupted load leaves the store intact and a rerun completes it."""

from __future__ import annotations

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from blotter.frames import union_all
from blotter.functions.dates import timestamp_literal
from blotter.operators.lookups import save_first_occurrences
from blotter.operators.star import to_stored_schema
from blotter.operators.upsert import LoadCounts
from blotter.plans.clean import FeedRejectedError, clean_feed, read_latest_download
from blotter.plans.load import DEFAULT_RUN_TIME, BatchMetadata, load_cleaned, stage_load
from blotter.schemas import FACTS, LOOKUPS, STAR_TABLES
from blotter.sources.store import Store, Tables, open_tables, create_temp_store


class _SimulatedCrash(Exception):
    """Raised to simulate a job failing mid-run."""


def refresh_restart(
    spark: SparkSession, data_dir: str, start: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Interrupt a load, rerun it twice with run times an hour apart, and report the committed state after each run."""
    input_tables = open_tables(spark, data_dir)
    location = create_temp_store(spark, input_tables, STAR_TABLES).location
    cleaned = metadata = None
    with suppress(FeedRejectedError):
        cleaned = clean_feed(read_latest_download(input_tables))
        metadata = BatchMetadata(
            cleaned.measures["bounds"],
            save_first_occurrences(to_stored_schema(cleaned.rows)),
        )
    stages = {
        "stopped": _crash_before_commit,
        "restarted": load_cleaned,
        "repeated": load_cleaned,
    }
    summaries = []
    for hour, (stage, load) in enumerate(stages.items()):
        run_time = start + timedelta(hours=hour)
        counts = (
            load(Store(spark, location), cleaned.rows, run_time, metadata)
            if cleaned
            else LoadCounts()
        )
        summaries.append(
            _summarise_store_state(
                open_tables(spark, location), stage, run_time, counts
            )
        )
    return union_all(summaries)


def _crash_before_commit(
    store: Store, cleaned: DataFrame, run_time: datetime, outline: BatchMetadata
) -> LoadCounts:
    """Simulate the worst-case crash: lookups and facts are written to the store but not yet committed."""
    with suppress(_SimulatedCrash), store.update() as transaction:
        stage_load(transaction, cleaned, run_time, outline)
        raise _SimulatedCrash
    return LoadCounts()


def _summarise_store_state(
    tables: Tables, stage: str, run_time: datetime, counts: LoadCounts
) -> DataFrame:
    run_timestamp = timestamp_literal(run_time)
    lookup_count_df = union_all(
        tables[lookup.table].select() for lookup in LOOKUPS
    ).agg(count("*"))
    fact_counts_df = tables[FACTS].agg(
        count("*").alias("fact_rows"),
        count_if(col("created_at") == run_timestamp).alias("created_now"),
        count_if(col("updated_at") == run_timestamp).alias("updated_now"),
    )
    return fact_counts_df.select(
        lit(stage).alias("stage"),
        "fact_rows",
        lookup_count_df.scalar().alias("lookup_rows"),
        "created_now",
        "updated_now",
        lit(counts.new).cast("long").alias("records_new"),
        lit(counts.updated).cast("long").alias("records_updated"),
    )
