"""Restore deleted lookup rows that are still referenced by the fact table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    isnotnull,
    lit,
    when,
)

from blotter.concurrency import run_concurrently
from blotter.frames import broadcast_if_small
from blotter.functions.aggregates import max_by_weight
from blotter.functions.force import UNCLASSIFIED_LEVEL, stated_level
from blotter.operators.cleaning import deduplicate_and_clean
from blotter.operators.keys import keep_first, prefilter_by_batch_keys
from blotter.operators.lookups import lookup_rows
from blotter.operators.star import to_stored_schema
from blotter.plans.clean import read_latest_download
from blotter.schemas import FACTS, KEY, LOOKUPS, STAR_TABLES, TYPES, Lookup
from blotter.sources.scratch import save
from blotter.sources.store import Transaction, Store, open_tables, create_temp_store

_LOOKUP_ID_COLUMNS = ["lookup", "id"]


def restore_lookups(store: Store, raw_df: DataFrame) -> DataFrame:
    """Restore each orphaned ID with the most frequent name among its records in ``raw_df``; report all orphaned IDs.

    Names already in the lookup are excluded. If several IDs resolve to the same name, it goes to the one with the
    most supporting records, with ties broken by lowest ID. Lookups are committed atomically; no other rows change.
    """
    with store.update() as txn:
        lookups_df = lookup_rows(txn)
        foreign_keys_df = _unpivot_lookups(
            txn[FACTS], {lookup.table: lookup.id for lookup in LOOKUPS}, "id"
        )
        with save(
            foreign_keys_df.join(
                broadcast_if_small(lookups_df), _LOOKUP_ID_COLUMNS, "left_anti"
            )
        ) as orphans:
            counts_df = orphans.rows.groupBy(_LOOKUP_ID_COLUMNS).agg(
                count("*").alias("records")
            )
            repaired_tables = collect_set(when(isnotnull("name"), col("lookup")))
            report = save(
                counts_df.join(
                    _find_candidate_names(orphans.rows, raw_df, lookups_df),
                    _LOOKUP_ID_COLUMNS,
                    "left",
                ),
                repaired=repaired_tables,
            )
        changed_lookups = (
            lookup for lookup in LOOKUPS if lookup.table in report.measures["repaired"]
        )
        run_concurrently(
            store.spark,
            [
                partial(_append_restored_rows, txn, lookup, report.rows)
                for lookup in changed_lookups
            ],
        )
    return report.rows


def restore_lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the lookup tables from the latest download and return every orphaned ID with its outcome."""
    input_tables = open_tables(spark, data_dir)
    return restore_lookups(
        create_temp_store(spark, input_tables, STAR_TABLES),
        read_latest_download(input_tables),
    )


def _unpivot_lookups(
    df: DataFrame, columns_by_table: dict[str, str], value_column: str
) -> DataFrame:
    aliased_df = df.select(
        KEY, *(col(column).alias(table) for table, column in columns_by_table.items())
    )
    return aliased_df.unpivot(KEY, None, "lookup", value_column).dropna()


def _find_candidate_names(
    orphans_df: DataFrame, raw_df: DataFrame, lookups_df: DataFrame
) -> DataFrame:
    cleaned_df = to_stored_schema(
        deduplicate_and_clean(prefilter_by_batch_keys(raw_df, orphans_df, [KEY]))
    )
    names_df = _unpivot_lookups(
        cleaned_df, {lookup.table: lookup.name for lookup in LOOKUPS}, "name"
    )
    matched_df = orphans_df.join(
        names_df.join(broadcast_if_small(lookups_df), ["lookup", "name"], "left_anti"),
        [KEY, "lookup"],
    )
    name_counts_by_id = (
        matched_df.groupBy(*_LOOKUP_ID_COLUMNS, "name")
        .count()
        .groupBy(_LOOKUP_ID_COLUMNS)
    )
    candidates_df = name_counts_by_id.agg(
        max_by_weight(col("name"), col("count")).alias("name"),
        F.max("count").alias("witnesses"),
    )
    level = when(
        col("lookup") == TYPES.table,
        coalesce(stated_level(col("name")), lit(UNCLASSIFIED_LEVEL)),
    )
    return keep_first(
        candidates_df, ["lookup", "name"], desc("witnesses"), "id"
    ).withColumn("force_level", level)


def _append_restored_rows(
    draft: Transaction, lookup: Lookup, report: DataFrame
) -> None:
    restored_df = report.filter((col("lookup") == lookup.table) & isnotnull("name"))
    draft.append(
        lookup.table,
        restored_df.select("id", "name", *lookup.attributes).toDF(*lookup.schema.names),
    )
