"""Validate the star schema's unique, not-null and foreign-key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from blotter.frames import broadcast_if_small, union_all
from blotter.schemas import FACTS, KEY, LOOKUPS, REQUIRED_FACT_COLUMNS
from blotter.sources.store import open_tables

Checks = dict[tuple[str, str], Column]


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the violation count for each table, column and rule, including checks that pass."""
    tables = open_tables(spark, data_dir)
    facts_df = joined_df = tables[FACTS]
    reports, foreign_key_checks = [], {}
    for lookup in LOOKUPS:
        lookup_df = tables[lookup.table]
        id_alias = f"found_{lookup.id}"
        reports.append(
            _run_checks(
                lookup.table,
                lookup_df,
                _not_null_checks(lookup_df.columns)
                | _uniqueness_checks([lookup.id, lookup.name]),
            )
        )
        ids_df = broadcast_if_small(
            lookup_df.select(col(lookup.id).alias(id_alias)).distinct()
        )
        joined_df = joined_df.join(ids_df, col(lookup.id) == col(id_alias), "left")
        foreign_key_checks[lookup.id, "foreign_key"] = F.count(lookup.id) - F.count(
            id_alias
        )

    # Only the uniqueness check needs a shuffle, so it runs as a separate scan of just the key column.
    reports.append(
        _run_checks(
            FACTS,
            joined_df,
            _not_null_checks(REQUIRED_FACT_COLUMNS) | foreign_key_checks,
        )
    )
    reports.append(_run_checks(FACTS, facts_df, _uniqueness_checks([KEY])))
    return union_all(reports).withColumn("passed", col("violations") == 0)


def _not_null_checks(columns: Iterable[str]) -> Checks:
    return {(column, "not_null"): count_if(isnull(column)) for column in columns}


def _uniqueness_checks(columns: Iterable[str]) -> Checks:
    return {
        (column, "unique"): F.count(column) - count_distinct(column)
        for column in columns
    }


def _run_checks(table_name: str, df: DataFrame, checks: Checks) -> DataFrame:
    results = [
        struct(
            lit(column).alias("column_name"),
            lit(rule).alias("rule"),
            count.alias("violations"),
        )
        for (column, rule), count in checks.items()
    ]
    return df.agg(array(*results).alias("findings")).select(
        lit(table_name).alias("table_name"), inline("findings")
    )
