"""Preview individual cleaning and loading steps by running each in isolation on the latest download."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, when

from blotter.functions.categories import CATEGORY_RULES, clean_category
from blotter.operators.cleaning import (
    deduplicate_and_clean,
    cast_ids_to_string,
    with_calendar,
    with_force_level,
)
from blotter.operators.keys import keep_first
from blotter.operators.star import to_stored_schema, with_lookup_ids
from blotter.plans.clean import read_latest_download
from blotter.schemas import ENTITY_IDS, FACTS, KEY, LOOKUPS, STAR_VIEW
from blotter.sources.store import open_tables


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the four ID columns to strings, preserving padding and leading zeros."""
    return cast_ids_to_string(_read_feed(spark, data_dir)).select(
        "feed_seq", KEY, *ENTITY_IDS
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the six calendar columns. Rows with an invalid timestamp are kept, with nulls in these columns."""
    return with_calendar(
        _read_feed(spark, data_dir).select("feed_seq", "occured_date_time")
    )


def extract_force_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's trimmed incident type, the force level parsed from it and that level's label."""
    return with_force_level(
        _read_feed(spark, data_dir).select("feed_seq", "incident_type")
    ).drop("incident_type")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized value and record count for each raw value of the five categorical columns."""
    unpivoted_df = _read_feed(spark, data_dir).unpivot(
        [], list(CATEGORY_RULES), "field", "raw_value"
    )
    raw_col = col("raw_value")
    clean_col = coalesce(
        *(
            when(col("field") == name, clean_category(name, raw_col))
            for name in CATEGORY_RULES
        )
    )
    return unpivoted_df.groupBy("field", raw_col).agg(
        clean_col.alias("clean_value"), count("*").alias("records")
    )


def normalize_precinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's precinct before and after cleaning."""
    return _compare_raw_and_clean(_read_feed(spark, data_dir), "precinct")


def normalize_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's sector before and after cleaning."""
    return _compare_raw_and_clean(_read_feed(spark, data_dir), "sector")


def normalize_beat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's beat before and after cleaning."""
    return _compare_raw_and_clean(_read_feed(spark, data_dir), "beat")


def normalize_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's subject gender before and after cleaning."""
    return _compare_raw_and_clean(_read_feed(spark, data_dir), "subject_gender")


def normalize_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's subject race before and after cleaning."""
    return _compare_raw_and_clean(_read_feed(spark, data_dir), "subject_race")


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by non-null key, keeping the first to arrive even if later duplicates differ."""
    return keep_first(_read_feed(spark, data_dir).dropna(subset=KEY), [KEY], "feed_seq")


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project records with non-null keys onto the joined view's schema, with defaults for missing required values."""
    return to_stored_schema(
        deduplicate_and_clean(read_latest_download(open_tables(spark, data_dir)))
    ).select(*STAR_VIEW.names)


def resolve_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five lookup names and their existing IDs per non-null key. A load would insert unmatched names."""
    tables = open_tables(spark, data_dir)
    resolved_df = with_lookup_ids(
        to_stored_schema(deduplicate_and_clean(read_latest_download(tables))), tables
    )
    return resolved_df.select(
        KEY, *(column for lookup in LOOKUPS for column in (lookup.name, lookup.id))
    )


def upsert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the keys a load would write: total, inserted and updated."""
    tables = open_tables(spark, data_dir)
    existing_df = tables[FACTS].selectExpr(KEY, "true AS found")
    keys_df = (
        tables["feed_records"]
        .select(KEY)
        .dropna()
        .distinct()
        .join(existing_df, KEY, "left")
    )
    return keys_df.selectExpr(
        "count(*) AS total", "count(*) - count(found) AS new", "count(found) AS updated"
    )


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_tables(spark, data_dir)["feed_records"]


def _compare_raw_and_clean(raw_df: DataFrame, field: str) -> DataFrame:
    raw_col = col(field)
    return raw_df.select(
        "feed_seq",
        raw_col.alias("raw_value"),
        clean_category(field, raw_col).alias("clean_value"),
    )
