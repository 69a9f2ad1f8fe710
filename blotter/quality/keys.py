"""Checks for record keys that are null, duplicated or inconsistent with the record's fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    split,
    struct,
    substring,
    when,
)

from blotter.functions.dates import occurrence_date
from blotter.functions.records import differing_fields
from blotter.operators.skew import OrderedGroups
from blotter.schemas import ENTITY_IDS, FEED_FIELDS, KEY
from blotter.sources.store import open_tables

# <year>FR-<incident>-<officer>-<subject>
_VALID_KEY_PATTERN = r"\A[0-9]{4}FR-[0-9]+-[0-9]+-[0-9]+\z"


def check_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null keys in the latest download. Any null key causes the download to be rejected."""
    feed_df = open_tables(spark, data_dir)["feed_records"]
    return feed_df.agg(
        count("*").alias("records"), count_if(isnull(KEY)).alias("null_keys")
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the latest download that deduplication by key will drop."""
    return key_counts(open_tables(spark, data_dir)["feed_records"]).select(
        "distinct_keys", "duplicate_rows"
    )


def check_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the keys of each weekly batch: null keys reject it, duplicate keys only produce a warning."""
    status = when(col("null_keys") > 0, "rejected").when(
        col("duplicate_rows") > 0, "warning"
    )
    counts_df = key_counts(open_tables(spark, data_dir)["feed_batches"], "batch_id")
    return counts_df.withColumn("verdict", status.otherwise("clean"))


def key_counts(raw_df: DataFrame, *group_columns: str) -> DataFrame:
    """Count records, null keys, distinct keys and duplicate rows per group."""
    return raw_df.groupBy(*group_columns).agg(
        count("*").alias("records"),
        count_if(isnull(KEY)).alias("null_keys"),
        count_distinct(KEY).alias("distinct_keys"),
        (count(KEY) - count_distinct(KEY)).alias("duplicate_rows"),
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row that keep-first deduplication drops, with the fields that differ from the retained row."""
    keyed_df = open_tables(spark, data_dir)["feed_records"].filter(isnotnull(KEY))
    fields = [name for name in FEED_FIELDS if name != KEY]
    record = struct("feed_seq", *fields)
    numbered_df = OrderedGroups(keyed_df, [KEY], ["feed_seq"]).scan(
        keyed_df, sums={"copy_number": lit(1)}, first={"kept": record}
    )
    return numbered_df.filter("copy_number > 1").select(
        "feed_seq",
        KEY,
        col("kept.feed_seq").alias("kept_seq"),
        "copy_number",
        differing_fields(record, col("kept"), fields).alias("differing_fields"),
    )


def check_key_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw records whose key is malformed or does not match their year, incident, officer or subject."""
    keyed_df = open_tables(spark, data_dir)["feed_records"].filter(isnotnull(KEY))
    key = col(KEY)
    parts = col("parts")
    occurred_at = col("occured_date_time")
    key_year = substring(parts[0], 1, 4)
    field_year = substring(occurred_at, 1, 4)
    null_string = lit(None).cast("string")
    checks = {
        "malformed": (parts.isNull(), null_string, null_string),
        "year": (
            (key_year != field_year) & occurrence_date(occurred_at).isNotNull(),
            key_year,
            field_year,
        ),
        **{
            name: (
                parts.isNotNull() & ~parts[index].eqNullSafe(col(name)),
                parts[index],
                col(name),
            )
            for index, name in enumerate(ENTITY_IDS, start=1)
        },
    }
    violations = [
        when(
            failed,
            struct(
                lit(name).alias("problem"),
                key_value.alias("stated"),
                field_value.alias("actual"),
            ),
        )
        for name, (failed, key_value, field_value) in checks.items()
    ]
    return (
        keyed_df.withColumn(
            "parts", when(key.rlike(_VALID_KEY_PATTERN), split(key, "-"))
        )
        .select("feed_seq", KEY, inline(array(*violations)))
        .filter(isnotnull("problem"))
        .selectExpr(
            "feed_seq", "problem", KEY, "stated AS key_value", "actual AS field_value"
        )
    )
