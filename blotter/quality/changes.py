"""Change detection for a pending refresh and version history of past batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from blotter.functions.aggregates import total
from blotter.functions.dates import occurrence_date
from blotter.functions.records import differing_fields
from blotter.operators.cleaning import deduplicate_and_clean, clean_values
from blotter.operators.keys import keep_first
from blotter.operators.star import to_stored_schema, with_lookup_names
from blotter.plans.backlog import filter_valid_batches
from blotter.plans.clean import read_latest_download
from blotter.schemas import FACTS, KEY, LOOKUPS
from blotter.sources.store import open_tables, publish_table

# Fields compared for changes, as named in the star and cleaned schemas. All other columns are derived from these.
_STORED_FIELDS = (
    "incident_num",
    "type_name",
    "incident_date",
    "incident_time",
    "precinct_name",
    "sector_name",
    "beat",
    "officer_id",
    "subject_id",
    "race_name",
    "gender_name",
)
_CLEANED_FIELDS = (
    "incident_num",
    "incident_type_raw",
    "incident_date",
    "incident_time",
    "precinct",
    "sector",
    "beat",
    "officer_id",
    "subject_id",
    "subject_race",
    "subject_gender",
)


def refresh_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a refresh: classify each key as new, changed, unchanged or absent, and list the changed fields."""
    tables = open_tables(spark, data_dir)
    record = struct(*_STORED_FIELDS)
    feed_df = to_stored_schema(
        deduplicate_and_clean(read_latest_download(tables))
    ).select(KEY, record.alias("fetched"))
    stored_df = with_lookup_names(tables[FACTS], tables, *LOOKUPS).select(
        KEY, record.alias("stored")
    )
    before, after = col("stored"), col("fetched")
    change_type = (
        when(before.isNull(), "new")
        .when(after.isNull(), "absent")
        .when(before != after, "changed")
    )
    return feed_df.join(stored_df, KEY, "full").select(
        KEY,
        change_type.otherwise("unchanged").alias("change"),
        when(before != after, differing_fields(before, after, _STORED_FIELDS)).alias(
            "changed_fields"
        ),
    )


def restated_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly counts before and after a refresh, separating late-arriving records from date corrections."""
    tables = open_tables(spark, data_dir)
    year = F.year(occurrence_date(col("occured_date_time"))).cast("long")
    feed_df = (
        tables["feed_records"]
        .filter(isnotnull(KEY))
        .groupBy(KEY)
        .agg(min_by(year, "feed_seq").alias("feed_year"), lit(True).alias("is_fetched"))
    )
    stored_df = tables[FACTS].selectExpr(
        KEY, "incident_year AS stored_year", "true AS is_stored"
    )
    transitions = feed_df.join(stored_df, KEY, "full").groupBy(
        "is_stored", "stored_year", "is_fetched", "feed_year"
    )
    is_stored = isnotnull("is_stored")
    is_fetched = isnotnull("is_fetched")
    year_changed = (
        is_stored & is_fetched & ~col("stored_year").eqNullSafe(col("feed_year"))
    )
    metrics = {
        "records_before": (is_stored, "stored_year"),
        "added": (~is_stored, "feed_year"),
        "moved_in": (year_changed, "feed_year"),
        "moved_out": (year_changed, "stored_year"),
    }
    metric_structs = [
        when(
            condition,
            struct(
                lit(metric).alias("account"), col(year_column).alias("incident_year")
            ),
        )
        for metric, (condition, year_column) in metrics.items()
    ]
    return (
        transitions.count()
        .select(inline(array(*metric_structs)), "count")
        .filter(isnotnull("account"))
        .groupBy("incident_year")
        .agg(
            *(
                total(when(col("account") == metric, col("count"))).alias(metric)
                for metric in metrics
            )
        )
        .withColumn(
            "records_after", expr("records_before + added + moved_in - moved_out")
        )
    )


def record_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each record with its validity period (SCD Type 2).

    A resent record with the same cleaned values creates no new version. The windows process one row per key and batch.
    """
    valid_df = filter_valid_batches(open_tables(spark, data_dir)["feed_batches"])
    cleaned_df = clean_values(keep_first(valid_df, ["batch_id", KEY], "arrival_seq"))
    key_window = Window.partitionBy(KEY).orderBy("batch_id")
    record = col("record")
    history_df = (
        cleaned_df.select(
            KEY, "batch_id", "run_time", struct(*_CLEANED_FIELDS).alias("record")
        )
        .withColumn("is_resend", record.eqNullSafe(lag(record).over(key_window)))
        .filter(~col("is_resend"))
        .select(
            KEY,
            row_number().over(key_window).cast("long").alias("version"),
            "batch_id",
            col("run_time").alias("valid_from"),
            lead("run_time").over(key_window).alias("valid_to"),
            "record.*",
        )
    )
    return publish_table(history_df, "record_versions", output_dir)
