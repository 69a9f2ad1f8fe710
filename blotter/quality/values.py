"""Value checks and column profiling for the raw feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from blotter.frames import create_literal_df
from blotter.functions.aggregates import max_by_weight, total
from blotter.functions.categories import PLACEHOLDERS, clean_category, unexpected_gender
from blotter.functions.dates import occurrence_date
from blotter.functions.force import stated_level
from blotter.functions.records import all_of
from blotter.functions.text import strip
from blotter.operators.cleaning import require_feed_fields
from blotter.operators.skew import OrderedGroups
from blotter.schemas import ENTITY_IDS, FEED_FIELDS, KEY, TEXT, struct_of
from blotter.sources.scratch import save
from blotter.sources.store import Layout, open_tables, publish_table


def check_gender_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unexpected gender values with their counts and sort position. Cleaning warns about but keeps them."""
    feed_df = open_tables(spark, data_dir)["feed_records"]
    unexpected_df = feed_df.select(
        unexpected_gender(strip(col("subject_gender"))).alias("value")
    ).dropna()
    counts = save(unexpected_df.groupBy("value").agg(F.count("*").alias("records")))
    return OrderedGroups(counts.rows, [], ["value"], counts.count).number(
        counts.rows, "position"
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: nulls, placeholders, cardinality, maximum length and most frequent value."""
    feed_df = open_tables(spark, data_dir)["feed_records"]
    value, count = col("value"), col("count")
    profiles_df = (
        feed_df.unpivot([], list(FEED_FIELDS), "field", "value")
        .groupBy("field", value)
        .count()
        .groupBy("field")
        .agg(
            F.sum(count).alias("records"),
            total(when(value.isNull(), count)).alias("nulls"),
            total(when(value.isin(*PLACEHOLDERS), count)).alias("placeholders"),
            F.count(value).alias("distinct_values"),
            F.max(length(value)).cast("long").alias("max_length"),
            max_by_weight(value, count).alias("top_value"),
            F.max(when(value.isNotNull(), count)).alias("top_count"),
        )
    )
    fields_df = create_literal_df(
        spark, [(name,) for name in FEED_FIELDS], struct_of(field=TEXT)
    )
    count_columns = ["records", "nulls", "placeholders", "distinct_values", "top_count"]
    return fields_df.join(profiles_df, "field", "left").fillna(0, count_columns)


def feed_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write violation counts per weekly batch and rule, partitioned by batch, and return the stored report."""
    tables = open_tables(spark, data_dir)
    require_feed_fields(tables.as_written("feed_batches"))
    report_df = rule_violations(tables["feed_batches"])
    return publish_table(
        report_df, "feed_quality", output_dir, Layout(partition_by=["batch_id"])
    )


def rule_violations(batches_df: DataFrame) -> DataFrame:
    """Count violations per batch and rule. Redelivered rows count once, and only the rule flags are shuffled."""
    rules = _feed_rules()
    flags_df = batches_df.select(
        "batch_id", "arrival_seq", *(rule.alias(name) for name, rule in rules.items())
    )
    rule_metrics = [
        struct(
            lit(name).alias("rule"),
            F.count("*").alias("records"),
            count_if(name).alias("violations"),
            (count_if(name) / F.count("*")).alias("rate"),
            F.min(when(col(name), col("arrival_seq"))).alias("first_seq"),
        )
        for name in rules
    ]
    batch_metrics_df = (
        flags_df.distinct()
        .groupBy("batch_id")
        .agg(array(*rule_metrics).alias("findings"))
    )
    return batch_metrics_df.select("batch_id", inline("findings"))


def _feed_rules() -> dict[str, Column]:
    occurred_at = col("occured_date_time")
    date = occurrence_date(occurred_at)
    return {
        "null_key": isnull(KEY),
        "missing_id": ~all_of(map(isnotnull, ENTITY_IDS)),
        "missing_time": occurred_at.isNull(),
        "bad_time": occurred_at.isNotNull() & date.isNull(),
        "future_date": date > col("fetched_at").cast("date"),
        "no_force_level": stated_level(col("incident_type")).isNull(),
        "no_precinct": clean_category("precinct", col("precinct")).isNull(),
        "no_beat": clean_category("beat", col("beat")).isNull(),
        "odd_gender": unexpected_gender(strip(col("subject_gender"))).isNotNull(),
    }
