"""Per-widget dashboard queries, for refreshing a single KPI card or chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from blotter.dashboard.figures import headline_aggregates, get_filtered_records
from blotter.dashboard.filters import Selection


def count_by(df: DataFrame, *keys: str, largest_first: bool = False) -> DataFrame:
    """Count records grouped by ``keys``, sorted by key by default. Records with a null key are dropped."""
    counts_df = df.dropna(subset=keys).groupBy(*keys).count()
    return (
        counts_df.orderBy(desc("count"), *keys)
        if largest_first
        else counts_df.orderBy(*keys)
    )


def distinct_incidents(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Exact count of distinct incidents."""
    return (
        get_filtered_records(spark, data_dir, selection)
        .agg(*headline_aggregates())
        .select("distinct_incidents")
    )


def level_kpis(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Record counts for force levels 1, 2 and 3."""
    kpis_df = get_filtered_records(spark, data_dir, selection).agg(
        *headline_aggregates()
    )
    return kpis_df.drop("records", "distinct_incidents")


def count_by_year(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per year."""
    return count_by(get_filtered_records(spark, data_dir, selection), "incident_year")


def count_by_level(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per force level, including level 0, with each level's share of the total."""
    counts_df = count_by(
        get_filtered_records(spark, data_dir, selection), "force_level"
    )
    share = col("count") / F.sum("count").over(Window.partitionBy())
    return counts_df.withColumn("share", share).orderBy("force_level")


def count_by_precinct(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per precinct, sorted by descending count."""
    return count_by(
        get_filtered_records(spark, data_dir, selection),
        "precinct_name",
        largest_first=True,
    )


def count_by_hour(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per hour of the day. Hours with no records are omitted."""
    return count_by(get_filtered_records(spark, data_dir, selection), "hour_of_day")


def count_by_weekday(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per weekday, sorted by descending count."""
    return count_by(
        get_filtered_records(spark, data_dir, selection),
        "day_of_week",
        largest_first=True,
    )


def count_by_race(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per subject race, sorted by descending count."""
    return count_by(
        get_filtered_records(spark, data_dir, selection),
        "race_name",
        largest_first=True,
    )


def count_by_race_level(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per observed combination of subject race and force level."""
    return count_by(
        get_filtered_records(spark, data_dir, selection), "race_name", "force_level"
    )


def count_by_gender(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per subject gender."""
    return count_by(get_filtered_records(spark, data_dir, selection), "gender_name")


def count_by_gender_level(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Records per observed combination of subject gender and force level."""
    return count_by(
        get_filtered_records(spark, data_dir, selection), "gender_name", "force_level"
    )
