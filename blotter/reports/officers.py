"""Officer reports. IDs are matched exactly, so IDs that differ by padding or a leading zero are distinct officers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
)

from blotter.functions.force import is_classified, is_serious
from blotter.functions.records import known
from blotter.operators.profiles import profile_by
from blotter.operators.skew import join_summary
from blotter.operators.star import records_with_precinct, star_view
from blotter.schemas import FACTS, PRECINCTS
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

_PEER_GROUP_KEYS = ["incident_year", "precinct_name"]


def officer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per officer with volume, severity, distinct subjects, active period and main precinct."""
    records = star_view(open_tables(spark, data_dir), PRECINCTS).filter(
        known("officer_id")
    )
    distinct_counts = {"incident_count": "incident_num", "subject_count": "subject_id"}
    return profile_by(records, "officer_id", distinct_counts).drop("top_level")


def top_officers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the officers with the most incidents in each precinct and year, including ties.

    Ranks are computed from a histogram of incident counts, so no single task ranks an entire precinct,
    even if all of its officers tie.
    """
    records = records_with_precinct(open_tables(spark, data_dir))
    officer_counts = save(
        records.filter(isnotnull("incident_year") & known("officer_id", "incident_num"))
        .groupBy(*_PEER_GROUP_KEYS, "officer_id")
        .agg(count_distinct("incident_num").alias("incident_count"))
    ).rows
    rank_keys = [*_PEER_GROUP_KEYS, "incident_count"]
    cum_count = F.sum("count").over(
        Window.partitionBy(*_PEER_GROUP_KEYS).orderBy(desc("incident_count"))
    )
    ranks = (
        officer_counts.groupBy(*rank_keys)
        .count()
        .select(*rank_keys, (cum_count - col("count") + 1).alias("place"))
    )
    top_ranks = ranks.filter(col("place") <= places)
    return join_summary(officer_counts, top_ranks, rank_keys, "officer_id").select(
        *officer_counts.columns, "place"
    )


def officer_early_warning(
    spark: SparkSession, data_dir: str, days: int = 180, min_incidents: int = 5
) -> DataFrame:
    """Return the incident dates on which an officer had at least ``min_incidents`` in the trailing window."""
    records = star_view(open_tables(spark, data_dir))
    daily = (
        records.filter(isnotnull("incident_date") & known("officer_id", "incident_num"))
        .groupBy("officer_id", "incident_num")
        .agg(
            F.min("incident_date").alias("alert_date"),
            bool_or(is_serious()).alias("is_serious"),
        )
        .groupBy("officer_id", "alert_date")
        .agg(count("*").alias("incidents"), count_if("is_serious").alias("serious"))
    )
    window = (
        Window.partitionBy("officer_id")
        .orderBy(unix_date("alert_date"))
        .rangeBetween(1 - days, 0)
    )
    rolling_sums = [
        F.sum(name).over(window).alias(f"{name}_{days}d")
        for name in ("incidents", "serious")
    ]
    return daily.select("officer_id", "alert_date", *rolling_sums).filter(
        col(f"incidents_{days}d") >= min_incidents
    )


def officer_peer_comparison(
    spark: SparkSession, data_dir: str, min_records: int = 10
) -> DataFrame:
    """Compare each officer's serious record count with that expected from peers in the same precincts and years."""
    records = star_view(open_tables(spark, data_dir), PRECINCTS)
    comparable = records.filter(is_classified() & known("officer_id")).dropna(
        subset=_PEER_GROUP_KEYS
    )
    count_exprs = [count("*").alias("records"), count_if(is_serious()).alias("serious")]
    officer_counts = comparable.groupBy(*_PEER_GROUP_KEYS, "officer_id").agg(
        *count_exprs
    )
    group_totals = comparable.groupBy(*_PEER_GROUP_KEYS).agg(
        struct(*count_exprs).alias("everyone")
    )
    peer_record_count = col("everyone.records") - col("records")
    peer_rate = (col("everyone.serious") - col("serious")) / peer_record_count
    return (
        join_summary(officer_counts, group_totals, _PEER_GROUP_KEYS, "officer_id")
        .filter(peer_record_count > 0)
        .groupBy("officer_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("serious").alias("observed_serious"),
            F.sum(col("records") * peer_rate).alias("expected_serious"),
        )
        .filter(col("records") >= min_records)
        .withColumn("ratio", try_divide("observed_serious", "expected_serious"))
    )


def officer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-decile share and Gini coefficient of records per officer for each year.

    Both are computed from a histogram of loads (records per officer). In the sum of pairwise differences,
    each load is added once per officer with a lower load and subtracted once per officer with a higher one.
    """
    facts = open_tables(spark, data_dir)[FACTS].filter(
        isnotnull("incident_year") & known("officer_id")
    )
    histogram = (
        facts.groupBy("incident_year", "officer_id")
        .agg(count("*").alias("load"))
        .groupBy("incident_year", "load")
        .agg(count("*").alias("tied"))
    )
    load, n_tied, n_higher, n_officers = map(
        col, ("load", "tied", "heavier", "everyone")
    )
    window = Window.partitionBy("incident_year")
    ranked = histogram.withColumns(
        {
            "heavier": F.sum(n_tied).over(window.orderBy(load.desc())) - n_tied,
            "everyone": F.sum(n_tied).over(window),
        }
    )
    n_lower = n_officers - n_higher - n_tied
    n_top_decile = greatest(lit(0), least(n_tied, ceil(n_officers / 10) - n_higher))
    total_records = F.sum(load * n_tied)
    return ranked.groupBy("incident_year").agg(
        F.sum(n_tied).alias("officers"),
        total_records.alias("records"),
        (F.sum(load * n_top_decile) / total_records).alias("top_tenth_share"),
        (
            F.sum((load * n_tied).cast("double") * (n_lower - n_higher))
            / F.sum(n_tied)
            / total_records
        ).alias("gini"),
    )
