"""Subject timeline reports. A placeholder ID can hold a large share of all records, so skewed groups are split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
)

from blotter.functions.records import known
from blotter.operators.skew import OrderedGroups
from blotter.operators.star import star_view
from blotter.schemas import ENTITY_IDS, FACTS
from blotter.sources.store import open_tables


def subject_contact_gaps(
    spark: SparkSession, data_dir: str, episode_gap_days: int = 30
) -> DataFrame:
    """Return the days between each subject's incidents. A gap over ``episode_gap_days`` starts a new episode."""
    facts = open_tables(spark, data_dir)[FACTS].withColumnRenamed(
        "incident_date", "contact_date"
    )
    dated = facts.filter(
        isnotnull("contact_date") & known("subject_id", "incident_num")
    )
    contacts = dated.groupBy("subject_id", "incident_num").agg(
        F.min("contact_date").alias("contact_date")
    )
    timelines = OrderedGroups(dated, ["subject_id"], ["contact_date", "incident_num"])
    with_previous = timelines.scan(
        contacts,
        sums={"contact_number": lit(1)},
        previous={
            "previous_incident": col("incident_num"),
            "previous_date": col("contact_date"),
        },
    )
    gaps = with_previous.withColumn(
        "gap_days", datediff("contact_date", "previous_date").cast("long")
    )
    starts_episode = isnull("gap_days") | (col("gap_days") > episode_gap_days)
    return timelines.scan(gaps.drop("previous_date"), sums={"episode": starts_episode})


def repeat_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return officer-subject pairs with multiple incidents, counting force escalations between consecutive ones."""
    pair_keys = ["officer_id", "subject_id"]
    order_cols = ["incident_date", "incident_num"]
    dated = star_view(open_tables(spark, data_dir)).filter(
        isnotnull("incident_date") & known(*ENTITY_IDS)
    )
    encounters = dated.groupBy(*pair_keys, "incident_num").agg(
        F.min("incident_date").alias("incident_date"),
        F.max("force_level").alias("level"),
    )
    with_previous = OrderedGroups(dated, pair_keys, order_cols).scan(
        encounters, previous={"previous_level": col("level")}
    )
    return (
        with_previous.groupBy(*pair_keys)
        .agg(
            count("*").alias("encounters"),
            F.min("incident_date").alias("first_date"),
            min_by("level", struct(*order_cols)).alias("first_level"),
            F.max("incident_date").alias("last_date"),
            max_by("level", struct(*order_cols)).alias("last_level"),
            count_if(col("level") > col("previous_level")).alias("escalations"),
        )
        .filter("encounters > 1")
    )
