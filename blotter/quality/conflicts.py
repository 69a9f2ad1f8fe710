"""Detect conflicting and near-duplicate stored records that key constraints cannot catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    least,
    struct,
    when,
)

from blotter.functions.aggregates import max_by_weight
from blotter.functions.categories import UNKNOWN_GENDER, UNKNOWN_RACE
from blotter.functions.dates import epoch_minute
from blotter.functions.records import known
from blotter.operators.keys import prefilter_by_batch_keys
from blotter.operators.pairs import pairs_within_groups
from blotter.operators.skew import SkewedGroups, join_summary
from blotter.operators.star import with_lookup_names
from blotter.schemas import ENTITY_IDS, FACTS, GENDERS, KEY, PRECINCTS, RACES, SECTORS
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

_PLACEHOLDER_VALUES = {"race": (UNKNOWN_RACE, "-"), "gender": (UNKNOWN_GENDER,)}
_PERSON_ID_COLUMNS = ["officer_id", "subject_id"]
_FILING_COLUMNS = [*_PERSON_ID_COLUMNS, "minute", "incident_num"]


def subject_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subjects recorded with more than one race or gender, along with their most frequent value."""
    tables = open_tables(spark, data_dir)
    known_attributes = [
        when(
            ~col(f"{attribute}_name").isin(*placeholders), col(f"{attribute}_name")
        ).alias(attribute)
        for attribute, placeholders in _PLACEHOLDER_VALUES.items()
    ]
    return (
        with_lookup_names(
            tables[FACTS].filter(known("subject_id")), tables, RACES, GENDERS
        )
        .select("subject_id", *known_attributes)
        .unpivot("subject_id", None, "attribute", "value")
        .filter(isnotnull("value"))
        .groupBy("subject_id", "attribute", "value")
        .count()
        .groupBy("subject_id", "attribute")
        .agg(
            F.sum("count").alias("known_records"),
            count("*").alias("distinct_values"),
            max_by_weight(col("value"), col("count")).alias("main_value"),
            F.max("count").alias("main_records"),
        )
        .filter("distinct_values > 1")
    )


def beat_hierarchy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each beat's precinct-sector pairs other than its most frequent one."""
    tables = open_tables(spark, data_dir)
    hierarchy_columns = ["precinct_name", "sector_name"]
    facts_df = with_lookup_names(
        tables[FACTS].filter(isnotnull("beat")), tables, PRECINCTS, SECTORS, how="inner"
    )
    beat_window = Window.partitionBy("beat")
    frequency_window = beat_window.orderBy(desc("records"), *hierarchy_columns)
    ranked_df = (
        facts_df.groupBy("beat", *hierarchy_columns)
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "usual_precinct": first("precinct_name").over(frequency_window),
                "usual_sector": first("sector_name").over(frequency_window),
                "share": col("records") / F.sum("records").over(beat_window),
            }
        )
    )
    return ranked_df.filter(
        "precinct_name <> usual_precinct OR sector_name <> usual_sector"
    )


def refiled_incidents(
    spark: SparkSession, data_dir: str, max_minutes: int = 30
) -> DataFrame:
    """Return record pairs within ``max_minutes`` that share an officer and subject but differ in incident number.

    Records with the same officer, subject, minute and incident form one *filing*. Filings are paired
    before being expanded to records, so a large filing adds no join cost unless it has a match.
    """
    minute = epoch_minute(col("incident_date"), col("incident_time"))
    facts_df = open_tables(spark, data_dir)[FACTS].filter(known(*ENTITY_IDS))
    records_df = (
        facts_df.withColumn("minute", minute)
        .filter(isnotnull("minute"))
        .select(KEY, *_FILING_COLUMNS)
    )
    matches_df = save(
        _band_join_filings(records_df.groupBy(*_FILING_COLUMNS).count(), max_minutes)
    ).rows

    # Side ``b`` is the larger filing. Expanding it last keeps the skew on the side that can be salted.
    skewed_groups = SkewedGroups(records_df, _FILING_COLUMNS)
    pairs_df = matches_df
    for side in ("a", "b"):
        filing_keys = {
            "minute": col(f"{side}.minute"),
            "incident_num": col(f"{side}.incident_num"),
        }
        candidates_df = prefilter_by_batch_keys(
            records_df, matches_df.withColumns(filing_keys), _FILING_COLUMNS
        )
        pairs_df = skewed_groups.join(
            candidates_df, pairs_df.withColumns(filing_keys), KEY
        )
        pairs_df = pairs_df.withColumn(
            side, struct(KEY, "incident_num", "minute")
        ).drop(KEY)
    lesser = least("a", "b")
    greater = greatest("a", "b")
    return pairs_df.select(
        lesser[KEY].alias("uniqueid_a"),
        greater[KEY].alias("uniqueid_b"),
        lesser["incident_num"].alias("incident_a"),
        greater["incident_num"].alias("incident_b"),
        *_PERSON_ID_COLUMNS,
        F.abs(col("a.minute") - col("b.minute")).alias("minutes_apart"),
    )


def _band_join_filings(filings_df: DataFrame, max_minutes: int) -> DataFrame:
    """Band-join filings on time by assigning each to its own time bucket and the preceding one.

    A bucket holds few filings per incident, so its candidate pairs are within a constant factor of its matches.
    """
    bucket = floor(col("minute") / (max_minutes + 1))
    bucketed_df = filings_df.withColumn("slot", explode(array(bucket, bucket - 1)))
    join_keys = [*_PERSON_ID_COLUMNS, "slot"]
    filing = struct(
        "count", "minute", "incident_num", (col("slot") == bucket).alias("at_home")
    ).alias("filing")
    shared_buckets_df = (
        bucketed_df.groupBy(join_keys)
        .agg(count("*").alias("filings"))
        .filter("filings > 1")
    )
    candidates_df = join_summary(
        bucketed_df.select(*join_keys, filing), shared_buckets_df, join_keys, "filing"
    )
    return pairs_within_groups(candidates_df, join_keys, "filing", "filings").filter(
        (col("a.at_home") | col("b.at_home"))
        & (col("a.incident_num") != col("b.incident_num"))
        & (F.abs(col("a.minute") - col("b.minute")) <= max_minutes)
    )
