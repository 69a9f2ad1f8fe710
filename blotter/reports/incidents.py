"""Incident-level rollups, demographic breakdowns and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    least,
    lit,
    map_from_entries,
    row_number,
    struct,
    xxhash64,
)

from blotter.functions.records import known
from blotter.operators.profiles import profile_by
from blotter.operators.star import star_view
from blotter.schemas import GENDERS, KEY, PRECINCTS, RACES
from blotter.sources.store import open_tables


def incident_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per incident, so that reports can count incidents rather than officer-subject records."""
    records_df = star_view(open_tables(spark, data_dir), PRECINCTS).filter(
        known("incident_num")
    )
    profiles_df = profile_by(
        records_df, "incident_num", {"officers": "officer_id", "subjects": "subject_id"}
    )
    return profiles_df.drop("serious_records").withColumnRenamed(
        "main_precinct", "precinct_name"
    )


def demographic_level_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full contingency tables of race and gender by force level, with expected counts under independence."""
    cells_df = (
        star_view(open_tables(spark, data_dir), RACES, GENDERS)
        .groupBy(
            "force_level",
            col("race_name").alias("race"),
            col("gender_name").alias("gender"),
        )
        .count()
        .unpivot(["force_level", "count"], ["race", "gender"], "facet", "name")
        .filter(isnotnull("name"))
        .groupBy("facet", "name", "force_level")
        .agg(F.sum("count").alias("observed"))
    )

    # Each map has one entry per force level, so its size is bounded by the row count of the type lookup.
    by_level = map_from_entries(collect_list(struct("force_level", "observed")))
    categories_df = cells_df.groupBy("facet", "name").agg(
        by_level.alias("own"), F.sum("observed").alias("name_total")
    )
    marginals_df = (
        cells_df.groupBy("facet", "force_level")
        .agg(F.sum("observed").alias("observed"))
        .groupBy("facet")
        .agg(by_level.alias("margin"), F.sum("observed").alias("facet_total"))
    )
    crosstab_df = categories_df.join(marginals_df, "facet").select(
        "*", explode("margin").alias("force_level", "level_total")
    )
    observed = coalesce(col("own")[col("force_level")], lit(0))
    expected = (
        col("name_total").cast("double") * col("level_total") / col("facet_total")
    )
    return crosstab_df.select(
        "facet",
        "name",
        "force_level",
        observed.alias("observed"),
        (observed / col("name_total")).alias("share"),
        expected.alias("expected"),
        (observed / expected).alias("ratio"),
    )


def review_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample for manual audit, stratified by precinct and force level.

    The records with the lowest key hashes are selected. Each task keeps only its local top-k per stratum,
    which minimises the shuffle. ``weight`` is the number of records each sampled record represents.
    """
    strata = ["precinct_name", "force_level"]
    records_df = star_view(open_tables(spark, data_dir), PRECINCTS).select(KEY, *strata)
    hash_window = Window.partitionBy(*strata).orderBy(xxhash64(lit(seed), KEY), KEY)
    sample_df = records_df.withColumn("draw", row_number().over(hash_window)).filter(
        col("draw") <= per_stratum
    )

    # A struct join key is null-safe, so strata with a null precinct still match.
    stratum = struct(*strata).alias("stratum")
    sizes_df = (
        records_df.groupBy(*strata)
        .count()
        .select(stratum, col("count").alias("stratum_records"))
    )
    weight = col("stratum_records") / least("stratum_records", lit(per_stratum))
    joined_df = sample_df.select(KEY, stratum).join(sizes_df, "stratum")
    return joined_df.select(KEY, "stratum.*", "stratum_records", weight.alias("weight"))
