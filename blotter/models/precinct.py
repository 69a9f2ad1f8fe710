"""Impute a precinct for records that lack one, which the dashboard's default filter would otherwise hide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, struct, when

from blotter.functions.aggregates import max_by_weight
from blotter.operators.skew import join_summary
from blotter.operators.star import with_lookup_names
from blotter.schemas import FACTS, KEY, PRECINCTS
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

PREDICTORS = ("sector_id", "beat", "officer_id")

# Pseudocount added to the confidence denominator, so a rare predictor value cannot outrank a well-supported one.
CONFIDENCE_SMOOTHING = 2


def impute_precinct(
    spark: SparkSession, data_dir: str, test_year: int = 2024
) -> DataFrame:
    """Predict a record's precinct from its highest-confidence predictor: sector, beat or officer.

    The model is trained on records before ``test_year``. Later records with a known precinct are also scored,
    with the role ``test``. ``confidence`` is the smoothed training accuracy of the selected predictor value.
    """
    tables = open_tables(spark, data_dir)
    year = col("incident_year")
    role = (
        when(isnull("precinct_name"), "missing")
        .when(year < test_year, "train")
        .when(year >= test_year, "test")
    )

    # A missing sector or beat is also predictive, so wrap values in structs to make the joins null-safe.
    join_keys = {predictor: struct(predictor) for predictor in PREDICTORS}
    records = with_lookup_names(tables[FACTS], tables, PRECINCTS).withColumns(
        {"role": role, **join_keys}
    )
    grouping_sets = [
        ["precinct_name"],
        *([predictor, "precinct_name"] for predictor in PREDICTORS),
    ]
    counts = save(
        records.filter("role = 'train'")
        .groupingSets(grouping_sets, *PREDICTORS, "precinct_name")
        .count()
    ).rows
    scored = records.filter("role <> 'train'").select(KEY, "role", *PREDICTORS)
    for predictor in PREDICTORS:
        predictions = (
            counts.dropna(subset=predictor)
            .groupBy(predictor)
            .agg(_predict_precinct().alias(f"by_{predictor}"))
        )
        scored = join_summary(scored, predictions, [predictor], KEY, "left")
    baseline = (
        counts.filter(" AND ".join(f"{predictor} IS NULL" for predictor in PREDICTORS))
        .agg(_predict_precinct())
        .scalar()
    )
    best = greatest(baseline, *(f"by_{predictor}" for predictor in PREDICTORS))
    return scored.withColumn("best", best).select(
        KEY, "role", "best.predicted_precinct", "best.confidence"
    )


def _predict_precinct() -> Column:
    count = col("count")
    return struct(
        (F.max(count) / (F.sum(count) + CONFIDENCE_SMOOTHING)).alias("confidence"),
        max_by_weight(col("precinct_name"), count).alias("predicted_precinct"),
    )
