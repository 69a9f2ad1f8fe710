"""Predict the probability of serious force from a record's time, location, officer and crew size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    least,
    lit,
    when,
)

from blotter.functions.force import is_classified, is_serious
from blotter.functions.records import known
from blotter.models.effects import fit_effects, with_log_odds
from blotter.models.logistic import probability
from blotter.operators.skew import join_summary
from blotter.operators.star import star_view
from blotter.schemas import FACTS, KEY
from blotter.sources.scratch import save
from blotter.sources.store import Tables, open_tables

FACTORS = ("hour_of_day", "crew_size", "sector_id", "beat", "officer_id")

# The crew size feature is capped at this value.
LARGE_CREW = 6


def predict_serious_force(
    spark: SparkSession, data_dir: str, test_year: int = 2024
) -> DataFrame:
    """Score unclassified records so that likely serious ones can be reviewed first.

    The model is trained on classified records before ``test_year``. Later classified records are also
    scored for evaluation, with the role ``test``. Type, race and gender are never used as features.
    """
    features = save(_build_features(open_tables(spark, data_dir), test_year)).rows
    count_exprs = count("*").alias("records"), F.sum("serious").alias("serious")
    with save(
        features.filter("role = 'train'").groupBy(*FACTORS).agg(*count_exprs)
    ) as cells:
        scored = with_log_odds(
            features.filter("role <> 'train'"), fit_effects(cells.rows, FACTORS)
        )
    return scored.select(KEY, "role", probability(col("log_odds")).alias("p_serious"))


def _build_features(tables: Tables, test_year: int) -> DataFrame:
    """Build features for every record with a role. Only training records keep their label."""
    year = col("incident_year")
    role = (
        when(~is_classified(), "unclassified")
        .when(year < test_year, "train")
        .when(year >= test_year, "test")
    )
    view = star_view(tables).withColumn("role", role).filter(isnotnull("role"))
    crew_sizes = (
        tables[FACTS]
        .filter(known("incident_num", "officer_id"))
        .groupBy("incident_num")
        .agg(least(count_distinct("officer_id"), lit(LARGE_CREW)).alias("crew_size"))
    )
    label = when(col("role") == "train", is_serious().cast("long")).alias("serious")
    enriched = join_summary(view, crew_sizes, ["incident_num"], KEY, "left")
    return enriched.select(KEY, "role", *FACTORS, label)
