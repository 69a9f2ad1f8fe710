"""Detect incidents with a rare combination of size, force level, place and hour: notable cases or entry errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    greatest,
    isnotnull,
    lit,
    log2,
    min_by,
    struct,
    when,
)

from blotter.functions.records import known
from blotter.operators.skew import join_summary
from blotter.operators.star import star_view
from blotter.schemas import KEY, PRECINCTS
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

# Each feature's column and the columns it is conditioned on: severe force is less unusual in a large incident,
# and peak hours vary by precinct.
_FEATURES = {
    "size": ("size_band", ()),
    "level": ("top_level", ("size_band",)),
    "place": ("precinct_name", ()),
    "hour": ("hour_of_day", ("precinct_name",)),
}


def unusual_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for every incident from the surprisal of its features.

    ``score`` is in bits, so each extra bit means half as likely. ``rarity`` is the fraction of incidents that
    score at least as high, and ``reason`` is the feature furthest above its mean surprisal. Place and
    hour are the incident's first non-null values, ordered by record key.
    """
    view = star_view(open_tables(spark, data_dir), PRECINCTS).filter(
        known("incident_num")
    )
    first_non_null = [
        min_by(name, when(isnotnull(name), col(KEY))).alias(name)
        for name in ("precinct_name", "hour_of_day")
    ]
    incidents = view.groupBy("incident_num").agg(
        count("*").alias("records"),
        F.max("force_level").alias("top_level"),
        *first_non_null,
    )
    feature_struct = struct(
        ceil(log2("records")).alias("size_band"),
        "top_level",
        "precinct_name",
        "hour_of_day",
    )
    features = save(incidents).rows.withColumn("mix", feature_struct)
    return join_summary(
        features,
        _score_feature_combinations(features.groupBy("mix").count()),
        ["mix"],
        "incident_num",
    ).drop("mix")


def _score_feature_combinations(combination_counts: DataFrame) -> DataFrame:
    """Score distinct feature combinations. Lookup cardinalities and the hours in a day bound the window sizes."""

    def count_incidents_by(*columns: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*(f"mix.{column}" for column in columns))
        )

    scored = combination_counts.withColumns(
        {
            name: log2(count_incidents_by(*given) / count_incidents_by(*given, column))
            for name, (column, given) in _FEATURES.items()
        }
    ).withColumn("score", sum(map(col, _FEATURES)))
    mean_surprisal = {
        name: F.sum(col(name) * col("count")).over(Window.partitionBy())
        / count_incidents_by()
        for name in _FEATURES
    }
    deviations = [
        struct(
            (col(name) - mean_surprisal[name]).alias("excess"), lit(name).alias("trait")
        )
        for name in _FEATURES
    ]
    return scored.select(
        "mix",
        "score",
        (
            F.sum("count").over(Window.orderBy(desc("score"))) / count_incidents_by()
        ).alias("rarity"),
        greatest(*deviations)["trait"].alias("reason"),
    )
