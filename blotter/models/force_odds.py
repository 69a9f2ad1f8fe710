"""Odds of serious force by subject race and gender, adjusted for precinct and night hours."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.types import BooleanType, DoubleType

from blotter.frames import create_literal_df
from blotter.functions.aggregates import total
from blotter.functions.force import is_classified, is_serious
from blotter.models.logistic import fit_logistic, list_terms
from blotter.operators.star import star_view
from blotter.schemas import GENDERS, NUMBER, PRECINCTS, RACES, TEXT, struct_of
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

NIGHT_STARTS, NIGHT_ENDS = 22, 6
FACTORS = ("race", "gender", "precinct", "time")

_ODDS_SCHEMA = struct_of(
    factor=TEXT,
    value=TEXT,
    records=NUMBER,
    is_reference=BooleanType(),
    odds_ratio=DoubleType(),
)


def adjusted_force_odds(
    spark: SparkSession, data_dir: str, penalty: float = 0.0005
) -> DataFrame:
    """Return each value's odds ratio, using its factor's most frequent value as the reference.

    The result is empty unless both outcomes occur. The logistic regression minimises mean log loss plus
    ``penalty`` times the squared coefficients. The records are scanned once and aggregated into counts
    per combination of the four factors.
    """
    hour = col("hour_of_day")
    name_cols = [
        col(f"{factor}_name").alias(factor) for factor in FACTORS if factor != "time"
    ]
    time_of_day = when((hour >= NIGHT_STARTS) | (hour < NIGHT_ENDS), "night").when(
        hour.isNotNull(), "day"
    )
    view = star_view(open_tables(spark, data_dir), PRECINCTS, RACES, GENDERS).filter(
        is_classified()
    )
    counts = view.groupBy(*name_cols, time_of_day.alias("time")).agg(
        count("*").alias("records"), count_if(is_serious()).alias("serious")
    )
    with save(
        counts.dropna(), records=total("records"), serious=total("serious")
    ) as cells:
        if not 0 < cells.measures["serious"] < cells.measures["records"]:
            return create_literal_df(spark, [], _ODDS_SCHEMA)
        all_terms = list_terms(cells.rows, FACTORS)
        reference_terms = {
            next(term for term in all_terms if term.factor == factor)
            for factor in FACTORS
        }
        model_terms = [term for term in all_terms if term not in reference_terms]
        coefficients = fit_logistic(
            cells.rows, model_terms, ridge=2 * penalty * cells.measures["records"]
        )
    odds_ratios = dict(zip(model_terms, np.exp(coefficients[1:]).tolist()))
    return create_literal_df(
        spark,
        [
            (*term, term in reference_terms, odds_ratios.get(term, 1.0))
            for term in all_terms
        ],
        _ODDS_SCHEMA,
    )
