"""Compute multiple distinct counts and the most frequent value per group in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, grouping, when

from blotter.functions.aggregates import max_by_weight
from blotter.functions.force import is_serious
from blotter.schemas import MISSING


def profile_by(
    view: DataFrame, key: str, distinct_counts: Mapping[str, str]
) -> DataFrame:
    """Aggregate the joined records by key into volume, severity, date range and ``main_precinct``.

    ``distinct_counts`` maps each extra output column to the id column whose distinct non-missing values it counts.
    The first shuffle is by key and value, which spreads out hot keys; the second moves only partial aggregates.
    """
    precinct_col = "precinct_name"
    columns = [precinct_col, *distinct_counts.values()]
    partial_aggs = view.groupingSets(
        [[key, column] for column in columns], key, *columns
    ).agg(
        count("*").alias("records"),
        count_if(is_serious()).alias("serious_records"),
        F.max("force_level").alias("top_level"),
        F.min("incident_date").alias("first_date"),
        F.max("incident_date").alias("last_date"),
        (grouping(precinct_col) == 0).alias("is_by_precinct"),
    )
    is_by_precinct = col("is_by_precinct")
    return partial_aggs.groupBy(key).agg(
        *(
            F.sum(when(is_by_precinct, col(name))).alias(name)
            for name in ("records", "serious_records")
        ),
        *(
            count_if(col(column) != MISSING).alias(name)
            for name, column in distinct_counts.items()
        ),
        F.max("top_level").alias("top_level"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        max_by_weight(col(precinct_col), col("records")).alias("main_precinct"),
    )
