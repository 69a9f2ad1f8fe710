"""Forecast a year of monthly record counts per precinct from its trend and citywide seasonality.

The trend uses every past year in which a precinct was actively reporting. Years that contain only a few
outlier or mistyped dates, such as the feed's 1900-01-01, are excluded.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_sort,
    bool_or,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    isnotnull,
    lag,
    lit,
    make_date,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from blotter.functions.aggregates import total
from blotter.operators.star import records_with_precinct
from blotter.reports.trends import monthly_counts
from blotter.sources.scratch import save
from blotter.sources.store import open_tables

MONTHS = 12

# A year's weight in the trend, relative to the year after it.
YEARLY_DECAY = 0.8

# A month is active if its record count exceeds this fraction of the precinct's typical monthly count.
ACTIVE_SHARE = 0.1

# Minimum number of months to estimate a level, and of years to fit a trend.
MIN_MONTHS = FEWEST_YEARS = 3


def forecast_monthly_records(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Forecast each month of ``year`` from earlier records, alongside actuals and the prior year's monthly mean.

    A precinct's annual level is extrapolated from its linear trend, falling back to the prior year's total if
    it was not actively reporting that year. The level is distributed across months using citywide seasonality,
    which is far more stable than that of a single precinct.
    """
    age = col("age")
    counts = monthly_counts(records_with_precinct(open_tables(spark, data_dir)))
    counts = save(counts.withColumn("age", year - F.year("month"))).rows
    seasonality = lit(
        _estimate_seasonality(
            [row.months for row in _aggregate_by_year(counts.filter(age > 0)).collect()]
        )
    )

    yearly = _with_levels(_aggregate_by_year(counts, "precinct_name"), seasonality)
    precincts = yearly.groupBy("precinct_name").agg(
        F.max(age).alias("oldest"),
        F.max(when(age == 0, col("months"))).alias("outcome"),
        total(when(age == 1, col("records"))).alias("last_year"),
        when(bool_or((age == 1) & isnotnull("weight")), _forecast_level()).alias(
            "level"
        ),
    )
    monthly = precincts.filter("oldest > 0").select(
        "*", posexplode(seasonality).alias("index", "share")
    )
    return monthly.select(
        "precinct_name",
        make_date(lit(year), col("index") + 1, lit(1)).alias("month"),
        coalesce(get("outcome", "index"), lit(0)).alias("actual_records"),
        (col("last_year") / MONTHS).alias("baseline"),
        (greatest(coalesce("level", "last_year"), lit(0.0)) * col("share")).alias(
            "forecast"
        ),
    )


def _aggregate_by_year(counts: DataFrame, *keys: str) -> DataFrame:
    """Aggregate each year into a ``records`` total and a ``months`` array of monthly counts."""
    month_totals = (
        total(when(F.month("month") == month, col("records")))
        for month in range(1, MONTHS + 1)
    )
    return counts.groupBy(*keys, "age").agg(
        array(*month_totals).alias("months"), F.sum("records").alias("records")
    )


def _with_levels(yearly: DataFrame, seasonality: Column) -> DataFrame:
    """Add each year's ``level`` and trend ``weight``. The weight is null for years without active reporting.

    A precinct that was inactive at the end of the previous year is evaluated from its first active month.
    The window functions run over just one row per precinct and year.
    """
    precinct_window = Window.partitionBy("precinct_name")
    typical_count = F.max(
        expr(f"if(age > 0, array_sort(months)[{MONTHS // 2}], 0)")
    ).over(precinct_window)
    active_flags = transform(
        "months", lambda count: count > ACTIVE_SHARE * col("usual")
    )
    previous = lag(
        struct(
            "age",
            array_max(F.slice("active", -MIN_MONTHS, MIN_MONTHS)).alias("went_on"),
        )
    )
    previous = previous.over(precinct_window.orderBy(desc("age")))
    months_since_start = expr(
        f"least({MONTHS}, greatest({MIN_MONTHS}, {MONTHS + 1} - array_position(active, true)))"
    )
    span = (
        when((previous.age == col("age") + 1) & previous.went_on, MONTHS)
        .otherwise(months_since_start)
        .cast("int")
    )
    with_span = (
        yearly.withColumn("usual", typical_count)
        .withColumn("active", active_flags)
        .withColumn("span", span)
    )

    # Take a trimmed mean of the annualised monthly counts, dropping a sixth at each end to exclude crowd events.
    annualised = array_sort(
        F.slice(
            zip_with("months", seasonality, lambda n, share: n / share),
            -col("span"),
            "span",
        )
    )
    trimmed = F.slice(
        annualised, expr("int(span div 6) + 1"), expr("span - 2 * int(span div 6)")
    )
    level = aggregate(trimmed, lit(0.0), lambda acc, x: acc + x) / size(trimmed)
    is_reporting = expr("age > 0 AND 2 * size(array_remove(active, false)) >= span")
    weight = when(is_reporting, F.pow(lit(YEARLY_DECAY), "age") * col("span"))
    return with_span.withColumns({"level": level, "weight": weight})


def _forecast_level() -> Column:
    """Extrapolate the weighted least-squares trend of the reporting years to age 0, or fall back to the last level."""

    def weighted_mean(value: Column) -> Column:
        return try_divide(F.sum(col("weight") * value), F.sum("weight"))

    age, level = col("age"), col("level")
    slope = try_divide(
        weighted_mean(age * level) - weighted_mean(age) * weighted_mean(level),
        weighted_mean(age * age) - weighted_mean(age) ** 2,
    )
    trend_level = when(
        F.count("weight") >= FEWEST_YEARS,
        weighted_mean(level) - slope * weighted_mean(age),
    )
    return coalesce(trend_level, F.max(when(age == 1, level)))


def _estimate_seasonality(citywide_counts: list[list[int]]) -> list[float]:
    """Estimate each month's share of a year as the volume-weighted mean of the middle third of its past shares.

    A year's volume is its median monthly count, which is robust to crowd events and a few misdated records.
    """
    counts = np.maximum(np.array(sorted(citywide_counts), float).reshape(-1, MONTHS), 1)
    volumes = np.median(counts, axis=1) - 1
    if not volumes.any():
        return [1 / MONTHS] * MONTHS
    shares = counts / (volumes[:, None] + 1)
    order = np.argsort(shares, axis=0)
    cum_weights = np.clip(
        np.cumsum(volumes[order], axis=0) / volumes.sum(), 1 / 3, 2 / 3
    )
    trimmed_shares = (
        np.diff(cum_weights, axis=0, prepend=1 / 3)
        * np.take_along_axis(shares, order, axis=0)
    ).sum(axis=0)
    return (trimmed_shares / trimmed_shares.sum()).tolist()
