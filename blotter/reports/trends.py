"""Time series reports.

Every window here runs over counts aggregated by day, month or hour, so its size is bounded by the date
range rather than by the number of records in a precinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    date_from_unix_date,
    datediff,
    explode,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from blotter.functions.aggregates import total
from blotter.functions.dates import WEEKDAYS
from blotter.functions.force import is_serious
from blotter.operators.star import records_with_precinct, star_view
from blotter.schemas import FACTS, MISSING, PRECINCTS
from blotter.sources.store import open_tables

HOURS = 24
LAG_LIMITS = (7, 30, 90)


def weekday_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled counts for all 168 hours of the week per precinct, for heat maps and shift planning."""
    hour = col("hour_of_day")
    weekday = col("day_of_week")
    hourly_counts = (
        star_view(open_tables(spark, data_dir), PRECINCTS)
        .filter(
            isnotnull("precinct_name")
            & hour.between(0, HOURS - 1)
            & weekday.isin(*WEEKDAYS)
        )
        .groupBy("precinct_name", weekday, hour)
        .agg(
            struct(
                F.count("*").alias("records"), count_if(is_serious()).alias("serious")
            ).alias("cell")
        )
    )

    # Each precinct's map has at most 168 entries.
    hour_of_week = struct(weekday, hour)
    precinct_maps = hourly_counts.groupBy("precinct_name").agg(
        map_from_entries(collect_list(struct(hour_of_week, "cell"))).alias("week"),
        F.sum("cell.records").alias("week_total"),
    )
    grid = precinct_maps.select(
        "*", posexplode(lit(list(WEEKDAYS))).alias("day", "day_of_week")
    ).withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS - 1).cast("long"))))
    cell = col("week")[hour_of_week]
    return grid.select(
        "precinct_name",
        weekday,
        hour,
        (col("day") + 1).cast("long").alias("weekday_number"),
        cell["records"].alias("records"),
        cell["serious"].alias("serious_records"),
        (cell["records"] / col("week_total")).alias("share"),
    ).fillna(0)


def monthly_counts(records: DataFrame) -> DataFrame:
    """Count ``records`` that have an incident date by precinct and ``month`` (the first day of the month)."""
    month = trunc("incident_date", "month").alias("month")
    dated = records.filter(isnotnull("incident_date"))
    return dated.groupBy("precinct_name", month).agg(F.count("*").alias("records"))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts per precinct with the year-over-year change and a trailing twelve-month total."""
    window = Window.partitionBy("precinct_name").orderBy(
        year("month") * 12 + F.month("month")
    )
    prior_year_count = coalesce(
        F.sum("records").over(window.rangeBetween(-12, -12)), lit(0)
    )
    return monthly_counts(
        records_with_precinct(open_tables(spark, data_dir))
    ).withColumns(
        {
            "year_ago_records": prior_year_count,
            "year_change": try_divide(
                col("records") - prior_year_count, prior_year_count
            ),
            "trailing_12": F.sum("records").over(window.rangeBetween(-11, 0)),
        }
    )


def rolling_incident_counts(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Return rolling counts of records, distinct incidents and distinct officers per precinct and day.

    Avoids collecting IDs or duplicating rows for each window. Each day an ID occurs emits a +1 delta,
    followed by a -1 at its next occurrence or when it leaves the window, whichever comes first. The
    running sum of the deltas is the exact distinct count.
    """
    dated = records_with_precinct(open_tables(spark, data_dir)).filter(
        isnotnull("incident_date")
    )
    occurrences = (
        dated.withColumn("day", unix_date("incident_date"))
        .unpivot(["precinct_name", "day"], ["incident_num", "officer_id"], "kind", "id")
        .groupBy("precinct_name", "kind", "id", "day")
        .count()
    )
    day = col("day")
    is_incident = col("kind") == "incident_num"
    next_day = lead(day).over(
        Window.partitionBy("precinct_name", "kind", "id").orderBy(day)
    )
    delta = (col("id") != MISSING).cast("int")
    start_event = struct(day, delta.alias("step"), col("count").alias("seen"))
    end_event = struct(
        col("until").alias("day"), (-delta).alias("step"), lit(0).alias("seen")
    )
    daily = (
        occurrences.withColumn("until", least(next_day, day + days))
        .select("precinct_name", "kind", inline(array(start_event, end_event)))
        .groupBy("precinct_name", day)
        .agg(
            total(when(is_incident, col("seen"))).alias("records"),
            total(when(is_incident, col("step"))).alias("incidents"),
            total(when(~is_incident, col("step"))).alias("officers"),
        )
    )
    window = Window.partitionBy("precinct_name").orderBy(day)
    return daily.select(
        "precinct_name",
        date_from_unix_date(day).alias("incident_date"),
        "records",
        F.sum("records")
        .over(window.rangeBetween(1 - days, 0))
        .alias(f"records_{days}d"),
        F.sum("incidents").over(window).alias(f"incidents_{days}d"),
        F.sum("officers").over(window).alias(f"officers_{days}d"),
    ).filter("records > 0")


def daily_spikes(
    spark: SparkSession,
    data_dir: str,
    baseline_days: int = 56,
    z_threshold: int = 3,
    min_records: int = 5,
) -> DataFrame:
    """Return days when a precinct's count is over ``z_threshold`` standard deviations above its trailing mean.

    Days without records count as 0. The comparison uses whole numbers, scaled by the baseline length,
    so floating-point error never flags a day that is exactly at the threshold.
    """
    dated = records_with_precinct(open_tables(spark, data_dir)).filter(
        isnotnull("incident_date")
    )
    daily = dated.groupBy("precinct_name", "incident_date").agg(
        F.count("*").alias("records")
    )
    window = Window.partitionBy("precinct_name").orderBy(unix_date("incident_date"))
    baseline_window = window.rangeBetween(-baseline_days, -1)
    record_count = col("records").cast("decimal(16,0)")
    baseline_sum = coalesce(F.sum(record_count).over(baseline_window), lit(0))
    sum_squares = coalesce(
        F.sum(record_count * record_count).over(baseline_window), lit(0)
    )
    excess = record_count * baseline_days - col("summed")
    scaled_variance = col("spread")
    return (
        daily.withColumns(
            {
                "summed": baseline_sum,
                "spread": sum_squares * baseline_days - baseline_sum * baseline_sum,
            }
        )
        .filter(
            (record_count >= min_records)
            & (excess > 0)
            & (excess * excess > scaled_variance * z_threshold**2)
        )
        .select(
            *daily.columns,
            (col("summed").cast("double") / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
        )
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from incident to first load by month, to show when a month's figures are complete.

    The exact median is computed from a histogram of lags, which is much smaller than the fact table.
    """
    lag, count = col("lag"), col("count")
    facts = open_tables(spark, data_dir)[FACTS].filter(
        isnotnull("incident_date") & isnotnull("created_at")
    )
    histogram = facts.groupBy(
        trunc("incident_date", "month").alias("month"),
        datediff(col("created_at").cast("date"), "incident_date")
        .cast("long")
        .alias("lag"),
    ).count()
    window = Window.partitionBy("month")
    median_offset = col("past_half")
    median_low = F.min(when(median_offset >= 0, lag))
    median_high = F.min(when(median_offset > 0, lag))
    return (
        histogram.withColumn(
            "past_half",
            2 * F.sum(count).over(window.orderBy(lag)) - F.sum(count).over(window),
        )
        .groupBy("month")
        .agg(
            F.sum(count).alias("records"),
            *(
                total(when(lag <= limit, count)).alias(f"within_{limit}")
                for limit in LAG_LIMITS
            ),
            (F.sum(lag * count) / F.sum(count)).alias("mean_lag"),
            ((median_low + median_high) / 2).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
