"""KPIs and chart data for the overview and demographics tabs, computed in one scan per tab.

Only ``distinct_incidents`` counts incidents. All other metrics count records.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from blotter.dashboard.filters import CLEARED, FacetFilter, Selection, facet_view
from blotter.frames import create_literal_df
from blotter.schemas import NUMBER, TEXT, struct_of
from blotter.sources.store import open_tables

HEADLINE_LEVELS = (1, 2, 3)

SAVED_SELECTIONS = {
    "default": Selection(),
    "cleared": Selection(
        levels=CLEARED, precincts=CLEARED, races=CLEARED, genders=CLEARED
    ),
    "recent_serious": Selection(years=(2020, 2024), levels=(2, 3), precincts=CLEARED),
    "two_precincts": Selection(
        precincts=("Harborside", "Old Kiln"), races=CLEARED, genders=("Female",)
    ),
    "before_records": Selection(years=(1990, 1991)),
}

_KPI_COLUMNS = ("distinct_incidents", *(f"level_{level}" for level in HEADLINE_LEVELS))
_BAR_SCHEMA = struct_of(figure=TEXT, label=TEXT, count=NUMBER)
_CHARTS_SORTED_BY_KEY = {
    "year": "incident_year",
    "level": "force_level",
    "hour": "hour_of_day",
}
_CHARTS_SORTED_BY_COUNT = {"precinct": "precinct_name", "weekday": "day_of_week"}


def get_filtered_records(
    spark: SparkSession, data_dir: str, selection: Selection
) -> DataFrame:
    """Return the records that match a dashboard selection."""
    return FacetFilter(facet_view(open_tables(spark, data_dir))).apply(selection)


def headline_aggregates(condition: Column | None = None) -> list[Column]:
    """Build counts of records, distinct incidents and records per level for rows matching ``condition``."""
    condition = lit(True) if condition is None else condition
    return [
        count_if(condition).alias("records"),
        count_distinct(when(condition, col("incident_num"))).alias(
            "distinct_incidents"
        ),
        *(
            count_if(condition & (col("force_level") == n)).alias(f"level_{n}")
            for n in HEADLINE_LEVELS
        ),
    ]


def headline_totals(view: DataFrame, condition: Column) -> DataFrame:
    """Return one row with the total row count (``view_records``) and the KPIs for rows matching ``condition``.

    Distinct incidents are counted separately, since a combined aggregation would shuffle five counters per incident.
    """
    record_count, incident_count, *level_counts = headline_aggregates(condition)
    counts_df = view.agg(count("*").alias("view_records"), record_count, *level_counts)
    totals_df = counts_df.withColumn(
        "distinct_incidents", view.agg(incident_count).scalar()
    )
    return totals_df.select("view_records", "records", *_KPI_COLUMNS)


def kpis_by_selection(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Selection] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute KPIs for several named selections in one scan. Selections with no matches return zeros."""
    view = facet_view(open_tables(spark, data_dir))
    facet_filter = FacetFilter(view)
    matched_names = array(
        *(
            when(facet_filter.matches(selection), name)
            for name, selection in selections.items()
        )
    )
    tagged_df = view.withColumn("selection", explode(matched_names)).dropna(
        subset="selection"
    )
    names_df = create_literal_df(
        spark, [(name,) for name in selections], struct_of(selection=TEXT)
    )
    return names_df.join(
        tagged_df.groupBy("selection").agg(*headline_aggregates()), "selection", "left"
    ).fillna(0)


def dashboard_overview(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute the overview tab's four KPIs and record counts by year, level, hour, precinct and weekday."""
    defaults_df = create_literal_df(
        spark, [("kpi", kpi, 0) for kpi in _KPI_COLUMNS], _BAR_SCHEMA
    )
    counts_df = _overview_counts(
        get_filtered_records(spark, data_dir, selection)
    ).union(defaults_df)
    bars_df = counts_df.groupBy("figure", "label").agg(F.sum("count").alias("n"))
    figure = col("figure")
    n = col("n")
    chart_window = Window.partitionBy("figure")
    sort_key = when(
        figure.isin(*_CHARTS_SORTED_BY_KEY), col("label").cast("long")
    ).when(figure.isin(*_CHARTS_SORTED_BY_COUNT), -n)
    return bars_df.withColumns(
        {
            "position": row_number()
            .over(chart_window.orderBy(sort_key, "label"))
            .cast("long"),
            "share": when(figure == "level", n / F.sum(n).over(chart_window)),
        }
    )


def dashboard_demographics(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Compute the demographics tab's record counts by race and by gender, overall and per force level."""
    counts_df = (
        get_filtered_records(spark, data_dir, selection)
        .groupBy("race_name", "gender_name", "force_level")
        .count()
    )
    chart_structs = [
        struct(
            lit(facet + suffix).alias("figure"),
            col(f"{facet}_name").alias("name"),
            level,
        )
        for facet in ("race", "gender")
        for suffix, level in (
            ("", lit(None).alias("force_level")),
            ("_level", col("force_level")),
        )
    ]
    bars_df = (
        counts_df.select(inline(array(*chart_structs)), "count")
        .dropna(subset="name")
        .groupBy("figure", "name", "force_level")
        .agg(F.sum("count").alias("n"))
    )
    race_count_desc = when(col("figure") == "race", -col("n"))
    chart_window = Window.partitionBy("figure").orderBy(
        race_count_desc, "name", "force_level"
    )
    position = row_number().over(chart_window).cast("long")
    return bars_df.select(
        "figure", position.alias("position"), "name", "force_level", "n"
    )


def _overview_counts(filtered_df: DataFrame) -> DataFrame:
    """Aggregate by incident and by the low-cardinality chart columns in one scan, then explode only those groups."""
    charts = {**_CHARTS_SORTED_BY_KEY, **_CHARTS_SORTED_BY_COUNT}
    counts_df = filtered_df.groupingSets(
        [list(charts.values()), ["incident_num"]], *charts.values(), "incident_num"
    ).count()
    level = col("force_level")
    metrics = [
        *(
            (name, col(column).cast("string"), col("count"))
            for name, column in charts.items()
        ),
        (
            "kpi",
            when(level.isin(*HEADLINE_LEVELS), concat(lit("level_"), level)),
            col("count"),
        ),
        (
            "kpi",
            when(isnotnull("incident_num"), "distinct_incidents"),
            lit(1).cast("long"),
        ),
    ]
    rows = (
        struct(lit(name).alias("figure"), label.alias("label"), n.alias("count"))
        for name, label, n in metrics
    )
    return counts_df.select(inline(array(*rows))).dropna(subset="label")
