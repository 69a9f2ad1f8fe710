"""Sidebar filters: options and predicates for the year range and the four facets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from blotter.concurrency import run_concurrently
from blotter.functions.aggregates import total
from blotter.functions.records import all_of
from blotter.operators.star import star_view
from blotter.schemas import GENDERS, PRECINCTS, RACES
from blotter.sources.store import Tables, open_tables

FACETS = {
    "year": "incident_year",
    "level": "force_level",
    "precinct": "precinct_name",
    "race": "race_name",
    "gender": "gender_name",
}

# Sentinel year for undated records, and the fallback range when no record has a date.
UNDATED_YEAR = -1
EMPTY_YEAR_RANGE = (0, 9999)

CLEARED = ()


@dataclass(frozen=True)
class Selection:
    """Sidebar filter state. ``years`` is an inclusive range that defaults to the range of the data.

    Each facet is a list of values to keep, ``CLEARED`` to disable the filter, or None for the default. The
    default selects all available values. Unlike ``CLEARED``, it excludes records with a null value,
    unless the whole column is null.
    """

    years: tuple[int, int] | None = None
    levels: Sequence[int] | None = None
    precincts: Sequence[str] | None = None
    races: Sequence[str] | None = None
    genders: Sequence[str] | None = None


SERIOUS_FORCE_ON_WOMEN = Selection(
    years=(2018, 2023),
    levels=(2, 3),
    precincts=("Harborside", "Old Kiln"),
    races=CLEARED,
    genders=("Female",),
)


class FacetFilter:
    """Translates selections into simple predicates on a view, which Spark pushes down to the scan."""

    def __init__(self, view: DataFrame):
        self._view = view

    def conditions(self, selection: Selection) -> dict[str, Column]:
        """Return the filter condition for each facet."""
        values_by_facet = {
            "level": selection.levels,
            "precinct": selection.precincts,
            "race": selection.races,
            "gender": selection.genders,
        }
        overrides = (
            {"year": _in_year_range(*selection.years)} if selection.years else {}
        )
        for facet, values in values_by_facet.items():
            if values is not None:
                overrides[facet] = (
                    col(FACETS[facet]).isin(*values) if values else lit(True)
                )
        return {
            facet: overrides[facet] if facet in overrides else self._defaults[facet]
            for facet in FACETS
        }

    def matches(self, selection: Selection) -> Column:
        return all_of(self.conditions(selection).values())

    def apply(self, selection: Selection) -> DataFrame:
        return self._view.filter(self.matches(selection))

    @cached_property
    def _defaults(self) -> dict[str, Column]:
        """Compute the default conditions. They depend on the whole view but rarely need a full scan.

        One complete record proves that every facet has non-null values, and file statistics rule out
        negative years, in which case the year range excludes undated records.
        """
        facets_df = self._view.select(*FACETS.values())
        has_value = {facet: isnotnull(column) for facet, column in FACETS.items()}
        complete_df = facets_df.filter(all_of(has_value.values()))
        negative_year_df = facets_df.filter(f"incident_year <= {UNDATED_YEAR}")
        no_complete_rows, no_negative_years = run_concurrently(
            facets_df.sparkSession, [complete_df.isEmpty, negative_year_df.isEmpty]
        )
        if no_negative_years and not no_complete_rows:
            return has_value
        non_null_counts = [
            count(column).alias(facet) for facet, column in FACETS.items()
        ]
        summary = facets_df.agg(*_year_bound_aggregates(), *non_null_counts).first()
        defaults = {
            facet: has_value[facet] if summary[facet] else lit(True) for facet in FACETS
        }
        return {**defaults, "year": _in_year_range(summary.year_min, summary.year_max)}


def facet_view(tables: Tables) -> DataFrame:
    """Return the star view with the lookups that the facets need."""
    return star_view(tables, PRECINCTS, RACES, GENDERS)


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum values for the year slider."""
    return star_view(open_tables(spark, data_dir)).agg(*_year_bound_aggregates())


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null values of level, precinct, race and gender with their sort positions."""
    facet_columns = {
        facet: column for facet, column in FACETS.items() if facet != "year"
    }
    distinct_df = (
        facet_view(open_tables(spark, data_dir))
        .select(*facet_columns.values())
        .distinct()
    )
    strings_df = distinct_df.select(
        *(
            col(name).cast("string").alias(facet)
            for facet, name in facet_columns.items()
        )
    )
    values_df = (
        strings_df.unpivot([], list(facet_columns), "facet", "value")
        .dropna()
        .distinct()
    )
    level = when(col("facet") == "level", col("value").cast("long"))
    position = row_number().over(Window.partitionBy("facet").orderBy(level, "value"))
    return values_df.withColumn("position", position.cast("long"))


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sidebar options: the year slider bounds and each facet's values with their sort positions."""
    bounds_df = year_bounds(spark, data_dir).unpivot([], None, "facet", "year")
    slider_df = bounds_df.selectExpr("facet", "string(year) AS value", "1L AS position")
    return facet_values(spark, data_dir).unionByName(slider_df)


def cross_filter_counts(
    spark: SparkSession, data_dir: str, selection: Selection = SERIOUS_FORCE_ON_WOMEN
) -> DataFrame:
    """Count records and distinct incidents for each facet value, with the other four filters applied."""
    view = facet_view(open_tables(spark, data_dir))
    matches = {
        facet: condition.eqNullSafe(True)
        for facet, condition in FacetFilter(view).conditions(selection).items()
    }
    mismatch_flags = {
        facet: (~is_match).cast("int") for facet, is_match in matches.items()
    }
    mismatch_count = sum(mismatch_flags.values())

    # Records that fail two or more filters are never counted, so null their incident number to reduce the shuffle.
    incident_num = when(mismatch_count <= 1, col("incident_num")).alias("incident_num")
    counts_df = view.groupBy(*FACETS.values(), incident_num).count()
    facet_structs = [
        struct(
            lit(facet).alias("facet"),
            col(column).cast("string").alias("value"),
            matches[facet].alias("selected"),
            (mismatch_count == mismatch_flags[facet]).alias("passes_others"),
        )
        for facet, column in FACETS.items()
    ]
    passes_others = col("passes_others")
    return (
        counts_df.select(inline(array(*facet_structs)), "incident_num", "count")
        .dropna(subset="value")
        .groupBy("facet", "value", "selected")
        .agg(
            total(when(passes_others, col("count"))).alias("records"),
            count_distinct(when(passes_others, col("incident_num"))).alias(
                "distinct_incidents"
            ),
        )
    )


def _in_year_range(min_year: int, max_year: int) -> Column:
    year = col("incident_year")
    in_range = year.between(min_year, max_year)
    return (
        (in_range | year.isNull()) if min_year <= UNDATED_YEAR <= max_year else in_range
    )


def _year_bound_aggregates() -> list[Column]:
    default_min, default_max = EMPTY_YEAR_RANGE
    return [
        coalesce(F.min("incident_year"), lit(default_min)).alias("year_min"),
        coalesce(F.max("incident_year"), lit(default_max)).alias("year_max"),
    ]
