"""Queries for the explorer tab, which filters and exports denormalized records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc_nulls_last, row_number

from blotter.dashboard.filters import CLEARED, FacetFilter, Selection
from blotter.functions.records import all_of
from blotter.operators.star import full_view, star_view, with_lookup_names
from blotter.schemas import GENDERS, KEY, PRECINCTS, RACES, STAR_VIEW
from blotter.sources.exports import CSV, Export
from blotter.sources.scratch import create_session_folder
from blotter.sources.store import open_tables

SERIOUS_FORCE_SELECTION = Selection(
    years=(2018, 2023), levels=(2, 3), precincts=CLEARED, genders=("Female", "Male")
)


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored records to their lookup tables to build the base view for all dashboard metrics."""
    return full_view(open_tables(spark, data_dir))


def filter_facets(
    spark: SparkSession, data_dir: str, selection: Selection = Selection()
) -> DataFrame:
    """Filter the joined records by the year range and all four facets."""
    return FacetFilter(star_join(spark, data_dir)).apply(selection)


def filter_year_range(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2018, 2023)
) -> DataFrame:
    """Filter the joined records to an inclusive year range, with partition pruning when reading a store."""
    return filter_facets(
        spark, data_dir, Selection(tuple(years), CLEARED, CLEARED, CLEARED, CLEARED)
    )


def filter_multiselect(
    spark: SparkSession, data_dir: str, selection: Selection = SERIOUS_FORCE_SELECTION
) -> DataFrame:
    """Filter the joined records by the four facets only, keeping all years, including null."""
    view = star_join(spark, data_dir)
    conditions = FacetFilter(view).conditions(selection)
    return view.filter(
        all_of(condition for facet, condition in conditions.items() if facet != "year")
    )


def export_selection(
    spark: SparkSession, data_dir: str, selection: Selection, export_dir: str
) -> str:
    """Replace the CSV export with the selected records and return the directory containing its files."""
    return Export(spark, export_dir, CSV).write(
        filter_facets(spark, data_dir, selection)
    )


def filtered_csv_export(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = SERIOUS_FORCE_SELECTION,
    export_dir: str | None = None,
) -> DataFrame:
    """Export the selected records as CSV and read them back. Empty strings are read as null."""
    export_dir = export_dir or create_session_folder(spark, "export")
    export_selection(spark, data_dir, selection, export_dir)
    return Export(spark, export_dir, CSV).read(STAR_VIEW)


def recent_incidents(spark: SparkSession, data_dir: str, count: int = 100) -> DataFrame:
    """Return the latest records by date with their type, precinct, race and gender, breaking ties by key."""
    tables = open_tables(spark, data_dir)
    sort_order = [desc_nulls_last("incident_date"), KEY]
    latest_df = star_view(tables).orderBy(*sort_order).limit(count)
    position = row_number().over(Window.orderBy(*sort_order)).cast("long")
    return with_lookup_names(
        latest_df.withColumn("position", position), tables, PRECINCTS, RACES, GENDERS
    ).select(
        "position",
        "incident_date",
        "type_name",
        "precinct_name",
        "race_name",
        "gender_name",
    )
