"""Pre-aggregated tables that serve any filter combination or drill-down without scanning the records."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_if, lpad, when

from blotter.dashboard.filters import FACETS, facet_view
from blotter.functions.force import is_serious
from blotter.operators.star import star_view
from blotter.operators.subtotals import subtotals
from blotter.schemas import PRECINCTS, SECTORS
from blotter.sources.store import open_tables, publish_table

_LOCATION_COLUMNS = ("precinct_name", "sector_name", "beat")


def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return a cube of record and distinct incident counts over the five facets.

    ``grouped_by`` is a bitmask with a 1 for each facet in the grouping set. It distinguishes data nulls from subtotals.
    """
    facets = list(FACETS.values())
    grouping_sets = [
        subset
        for size in range(len(facets) + 1)
        for subset in combinations(facets, size)
    ]
    view = facet_view(open_tables(spark, data_dir))
    subtotals_df = subtotals(
        view, facets, grouping_sets, "incident_num", {"records": count("*")}
    )
    grouped_by = lpad(
        F.bin(len(grouping_sets) - 1 - col("grouping_id")), len(facets), "0"
    )
    cube_df = subtotals_df.select(
        grouped_by.alias("grouped_by"),
        *facets,
        "records",
        col("entities").alias("distinct_incidents"),
    )
    return publish_table(cube_df, "dashboard_cube", output_dir)


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up counts at city, precinct, sector and beat level, with each location's share of its parent."""
    view = star_view(open_tables(spark, data_dir), PRECINCTS, SECTORS)
    grouping_sets = [
        _LOCATION_COLUMNS[:depth] for depth in range(len(_LOCATION_COLUMNS) + 1)
    ]
    aggregates = {"records": count("*"), "serious_records": count_if(is_serious())}
    rollup_df = subtotals(
        view, _LOCATION_COLUMNS, grouping_sets, "incident_num", aggregates
    )
    depth = (len(_LOCATION_COLUMNS) - bit_count("grouping_id")).cast("long")
    parent_keys = [
        when(depth > level, col(name))
        for level, name in enumerate(_LOCATION_COLUMNS[:-1], start=1)
    ]
    return rollup_df.select(
        depth.alias("depth"),
        *_LOCATION_COLUMNS,
        *aggregates,
        col("entities").alias("distinct_incidents"),
        (
            col("records")
            / F.sum("records").over(Window.partitionBy(depth, *parent_keys))
        ).alias("share_of_parent"),
    )
