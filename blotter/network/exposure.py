"""Shortest-path distance from each officer to those involved in the most severe force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from blotter.network.crews import (
    CREW,
    OFFICER,
    get_officer_incident_records,
    build_crew_memberships,
)
from blotter.operators.skew import standing_join
from blotter.operators.star import with_lookup_names
from blotter.schemas import TYPES
from blotter.sources.scratch import MaterializedFrame, read_union, save
from blotter.sources.store import open_tables


def officer_exposure_hops(
    spark: SparkSession, data_dir: str, year: int = 2024, level: int = 3
) -> DataFrame:
    """For each officer, find the nearest one who used force of ``level`` or higher in ``year``, and the hop count.

    Ties are broken by the lowest officer id. Both columns are null for unreachable officers.
    """
    tables = open_tables(spark, data_dir)
    records = get_officer_incident_records(tables)
    is_severe = (col("incident_year") == year) & (col("force_level") >= level)
    origins = (
        with_lookup_names(records, tables, TYPES, how="inner")
        .filter(is_severe)
        .select(OFFICER)
        .distinct()
    )
    return (
        records.select(OFFICER)
        .distinct()
        .join(
            find_nearest_origins(build_crew_memberships(records), origins),
            OFFICER,
            "left",
        )
    )


def find_nearest_origins(
    memberships: MaterializedFrame, origins: DataFrame
) -> DataFrame:
    """Run a multi-source breadth-first search from ``origins`` until the frontier is empty.

    The graph is undirected, so a neighbour is unvisited unless it is in the current or previous frontier.
    Each frontier is therefore written once, and no global visited set is maintained.
    The memberships are partitioned up front, so each hop shuffles only its frontier.
    """
    nearest_origin = F.min("nearest_origin").alias("nearest_origin")
    frontiers = [
        save(origins.selectExpr(OFFICER, "0L AS hops", f"{OFFICER} AS nearest_origin"))
    ]
    with (
        standing_join(memberships, OFFICER, spread_by=CREW) as join_on_officer,
        standing_join(memberships, CREW, spread_by=OFFICER) as join_on_crew,
    ):
        while frontiers[-1].count:
            crews = (
                join_on_officer(frontiers[-1].rows)
                .groupBy(CREW, "hops")
                .agg(nearest_origin)
            )
            neighbours = (
                join_on_crew(crews)
                .groupBy(OFFICER, expr("hops + 1 AS hops"))
                .agg(nearest_origin)
            )
            frontiers.append(
                save(neighbours.join(read_union(frontiers[-2:]), OFFICER, "left_anti"))
            )
    return read_union(frontiers)
