"""Centrality metrics for officers in the shared-incident graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from blotter.concurrency import run_concurrently
from blotter.network.crews import (
    CREW,
    OFFICER,
    get_officer_incident_records,
    build_crew_memberships,
)
from blotter.network.partners import count_partners
from blotter.operators.skew import SkewedGroups, standing_join
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import open_tables

DAMPING = 0.85

# Every task receives the whole plan since the last checkpoint, so a long lineage costs more than it saves.
_CHECKPOINT_INTERVAL = 2


def officer_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute partner count, weighted degree (``strength``) and weighted PageRank for officers with a partner."""
    memberships = build_crew_memberships(
        get_officer_incident_records(open_tables(spark, data_dir))
    )
    totals = [
        expr("sum(times * (size - 1)) AS strength"),
        expr("sum(times) AS outings"),
    ]
    officers = save(memberships.rows.groupBy(OFFICER).agg(*totals))
    partners, scores = run_concurrently(
        spark,
        [
            partial(count_partners, memberships),
            partial(_page_rank, memberships, officers, iterations),
        ],
    )
    return partners.join(officers.rows, OFFICER).join(scores, OFFICER).drop("outings")


def _page_rank(
    seats: MaterializedFrame, officers: MaterializedFrame, iterations: int
) -> DataFrame:
    """Run weighted PageRank. Each iteration shuffles partial sums by pool and then by officer, but not the edges."""
    uniform_score = 1 / max(officers.count, 1)
    pooled_score = expr("sum(score / strength) AS pooled")
    updated_score = (
        (1 - DAMPING) * uniform_score + DAMPING * expr("sum(pooled * draws)")
    ).alias("score")
    scores = officers.rows.select(OFFICER, lit(uniform_score).alias("score"))
    checkpoint = None
    with (
        save(_build_crew_edges(seats, officers.rows)) as edges,
        standing_join(edges, OFFICER, spread_by="pool") as join_on_officer,
        standing_join(edges, "pool", spread_by=OFFICER) as join_on_pool,
    ):
        for iteration in range(1, iterations + 1):
            pools = join_on_officer(scores).groupBy("pool").agg(pooled_score)
            scores = join_on_pool(pools).groupBy(OFFICER).agg(updated_score)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                checkpoint = save(scores, replacing=checkpoint)
                scores = checkpoint.rows
    return scores


def _build_crew_edges(seats: MaterializedFrame, officers: DataFrame) -> DataFrame:
    """Build edges from officers to pools, the intermediate nodes that sum each crew's PageRank contributions.

    Each member receives the crew's total once per shared incident. That total includes their own contribution,
    so each officer also gets a negatively weighted self-loop to cancel it.
    """
    weighted = SkewedGroups(seats.rows, [OFFICER], seats.count).join(
        seats.rows, officers, CREW
    )
    crew_edges = weighted.selectExpr(
        OFFICER, f"'c' || {CREW} AS pool", "strength", "times AS draws"
    )
    self_loops = officers.selectExpr(
        OFFICER, f"'o' || {OFFICER} AS pool", "strength", "-outings AS draws"
    )
    return crew_edges.unionByName(self_loops)
