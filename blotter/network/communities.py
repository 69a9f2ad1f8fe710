"""Detect officer communities (teams) by agglomerative merging along the strongest edges.

Each incident gives an officer one unit of weight, split equally among the edges to the other officers present
(Newman, 2001). A two-officer incident therefore creates a strong edge, and a large incident very weak ones.

The same rule applies to crews of every size, and crews are never expanded into pairs. Each iteration picks
the team with the highest weighted degree in each crew as its leader, and computes only the edges to it.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct

from blotter.functions.aggregates import max_by_weight, total
from blotter.network.crews import (
    CREW,
    OFFICER,
    get_officer_incident_records,
    build_crew_memberships,
)
from blotter.operators.components import resolve_merges
from blotter.operators.skew import join_saved, join_summary
from blotter.sources.scratch import MaterializedFrame, save
from blotter.sources.store import open_tables

# A team merges into another only if the edge between them carries at least this fraction of its total weight.
MERGE_SHARE = 0.125

# The weight of one incident. Weights are integers so that summation order cannot affect tie-breaking.
_WEIGHT_SCALE = 720_720


def officer_communities(
    spark: SparkSession, data_dir: str, merge_share: float = MERGE_SHARE
) -> DataFrame:
    """Return each officer's community, identified by its minimum officer id, and the community's size.

    An officer who never shares an incident forms a singleton community.
    """
    records = get_officer_incident_records(open_tables(spark, data_dir))
    with build_crew_memberships(records) as memberships:
        assignments = find_teams(memberships.rows, merge_share).toDF(OFFICER, "team")
    team_stats = assignments.groupBy("team").agg(
        F.min(OFFICER).alias("least"), count("*").alias("members")
    )
    officer_teams = join_summary(assignments, team_stats, ["team"], OFFICER)
    all_officers = (
        records.select(OFFICER).distinct().join(officer_teams, OFFICER, "left")
    )
    return all_officers.selectExpr(
        OFFICER,
        f"coalesce(least, {OFFICER}) AS community_id",
        "coalesce(members, 1) AS community_size",
    )


def find_teams(memberships: DataFrame, merge_share: float) -> DataFrame:
    """Assign a ``team`` to each officer (``node``) with a crew membership.

    Teams merge until no eligible merge remains, and their number shrinks severalfold per iteration. A final
    refinement pass can reassign each officer once, correcting premature merges caused by a single strong edge.
    """
    edge_weight = f"ceil(times * {_WEIGHT_SCALE} / (size - 1)) AS tie"
    crew_teams = officers = memberships.selectExpr(
        CREW, "size", edge_weight, f"{OFFICER} AS node", "1L AS members"
    )
    with ExitStack() as stack:
        merges, checkpoint = [], None
        while True:
            merges.append(
                stack.enter_context(_choose_merge_targets(crew_teams, merge_share))
            )
            if not merges[-1].measures["moved"]:
                break
            checkpoint = stack.enter_context(
                save(
                    _aggregate_by_team(crew_teams, merges[-1].rows),
                    replacing=checkpoint,
                )
            )
            crew_teams = checkpoint.rows
        teams = stack.enter_context(save(resolve_merges(merges))).rows
        largest_teams = crew_teams.groupBy(CREW).agg(
            F.max(struct("members", "node")).alias("largest")
        )
        return save(
            _reassign_officers(
                officers,
                teams,
                crew_teams,
                stack.enter_context(save(largest_teams)).rows,
            )
        ).rows


def _aggregate_by_team(crew_teams: DataFrame, merge_targets: DataFrame) -> DataFrame:
    grouped = join_saved(crew_teams, merge_targets, ["node"], CREW).groupBy(
        CREW, "size", "tie", col("target").alias("node")
    )
    return grouped.agg(F.sum("members").alias("members"))


def _choose_merge_targets(
    crew_teams: DataFrame, merge_share: float
) -> MaterializedFrame:
    """Map each node to its most strongly connected crew leader. Leaders outrank the node, which prevents cycles.

    The edge weight must exceed both half of the node's strongest edge and the weight expected by chance.
    For a multi-officer team it must also reach ``merge_share`` of the team's total weight.
    """
    stats_fields = "sum(tie * members * (size - 1)) AS mass, xxhash64(node), node, max(members) > 1 AS is_team"
    with save(
        crew_teams.groupBy("node").agg(expr(f"struct({stats_fields}) AS own")),
        mass=total("own.mass"),
    ) as node_stats:
        ranked = join_saved(crew_teams, node_stats.rows, ["node"], CREW)
        with save(
            ranked.groupBy(CREW).agg(F.max(struct("own", "members")).alias("leader"))
        ) as leaders:
            by_leader = join_saved(ranked, leaders.rows, [CREW], "node").groupBy(
                "own", col("leader.own").alias("other")
            )
            edges = by_leader.agg(expr("sum(tie * members * leader.members) AS weight"))
            symmetric_edges = edges.selectExpr(
                "inline(array((own, other), (other AS own, own AS other)))", "weight"
            )
            is_eligible = f"""
                other > own
                AND weight / own.mass > other.mass / {max(node_stats.measures["mass"], 1)}
                AND (weight / own.mass >= {merge_share} OR NOT own.is_team)
            """
            candidates = symmetric_edges.groupBy("own.node").agg(
                expr(f"max(if({is_eligible}, struct(weight, other), NULL)) AS best"),
                expr("max(if(own = other, 0, weight)) AS strongest"),
            )
            target = "if(best.weight > strongest / 2, best.other.node, node) AS target"
            return _resolve_roots(candidates.selectExpr("node", target))


def _resolve_roots(merge_targets: DataFrame) -> MaterializedFrame:
    """Resolve each node's merge target to its root by pointer jumping."""
    moved_count = expr("count_if(node <> target)")
    pointers = save(merge_targets, moved=moved_count, unsettled=moved_count)
    while pointers.measures["unsettled"]:
        joined = join_saved(
            pointers.rows,
            pointers.rows.selectExpr("node AS target", "target AS next"),
            ["target"],
            "node",
        )
        jumps = joined.selectExpr("node", "next AS target", "target <> next AS jumped")
        pointers = save(
            jumps, replacing=pointers, moved=moved_count, unsettled=count_if("jumped")
        )
    return replace(pointers, rows=pointers.rows.select("node", "target"))


def _reassign_officers(
    officers: DataFrame,
    teams: DataFrame,
    crew_teams: DataFrame,
    largest_teams: DataFrame,
) -> DataFrame:
    """Assign each officer to the highest-weight team, scoring only their own team and the largest in each crew."""
    teammate_counts = crew_teams.selectExpr(
        CREW, "node AS target", "members - 1 AS mates"
    )
    memberships = join_saved(
        join_saved(officers, teams, ["node"], CREW),
        teammate_counts,
        [CREW, "target"],
        "node",
    )
    own_team = "(target AS team, tie * mates AS pull)"
    other_team = "(largest.node AS team, if(largest.node = target, 0, tie * largest.members) AS pull)"
    weights = join_saved(memberships, largest_teams, [CREW], "node").selectExpr(
        "node", f"inline(array({own_team}, {other_team}))"
    )
    team_weights = weights.groupBy("node", "team").agg(F.sum("pull").alias("pull"))
    return team_weights.groupBy("node").agg(
        max_by_weight(col("team"), col("pull")).alias("team")
    )
