"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration relabels every node with the lowest-hash node within two hops and merges nodes that share a
label. The graph shrinks by a constant factor on average regardless of its shape, so even a path converges in
a logarithmic number of progressively cheaper iterations. Label propagation would need one iteration per hop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from blotter.operators.pairs import symmetrize_pairs
from blotter.operators.skew import SkewedGroups
from blotter.sources.scratch import MaterializedFrame, save


def assign_member_components(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Assign each member a ``component``, shared by all members transitively connected through common groups.

    Each group is modelled as a star around its minimum member, which needs one edge per member, not per pair.
    """
    hubs = memberships.groupBy(group_col).agg(
        F.min(member_col).alias("hub"), F.max(member_col).alias("last")
    )
    edges = SkewedGroups(memberships, [group_col]).join(
        memberships, hubs.filter("hub <> last"), member_col
    )
    components = connected_components(
        edges.select(member_col, "hub")
    ).withColumnRenamed("node", member_col)
    all_members = (
        memberships.select(member_col).distinct().join(components, member_col, "left")
    )
    return all_members.withColumn("component", coalesce("component", member_col))


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` in a two-column edge list to the representative node of its ``component``."""
    edges = save(_normalize_edges(edge_list))
    merges = []
    while edges.count or not merges:
        directed_edges = symmetrize_pairs(edges.rows).toDF("node", "neighbour")
        skew = SkewedGroups(directed_edges, ["node"], edges.count)
        merges.append(save(_choose_merges(directed_edges, skew, step=len(merges))))
        contracted_edges = skew.join_ends(edges.rows, merges[-1].rows).select(
            "target_a", "target_b"
        )
        edges = save(_normalize_edges(contracted_edges), replacing=edges)
    return resolve_merges(merges).toDF("node", "component")


def resolve_merges(merges: Sequence[MaterializedFrame]) -> DataFrame:
    """Compose successive ``node`` to ``target`` mappings, starting with the last because it is the smallest."""
    resolved = merges[-1].rows
    for merge in reversed(merges[:-1]):
        final_targets = resolved.toDF("target", "final")
        joined = SkewedGroups(merge.rows, ["target"], merge.count).join(
            merge.rows, final_targets, "node", "left"
        )
        resolved = joined.selectExpr("node", "coalesce(final, target) AS target")
    return resolved


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merges(edges: DataFrame, skew: SkewedGroups, step: int) -> DataFrame:
    node_rank, neighbour_rank = (
        f"struct(xxhash64('{step}', {endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in edges.columns
    )
    one_hop_min = edges.groupBy("node").agg(
        expr(f"min(least({node_rank}, {neighbour_rank})) AS best")
    )
    two_hop_min = (
        skew.join(edges, one_hop_min, "neighbour")
        .groupBy("neighbour")
        .agg(expr("min(best).id"))
    )
    return two_hop_min.toDF("node", "target")
