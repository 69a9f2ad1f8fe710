"""Exact similarity search for edges that may be missed when a region of the forest is split at a greater depth.

Uses positional prefix filtering (Xiao, Wang, Lin and Yu, 2008). With shingles sorted by ascending frequency, two
similar sets must share a shingle in their prefixes. To avoid generating all pairs in a large posting list, each set
is first compared with the list's leader. A list is processed further only if some sets remain outside the leader's
group. Its sets are then paired across groups, so two sets in the same group are never paired, regardless of the leader.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    posexplode,
    size,
    sort_array,
    struct,
)

from blotter.operators.skew import join_saved
from blotter.sources.scratch import save


class PrefixIndex:
    """Inverted index of prefix shingles, built from a DataFrame with ``node`` and ``shingles`` columns.

    Each posting stores a set's ``size`` and ``reach``: the maximum size of a similar set, assuming this is the first
    shingle they share. The index's temporary tables are released when ``stack`` closes.
    """

    def __init__(self, sets_df: DataFrame, percent: int, stack: ExitStack):
        self._scratch = stack
        shingles_df = sets_df.select(
            "node", size("shingles").alias("size"), explode("shingles").alias("shingle")
        )
        frequencies_df = self._save(
            shingles_df.groupBy("shingle").count().filter("count > 1")
        )
        ordered_df = (
            join_saved(shingles_df, frequencies_df, ["shingle"], "node")
            .groupBy("node", "size")
            .agg(
                sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                    "shared"
                )
            )
            .select(
                "node",
                "size",
                size("shared").alias("n_shared"),
                posexplode("shared").alias("at", "shingle"),
            )
        )
        max_match_size = expr(
            f"(n_shared - at) * {100 + percent}L div {percent} - size"
        ).alias("reach")
        postings_df = ordered_df.select(
            "shingle", "node", "size", max_match_size
        ).filter(f"100 * reach >= {percent}L * size")
        self._postings = self._save(postings_df)

        # The leader is the set with the fewest unshared shingles for its size, such as the original among edited copies.
        leader = F.max(
            struct(
                (col("reach") / col("size")).alias("typicality"),
                "node",
                "size",
                "reach",
            )
        )
        posting_lists_df = self._postings.groupBy("shingle").agg(
            leader.alias("leader"),
            _size_bounds().alias("anyone"),
            count("*").alias("count"),
        )
        self._lists = self._save(posting_lists_df.filter("count > 1").drop("count"))

    def pairs_with_leaders(self) -> DataFrame:
        """Return candidate pairs (``a`` < ``b``) between each posting list's leader and its other members."""
        candidates_df = self._listed().filter(
            _passes_size_filter("leader") & (col("node") != col("leader.node"))
        )
        return _ordered_pairs(candidates_df, "leader.node")

    def pairs_across(self, groups: DataFrame) -> DataFrame:
        """Return the remaining cross-group candidate pairs, given a materialized table of ``node`` and ``group``."""

        def with_group(df: DataFrame, node_col: str, group_col: str) -> DataFrame:
            joined_df = join_saved(
                df.withColumn("of", col(node_col)),
                groups.toDF("of", group_col),
                ["of"],
                "shingle",
                "left",
            )
            return joined_df.withColumn(group_col, coalesce(group_col, "of")).drop("of")

        non_leaders_df = with_group(
            self._listed().filter("node <> leader.node"), "node", "group"
        )
        unmatched_df = with_group(
            non_leaders_df, "leader.node", "leading_group"
        ).filter("group <> leading_group")
        unresolved_df = join_saved(
            non_leaders_df,
            self._save(unmatched_df.select("shingle").distinct()),
            ["shingle"],
            "node",
        )
        return self._pairs_between_groups(
            self._save(
                unresolved_df.select("shingle", "group", "node", "size", "reach")
            )
        )

    def _pairs_between_groups(self, postings_df: DataFrame) -> DataFrame:
        """Pair each set with the members of larger groups in its posting list, pruning by size bounds."""
        group_stats_df = postings_df.groupBy("shingle", "group").agg(
            count("*").alias("count"), _size_bounds().alias("host")
        )
        ranked_groups_df = self._save(
            group_stats_df.select(
                "shingle", "group", "host", struct("count", "group").alias("rank")
            )
        )
        ranked_postings_df = join_saved(
            postings_df, ranked_groups_df.drop("host"), ["shingle", "group"], "node"
        )
        probes_df = ranked_postings_df.select(
            "shingle", struct("node", "size", "reach", "rank").alias("guest")
        )
        probe_groups_df = join_saved(
            probes_df, ranked_groups_df, ["shingle"], "guest"
        ).filter("guest.rank < rank")
        probe_groups_df = probe_groups_df.filter(
            "guest.size <= host.reach AND host.size <= guest.reach"
        )
        candidates_df = join_saved(
            postings_df,
            self._save(probe_groups_df.select("shingle", "group", "guest")),
            ["shingle", "group"],
            "node",
        )
        return _ordered_pairs(
            candidates_df.filter(_passes_size_filter("guest")), "guest.node"
        )

    def _listed(self) -> DataFrame:
        return join_saved(self._postings, self._lists, ["shingle"], "node").filter(
            _passes_size_filter("anyone")
        )

    def _save(self, df: DataFrame) -> DataFrame:
        return self._scratch.enter_context(save(df)).rows


def _size_bounds() -> Column:
    return struct(F.min("size").alias("size"), F.max("reach").alias("reach"))


def _passes_size_filter(bounds_col: str) -> Column:
    return expr(f"size <= {bounds_col}.reach AND {bounds_col}.size <= reach")


def _ordered_pairs(df: DataFrame, other_node_col: str) -> DataFrame:
    return df.select(
        least("node", other_node_col).alias("a"),
        greatest("node", other_node_col).alias("b"),
    )
