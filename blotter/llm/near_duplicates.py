"""Group and deduplicate near-duplicate documents.

Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further work. An LSH
forest generates candidate node pairs, which are verified against their full shingle sets and grouped by connected
components. Verification runs in stages: the most likely pairs, then the other LSH candidates, then the remaining
pairs in oversized regions. Each stage skips pairs whose nodes are already in the same group.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    max_by,
    monotonically_increasing_id,
    struct,
)

from blotter.frames import broadcast_if_small, is_broadcastable
from blotter.llm.batches import to_list_array, apply_text_udf
from blotter.llm.crowds import PrefixIndex
from blotter.llm.documents import with_row_key, row_key
from blotter.llm.lsh_forest import search_forest, compute_signatures
from blotter.llm.text import (
    Texts,
    Tokens,
    combine_fingerprints,
    mix,
    lengths_to_offsets,
    concat_ranges,
    wrapping_sums,
)
from blotter.operators.components import connected_components
from blotter.operators.pairs import symmetrize_pairs
from blotter.operators.skew import SkewedGroups, join_saved
from blotter.sources.scratch import MaterializedFrame, save

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

_SKETCH_SCHEMA = (
    "size long, digest_a long, digest_b long, roots array<long>, branches array<long>"
)
_DIGEST_COLUMNS = ["digest_a", "digest_b"]


def group_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the group's minimum id) and ``kept`` for each row.

    Two texts are linked if their word shingle sets, after ASCII lowercasing, have a Jaccard similarity of at
    least ``percent``; the forest is tuned for 75 or higher. A text with fewer than ``shingle_words`` words is a
    single shingle. Null texts and texts without words are never linked. Rows with duplicate ids are each compared
    by their own text. A row with a null id can belong to a group, but null ids are ignored when choosing
    ``component_id``. ``kept`` is true when ``doc_id`` equals ``component_id``.
    """
    doc_id = col("key.doc_id")
    component_id = col("first.doc_id")
    return _assign_group_representatives(documents, percent, shingle_words).select(
        doc_id,
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        doc_id.eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep exactly one unchanged row per ``group_near_duplicates`` group, choosing a row with the minimum id."""
    is_representative = bool_and(col("key") == col("first")).alias("stays")
    key_stats = (
        _assign_group_representatives(documents, percent, shingle_words)
        .groupBy("key")
        .agg(is_representative, count("*").alias("n"))
    )
    duplicates = save(
        key_stats.filter("NOT stays OR n > 1").drop("n"), repeated=count_if("stays")
    )
    flagged = join_saved(
        with_row_key(documents), duplicates.rows, ["key"], "key", "left"
    )
    deduplicated = flagged.filter("stays IS NULL").select("document")
    if duplicates.measures["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter("stays").groupBy("key").agg(first("document")).drop("key")
        )
    return deduplicated.select("document.*")


def build_shingle_sets(batch: pa.Array, shingle_words: int) -> Tokens:
    """Return the distinct shingles of each text."""
    words = Texts(batch, lower_case=True).words()
    shingles = words.ngrams(shingle_words).distinct()
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < shingle_words))
    lengths = words.counts[short_rows]
    insert_offsets = shingles.offsets[short_rows]
    positional_hashes = combine_fingerprints(
        concat_ranges(np.zeros_like(lengths), lengths),
        words.prints[concat_ranges(words.offsets[short_rows], lengths)],
    )
    text_hashes = wrapping_sums(positional_hashes, lengths_to_offsets(lengths))
    return Tokens(
        np.insert(shingles.prints, insert_offsets, text_hashes),
        np.insert(shingles.rows, insert_offsets, short_rows),
        words.n_rows,
    )


def _compute_sketch(batch: pa.Array, shingle_words: int) -> dict:
    shingle_sets = build_shingle_sets(batch, shingle_words)
    digests = (
        wrapping_sums(hashes, shingle_sets.offsets).view(np.int64)
        for hashes in (shingle_sets.prints, mix(shingle_sets.prints))
    )
    return {
        "size": shingle_sets.counts,
        **dict(zip(_DIGEST_COLUMNS, digests)),
        **compute_signatures(shingle_sets),
    }


def _build_shingle_arrays(batch: pa.Array, shingle_words: int) -> dict:
    shingle_sets = build_shingle_sets(batch, shingle_words)
    return {
        "shingles": to_list_array(
            shingle_sets.prints.view(np.int64), shingle_sets.offsets
        )
    }


def _assign_group_representatives(
    documents: DataFrame, percent: int, shingle_words: int
) -> DataFrame:
    """Return each row's ``key``, its shingle set ``size`` and its group's minimum key as ``first``."""
    sketch = apply_text_udf(
        documents.sparkSession,
        partial(_compute_sketch, shingle_words=shingle_words),
        _SKETCH_SCHEMA,
    )
    sketches = save(
        documents.select(row_key(), sketch.alias("sketch")).select("key", "sketch.*")
    ).rows
    sketch_aggs = [
        first(column).alias(column) for column in ("size", "roots", "branches")
    ]
    by_digest = sketches.filter("size > 0").groupBy(_DIGEST_COLUMNS)
    distinct_sketches = by_digest.agg(
        F.min("key").alias("key"), count("*").alias("n"), *sketch_aggs
    )
    with ExitStack() as stack:
        nodes = stack.enter_context(
            save(distinct_sketches.withColumn("node", monotonically_increasing_id()))
        ).rows
        groups = _cluster_similar_nodes(documents, nodes, percent, shingle_words, stack)
        duplicate_nodes = nodes.join(broadcast_if_small(groups), "node", "left").filter(
            "n > 1 OR group IS NOT NULL"
        )
        members = duplicate_nodes.select(
            *_DIGEST_COLUMNS, "key", coalesce("group", "node").alias("group")
        )
        representatives = stack.enter_context(
            save(members.groupBy("group").agg(F.min("key").alias("first")))
        ).rows
        representative_lookup = save(
            join_saved(members, representatives, ["group"], "key").select(
                *_DIGEST_COLUMNS, "first"
            )
        ).rows
    joined = join_saved(
        sketches.select("key", "size", *_DIGEST_COLUMNS),
        representative_lookup,
        _DIGEST_COLUMNS,
        "key",
        "left",
    )
    return joined.select("key", "size", coalesce("first", "key").alias("first"))


def _cluster_similar_nodes(
    documents: DataFrame,
    nodes: DataFrame,
    percent: int,
    shingle_words: int,
    stack: ExitStack,
) -> DataFrame:
    """Return a materialized DataFrame of ``node`` and ``group`` for nodes similar to at least one other node."""

    def materialize(df: DataFrame) -> MaterializedFrame:
        return stack.enter_context(save(df))

    lsh_candidates = materialize(search_forest(nodes, percent)).rows
    endpoints = lsh_candidates.select(
        explode(array("a", "b")).alias("node"), col("b").isNull().alias("crowded")
    )
    candidate_nodes = materialize(
        endpoints.groupBy("node")
        .agg(bool_or("crowded").alias("crowded"))
        .join(nodes["node", "key"], "node")
    )
    texts = (
        documents.select(row_key(), "text")
        .join(broadcast_if_small(candidate_nodes.rows), "key")
        .dropDuplicates(["node"])
    )
    shingle_struct = apply_text_udf(
        documents.sparkSession,
        partial(_build_shingle_arrays, shingle_words=shingle_words),
        "shingles array<long>",
    )
    shingle_sets = materialize(
        texts.select("node", "crowded", shingle_struct["shingles"].alias("shingles"))
    ).rows

    def verify_pairs(pairs: MaterializedFrame) -> DataFrame:
        pair_nodes = symmetrize_pairs(pairs.rows).toDF("node", "partner").select("node")
        required_sets = (
            shingle_sets.join(broadcast(pair_nodes), "node", "left_semi")
            if is_broadcastable(pair_nodes)
            else shingle_sets
        )
        joined = SkewedGroups(pair_nodes, ["node"], pairs.count).join_ends(
            pairs.rows, required_sets.drop("crowded")
        )
        intersection_size = "size(array_intersect(shingles_a, shingles_b))"
        total_size = "(size(shingles_a) + size(shingles_b))"
        return joined.filter(
            f"{100 + percent}L * {intersection_size} >= {percent}L * {total_size}"
        ).select("a", "b")

    def merge_groups(candidates: DataFrame, groups: DataFrame) -> DataFrame:
        pairs = materialize(candidates.distinct())
        if not pairs.count:
            return groups
        group_edges = materialize(
            _with_groups(verify_pairs(pairs), groups)["group_a", "group_b"]
        )
        if not group_edges.count:
            return groups
        group_mapping = materialize(
            connected_components(group_edges.rows).toDF("group", "merged")
        ).rows
        joined = join_saved(groups, group_mapping, ["group"], "node", "left")
        return materialize(
            joined.selectExpr("node", "coalesce(merged, group) AS group")
            .union(group_mapping)
            .distinct()
        ).rows

    prefix_index = PrefixIndex(shingle_sets.filter("crowded"), percent, stack)
    lsh_pairs = lsh_candidates.filter("b IS NOT NULL")
    top_pairs = lsh_pairs.groupBy("b").agg(
        max_by("a", struct("agreement", "a")).alias("a")
    )
    edges = verify_pairs(
        materialize(prefix_index.pairs_with_leaders().unionByName(top_pairs).distinct())
    )
    groups = materialize(connected_components(edges).toDF("node", "group")).rows
    groups = merge_groups(
        _with_groups(lsh_pairs, groups).filter("group_a <> group_b").select("a", "b"),
        groups,
    )
    return merge_groups(prefix_index.pairs_across(groups), groups)


def _with_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``group_a`` and ``group_b`` columns, defaulting to the node id for ungrouped nodes."""
    for side, other_side in ("ab", "ba"):
        pairs = join_saved(
            pairs, groups.toDF(side, f"group_{side}"), [side], other_side, "left"
        )
        pairs = pairs.withColumn(f"group_{side}", coalesce(f"group_{side}", side))
    return pairs
