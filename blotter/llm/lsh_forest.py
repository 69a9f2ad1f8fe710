"""MinHash signatures and a sort-based LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree labels a set with eight 16-bit MinHash digits. Sorting makes the labels with the longest common prefix
adjacent. A *region* is a run of labels with a common prefix. The prefix starts at four digits and is extended
until the region holds at most ``MAX_REGION_SETS`` sets, which are then paired as candidates.

Two sets with similarity s share a four-digit prefix in some tree with probability 1 - (1 - s**4)**32. This gives
a false negative rate of 5 in a million at 0.75, and 5 in a hundred million at 0.8.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, posexplode

from blotter.llm.batches import concat_batches, to_list_array, map_batches
from blotter.llm.text import Tokens, mix

NUM_TREES = 32
MAX_REGION_SETS = 8

# A label is stored as two longs of four digits each: the root, shared by every label in a region, and the branch.
_LABEL_DIGITS = 4
_DIGIT_BITS = 16
_PERMUTATIONS = mix(np.arange(2 * NUM_TREES * _LABEL_DIGITS)).astype(
    np.uint32
) | np.uint32(1)
_BATCHES_PER_CHUNK = 20


def compute_signatures(sets: Tokens) -> dict[str, pa.Array]:
    """Compute the MinHash ``roots`` and ``branches`` for each set of fingerprints, one of each per tree."""
    non_empty = sets.counts > 0
    hashes = sets.prints.astype(np.uint32)
    starts = sets.offsets[:-1][non_empty]
    permuted = np.empty_like(hashes)
    digits = np.zeros((sets.n_rows, len(_PERMUTATIONS)), np.uint16)
    min_hashes = [
        np.minimum.reduceat(np.multiply(hashes, factor, out=permuted), starts)
        for factor in _PERMUTATIONS
    ]
    digits[non_empty] = np.stack(min_hashes, axis=1).astype(np.uint16)
    labels = digits.view(np.int64)
    offsets = NUM_TREES * np.arange(sets.n_rows + 1)
    roots, branches = (
        to_list_array(half.ravel(), offsets) for half in np.hsplit(labels, 2)
    )
    return {"roots": roots, "branches": branches}


def search_forest(signatures: DataFrame, percent: int) -> DataFrame:
    """Find candidate pairs ``a`` < ``b`` from rows of ``node``, ``size``, ``roots`` and ``branches``.

    ``agreement`` is the pair's common prefix length summed over the trees. Pairs whose set sizes rule out a
    similarity of ``percent`` are pruned. A null ``b`` means that ``a`` may have more candidates, because one of
    its regions needed a longer prefix or was at a chunk boundary. Labels are range-partitioned, so even a heavily
    skewed prefix is spread across tasks.
    """
    labels = signatures.select(
        "node",
        "size",
        posexplode(arrays_zip("roots", "branches")).alias("tree", "label"),
    )
    labels = labels.selectExpr(
        "tree", "label.roots AS root", "label.branches AS branch", "node", "size"
    )
    sort_cols = ("tree", "root", "branch", "node")
    sorted_labels = labels.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    candidates = map_batches(
        sorted_labels,
        partial(_generate_candidate_pairs, percent=percent),
        "a long, b long, agreement long",
    )
    return candidates.groupBy("a", "b").agg(F.sum("agreement").alias("agreement"))


def _generate_candidate_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[dict]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        labels = concat_batches(chunk)
        nodes = labels["node"]
        sizes = labels["size"]
        prefix_lengths = _common_prefix_lengths(labels)
        depths = _region_depths(prefix_lengths)
        pair_prefix_lengths = prefix_lengths
        for distance in range(1, min(MAX_REGION_SETS, len(nodes))):
            left_indices = np.flatnonzero(
                pair_prefix_lengths
                >= (_LABEL_DIGITS if distance == 1 else depths[:-distance])
            )
            min_sizes, max_sizes = np.sort(
                [sizes[left_indices], sizes[left_indices + distance]], axis=0
            )
            left_indices = left_indices[100 * min_sizes >= percent * max_sizes]
            a, b = np.sort(
                [nodes[left_indices], nodes[left_indices + distance]], axis=0
            )
            yield {"a": a, "b": b, "agreement": pair_prefix_lengths[left_indices]}
            pair_prefix_lengths = np.minimum(
                pair_prefix_lengths[:-1], prefix_lengths[distance:]
            )
        region_ids = _assign_region_ids(prefix_lengths, _LABEL_DIGITS)
        overflow_nodes = np.unique(
            nodes[
                (depths > _LABEL_DIGITS)
                | (region_ids == 0)
                | (region_ids == region_ids[-1])
            ]
        )
        yield {
            "a": overflow_nodes,
            "b": pa.nulls(len(overflow_nodes), pa.int64()),
            "agreement": np.zeros_like(overflow_nodes),
        }


def _common_prefix_lengths(labels: dict[str, np.ndarray]) -> np.ndarray:
    """Return the number of leading digits each label shares with the next, or 0 if their trees or roots differ."""
    same_root = (np.diff(labels["tree"]) == 0) & (
        labels["root"][1:] == labels["root"][:-1]
    )
    branch_xor = (labels["branch"][1:] ^ labels["branch"][:-1]).view(np.uint64)
    branch_prefix_lengths = sum(
        (branch_xor >> np.uint64(_DIGIT_BITS * shift)) == 0
        for shift in range(_LABEL_DIGITS)
    )
    return np.where(same_root, _LABEL_DIGITS + branch_prefix_lengths, 0)


def _assign_region_ids(prefix_lengths: np.ndarray, depth: int) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(prefix_lengths < depth)])


def _region_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return the length of each label's shortest prefix shared by at most ``MAX_REGION_SETS`` sets.

    If there is no such prefix, the result exceeds the label length.
    """
    depths = np.full(len(prefix_lengths) + 1, _LABEL_DIGITS)
    for depth in range(_LABEL_DIGITS, 2 * _LABEL_DIGITS + 1):
        region_ids = _assign_region_ids(prefix_lengths, depth)
        depths += np.bincount(region_ids)[region_ids] > MAX_REGION_SETS
    return depths
