"""Sequence packing that minimizes the sequence count and checks each partition against a lower bound.

Pieces are hash-partitioned into partitions of bounded size and packed with best-fit decreasing. A dual feasible
function (Fekete and Schepers, 2001) gives a lower bound on each partition's sequence count. All partitions use the
function that is tightest on the whole corpus, so their bounds sum to nearly the global bound. A partition that
meets its bound is optimal and sends only its least-filled sequence to the next round. Other partitions finalize
their full sequences and reshuffle the rest for repacking, until a round no longer reduces the sequence count.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bool_or,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from blotter.llm.batches import concat_batches, map_groups
from blotter.llm.tokenization import SEQUENCE_TOKENS
from blotter.operators.skew import join_saved
from blotter.sources.scratch import MaterializedFrame, read_union, save

PARTITION_PIECES = 50_000

# Number of rounding functions u(k) to evaluate; for larger k the bound is close to the plain sum of lengths.
_ROUNDING_FUNCTIONS = 20
_PLACEMENT_SCHEMA = "row long, draw long, length long, sequence_id long, offset long, final boolean, saves boolean"


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
    key_columns: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` within it, replacing any columns with those names.

    Offsets are contiguous from 0. Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``.
    Only lengths are shuffled for packing. A hash of ``key_columns`` partitions the rows and breaks ties;
    rows with duplicate or null keys are all placed. Empty input produces empty output.
    """
    indexed_df = pieces.drop("sequence_id", "offset").select(
        monotonically_increasing_id().alias("row"),
        xxhash64(*key_columns).alias("draw"),
        col("length").cast("long"),
        struct("*").alias("piece"),
    )
    table = save(indexed_df)
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    for length, count in table.rows.groupBy(valid_length).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")
    placements = _place(
        table.rows.drop("piece"),
        table.count,
        DualFeasibleBound.strongest(counts),
        partition_pieces,
    )
    return table.rows.join(placements, "row").select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its concatenated token ``ids`` and its pieces' start ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = (
        ids.alias("ids"),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select("sequence_id", *columns)
    )


class DualFeasibleBound(NamedTuple):
    """A dual feasible function: the ``values`` of any lengths that fit in one sequence sum to at most ``whole``."""

    values: np.ndarray
    whole: int

    @classmethod
    def strongest(cls, counts: np.ndarray) -> DualFeasibleBound:
        """Return the function with the tightest bound for a histogram of piece lengths from 0 to the capacity.

        Two families are evaluated: dropping short pieces while rounding long ones up, and rounding down to
        multiples of 1/k.
        """
        capacity = len(counts) - 1
        sizes = np.arange(len(counts))
        pieces = np.cumsum(counts)
        tokens = np.cumsum(counts * sizes)
        cutoffs = np.arange(1, (capacity + 1) // 2 + 1)
        totals = (
            tokens[capacity - cutoffs]
            - tokens[cutoffs - 1]
            + capacity * (pieces[-1] - pieces[capacity - cutoffs])
        )
        cutoff = cutoffs[totals.argmax()]
        candidates = [
            cls(
                np.select(
                    [sizes < cutoff, sizes > capacity - cutoff], [0, capacity], sizes
                ),
                capacity,
            )
        ]
        for k in range(1, _ROUNDING_FUNCTIONS + 1):
            quotient, remainder = np.divmod(sizes * (k + 1), capacity)
            candidates.append(
                cls(
                    np.where(remainder == 0, sizes * k, quotient * capacity),
                    k * capacity,
                )
            )
        return max(
            candidates,
            key=lambda candidate: counts @ candidate.values / candidate.whole,
        )

    def sequences(self, lengths: np.ndarray) -> int:
        """Return a lower bound on the number of sequences needed to pack ``lengths``."""
        return -(-int(self.values[lengths].sum()) // self.whole)


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in order with best fit. For each, return the index of its sequence's first piece and its offset."""
    first_pieces, offsets = np.empty((2, len(lengths)), np.int64)
    sequences_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some sequence has space for exactly r more tokens.
    )
    for piece, length in enumerate(lengths.tolist()):
        free_space, first_piece = capacity, piece
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            first_piece = sequences_by_free_space[free_space].pop()
            if not sequences_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        first_pieces[piece], offsets[piece] = first_piece, capacity - free_space
        sequences_by_free_space[free_space - length].append(first_piece)
        free_space_mask |= 1 << (free_space - length)
    return first_pieces, offsets


def _place(
    lengths_df: DataFrame,
    num_pending: int,
    bound: DualFeasibleBound,
    partition_pieces: int,
) -> DataFrame:
    """Assign pieces to sequences by iterative repacking, starting from one sequence per piece.

    Sequences are shuffled whole, so a round can never increase the sequence count.
    """
    with ExitStack() as stack:
        results: list[MaterializedFrame] = []
        pending_df, partition_key = _salt_duplicate_hashes(lengths_df, stack), col(
            "draw"
        )
        pending_df = pending_df.withColumns(
            {"sequence_id": col("row"), "offset": lit(0).cast("long")}
        )
        while True:
            num_partitions = max(1, ceil(num_pending / partition_pieces))
            partitioned_df = pending_df.withColumn(
                "partition", pmod(partition_key, lit(num_partitions))
            )
            packed_df = map_groups(
                partitioned_df,
                "partition",
                partial(_repack, bound=bound),
                _PLACEMENT_SCHEMA,
            )
            result = stack.enter_context(
                save(packed_df, open=count_if(~col("final")), saves=bool_or("saves"))
            )
            results.append(result)
            pending_df, num_pending = (
                result.rows.filter("NOT final"),
                result.measures["open"],
            )
            if num_partitions == 1 or not num_pending or not result.measures["saves"]:
                placements = read_union(results).filter("final").union(pending_df)
                return save(placements.select("row", "sequence_id", "offset")).rows
            partition_key = xxhash64("sequence_id", lit(len(results)))


def _salt_duplicate_hashes(lengths_df: DataFrame, stack: ExitStack) -> DataFrame:
    """Salt duplicate hashes with the row id so that duplicate rows do not all land in one partition."""
    duplicates_df = stack.enter_context(
        save(lengths_df.groupBy("draw").count().filter("count > 1"))
    ).rows
    salted = when(col("count").isNull(), col("draw")).otherwise(xxhash64("draw", "row"))
    return join_saved(lengths_df, duplicates_df, ["draw"], "row", "left").select(
        "row", salted.alias("draw"), "length"
    )


def _repack(batches: Iterator[pa.RecordBatch], bound: DualFeasibleBound) -> dict:
    """Repack one partition if that reduces its sequence count. A sequence's id is the row id of its first piece."""
    columns = concat_batches(batches)
    capacity = len(bound.values) - 1
    order = np.lexsort((columns["draw"], -columns["length"]))
    placements = {
        name: columns[name][order]
        for name in ("row", "draw", "length", "sequence_id", "offset")
    }
    first_pieces, offsets = pack_best_fit(placements["length"], capacity)
    improved = np.count_nonzero(offsets == 0) < np.count_nonzero(
        placements["offset"] == 0
    )
    if improved:
        placements.update(sequence_id=placements["row"][first_pieces], offset=offsets)
    sequence_ids, sequence_indices = np.unique(
        placements["sequence_id"], return_inverse=True
    )
    sequence_lengths = np.bincount(sequence_indices, placements["length"])
    is_final = sequence_lengths == capacity
    if len(sequence_ids) == bound.sequences(placements["length"]):
        is_final |= np.arange(len(sequence_ids)) != sequence_lengths.argmin()
    return {
        **placements,
        "final": is_final[sequence_indices],
        "saves": np.full(len(order), improved),
    }
