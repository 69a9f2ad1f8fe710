"""Exact per-bit counts of the zeros and ones observed after each context.

An *event* is an integer that packs a context together with the next byte, which occupies the least significant
byte. Events are stored unhashed, so contexts never collide and an unseen context has a count of zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from blotter.llm.batches import concat_batches, map_groups
from blotter.llm.text import lengths_to_offsets
from blotter.sources.scratch import MaterializedFrame

# Target number of events per block. Events with the same context (at most 256) always hash to the same block.
_BLOCK_EVENTS = 1 << 14


class BitCounts:
    """In-memory lookup table of event counts, using 16 bytes per event."""

    def __init__(self, events: np.ndarray, counts: np.ndarray):
        order = np.argsort(events)
        self._events = events[order]
        self._running = lengths_to_offsets(counts[order])

    def seen(self, events: np.ndarray) -> np.ndarray:
        """Return the zero and one counts for each bit of each event's byte, given its context and preceding bits.

        Bits are ordered most significant first. Events that share a context and bit prefix are contiguous when
        sorted, and each additional bit splits that range in two.
        """
        unique_events, inverse = np.unique(events, return_inverse=True)
        bit_counts = np.empty((len(unique_events), 8, 2), np.float32)
        low = self._total_below(unique_events & -256)
        high = self._total_below((unique_events | 255) + 1)
        for bit in range(8):
            split_event = (unique_events >> (7 - bit) | 1) << (7 - bit)
            middle = self._total_below(split_event)
            is_one = unique_events >= split_event
            bit_counts[:, bit, 0], bit_counts[:, bit, 1] = middle - low, high - middle
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return bit_counts.take(inverse.reshape(events.shape), axis=0)

    def _total_below(self, events: np.ndarray) -> np.ndarray:
        return self._running.take(np.searchsorted(self._events, events))


def lookup_event_counts(
    query_events: MaterializedFrame, event_counts: MaterializedFrame
) -> DataFrame:
    """Look up serialized bit counts (``seen``) for each distinct query ``event``. Neither table has to fit in memory."""

    def lookup_block(batches: Iterator[pa.RecordBatch]) -> dict:
        block = concat_batches(batches)
        events = block["event"]
        has_count = block["count"] > 0
        bit_counts = BitCounts(events[has_count], block["count"][has_count]).seen(
            events[~has_count]
        )
        return {
            "event": events[~has_count],
            "seen": [row.tobytes() for row in bit_counts.astype("<f4")],
        }

    n_blocks = 1 + (query_events.count + event_counts.count) // _BLOCK_EVENTS
    events_df = event_counts.rows.unionByName(
        query_events.rows.withColumn("count", lit(0))
    )
    blocks_df = events_df.withColumn(
        "block", pmod(xxhash64(shiftright("event", 8)), lit(n_blocks))
    )
    return map_groups(blocks_df, "block", lookup_block, "event long, seen binary")


def unpack_counts(packed_counts: Iterable[bytes], events_per_row: int) -> np.ndarray:
    """Deserialize rows of packed bit counts into the array layout returned by ``BitCounts.seen``."""
    return np.frombuffer(b"".join(packed_counts), "<f4").reshape(
        -1, events_per_row, 8, 2
    )
