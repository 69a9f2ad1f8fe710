"""Represent the words and n-grams of a text batch as NumPy arrays, avoiding a Python object per word.

Words, lines and n-grams are identified by 64-bit fingerprints.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINE_FEED = ord("\n")

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


SPACES = byte_class(b" \t\n\v\f\r")
ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])
_TERM_BYTES = ALPHANUMERIC | (np.arange(256) >= 128)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIER
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def combine_fingerprints(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays element-wise into order-sensitive fingerprints."""
    return mix(
        first.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
        + second.astype(np.uint64, copy=False)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def wrapping_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of unsigned 64-bit values, modulo 2**64."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Tokens:
    """Token fingerprints and their row indices for a batch of ``n_rows`` texts, ordered by row."""

    prints: np.ndarray
    rows: np.ndarray
    n_rows: int

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.searchsorted(self.rows, np.arange(self.n_rows + 1))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def ngram_starts(self, size: int) -> np.ndarray:
        """Return the start index of each n-gram of ``size`` tokens that lies within a single text."""
        end_rows = self.rows[size - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)

    def ngrams(self, size: int) -> Tokens:
        starts = self.ngram_starts(size)
        fingerprints = self.prints[starts]
        for offset in range(1, size):
            fingerprints = (
                fingerprints * _HASH_MULTIPLIER + self.prints[starts + offset]
            )
        return Tokens(mix(fingerprints), self.rows[starts], self.n_rows)

    def distinct(self) -> Tokens:
        """Return the deduplicated fingerprints of each text in ascending order."""
        fingerprints = self.prints.copy()
        for row_fingerprints in np.split(fingerprints, self.offsets[1:-1]):
            row_fingerprints.sort()
        is_first = np.ones(len(fingerprints), bool)
        is_first[1:] = (fingerprints[1:] != fingerprints[:-1]) | (
            self.rows[1:] != self.rows[:-1]
        )
        return Tokens(fingerprints[is_first], self.rows[is_first], self.n_rows)

    def ended(self) -> Tokens:
        """Return a copy with an end-of-text token (fingerprint 0) appended to each text."""
        ends = self.offsets[1:]
        rows = np.arange(self.n_rows)
        return Tokens(
            np.insert(self.prints, ends, 0),
            np.insert(self.rows, ends, rows),
            self.n_rows,
        )

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-token ``values`` for each text."""
        return np.bincount(self.rows, values, self.n_rows).astype(np.float64)


class Texts:
    """A batch of texts in one UTF-8 byte array, each followed by a line feed. Nulls are treated as empty."""

    def __init__(self, texts: pa.Array, lower_case: bool = False):
        empty, line_feed = (pa.scalar(text, pa.large_string()) for text in ("", "\n"))
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.large_string()).fill_null(""), empty, line_feed
        )
        if lower_case:
            terminated = pc.ascii_lower(terminated)
        self.offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of words delimited by ASCII whitespace."""
        return _find_runs(~SPACES.take(self.data))

    def term_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return word start and end offsets, excluding ASCII and typographic (U+2000 to U+203F) punctuation."""
        is_term_byte = _TERM_BYTES.take(self.data)
        lead_offsets = np.flatnonzero(self.data[:-2] == 0xE2)
        is_term_byte[
            lead_offsets[self.data[lead_offsets + 1] == 0x80, None] + np.arange(3)
        ] = False
        return _find_runs(is_term_byte)

    def line_spans(self) -> tuple[np.ndarray, np.ndarray]:
        ends = np.flatnonzero(self.data == LINE_FEED)
        return np.concatenate([[0], ends + 1])[:-1], ends

    def tokens(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        """Fingerprint each span in eight-byte chunks. Spans must be in ascending order."""
        lengths = ends - starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(np.zeros_like(starts), n_chunks)
        chunk_sizes = np.minimum(np.repeat(lengths, n_chunks) - chunk_offsets, 8)
        values = (
            sliding_uint64_view(self.data)[np.repeat(starts, n_chunks) + chunk_offsets]
            & _LOW_BYTE_MASKS[chunk_sizes]
        )
        fingerprints = combine_fingerprints(
            lengths,
            wrapping_sums(
                combine_fingerprints(chunk_offsets, values),
                lengths_to_offsets(n_chunks),
            ),
        )
        rows = np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(starts, self.offsets))
        )
        return Tokens(fingerprints, rows, len(self))

    def words(self) -> Tokens:
        return self.tokens(*self.word_spans())

    def terms(self) -> Tokens:
        return self.tokens(*self.term_spans())


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]
