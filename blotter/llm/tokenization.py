"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from blotter.llm.batches import map_batches, slice_texts
from blotter.llm.text import (
    ALPHANUMERIC,
    SPACES,
    Texts,
    byte_class,
    lengths_to_offsets,
    concat_ranges,
)

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Tokenizer config for lower-casing text and splitting it on whitespace, digits and punctuation.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_WORD_TERMINATORS = byte_class(b'.,;:!?)]"#$%&*')
_CACHE_SLOTS = 1 << 21
_CACHE_IDS = 1 << 23


def tokenize_pieces(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    eos_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise each row, append ``eos_id`` and split the ids into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset), ``length`` and ``ids`` (little-endian
    unsigned 32-bit integers). A null or empty text yields one piece containing only ``eos_id``. Every row is
    tokenised, including those with null or duplicate ids. The tokenizer file is read on the driver, by
    default from the ``TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = documents.sparkSession.sparkContext.broadcast(path.read_text("utf-8"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            row_offset = 0
            for texts in slice_texts(batch["text"]):
                ids, offsets = encoder.encode(texts)
                ids_with_eos, doc_lengths = (
                    np.insert(ids.astype("<u4"), offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                )
                n_pieces = -(-doc_lengths // max_tokens)
                rows = np.repeat(np.arange(len(texts)), n_pieces)
                piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
                piece_lengths = np.minimum(
                    doc_lengths[rows] - piece_indices * max_tokens, max_tokens
                )
                yield {
                    "doc_id": batch["doc_id"].take(row_offset + rows),
                    "piece": piece_indices,
                    "start": piece_indices * max_tokens,
                    "length": piece_lengths,
                    "ids": [
                        piece.tobytes()
                        for piece in np.split(ids_with_eos, np.cumsum(piece_lengths))[
                            :-1
                        ]
                    ],
                }
                row_offset += len(texts)

    texts_df = documents.select("doc_id", col("text").cast("string"))
    id_type = texts_df.schema[0].dataType.simpleString()
    return map_batches(
        texts_df,
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Caching is safe for tokenizers that lower-case and never merge across whitespace or closing punctuation,
    provided the texts contain no special tokens. The word cache has a fixed size.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = all(
            config[step] == expected for step, expected in _WORD_LEVEL_PIPELINE.items()
        )
        self._specials = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._words = np.zeros(
            _CACHE_SLOTS,
            [("print", np.uint64), ("start", np.int32), ("length", np.int32)],
        )
        self._ids = np.empty(
            _CACHE_IDS, np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        )
        self._used = 0

    def encode(self, batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = Texts(batch, lower_case=True)
        data = texts.data.tobytes()
        if not self._wordwise or any(
            special_token in data for special_token in self._specials
        ):
            ids, lengths = self._ask(batch.fill_null("").to_pylist())
            return ids, lengths_to_offsets(lengths)
        starts, ends = _split_independent_spans(texts.data)
        words = texts.tokens(starts, ends)
        if self._used > _CACHE_IDS:
            self._words[:], self._used = 0, 0
        entries = self._words.take(_cache_slot(words.prints))
        misses = np.flatnonzero(entries["print"] != words.prints)
        fingerprints, first_indices, inverse = np.unique(
            words.prints[misses], return_index=True, return_inverse=True
        )
        spans = zip(
            starts[misses[first_indices]].tolist(), ends[misses[first_indices]].tolist()
        )
        entries[misses] = self._learn(
            fingerprints, [data[start:end].decode() for start, end in spans]
        )[inverse]
        return (
            self._ids.take(concat_ranges(entries["start"], entries["length"])),
            lengths_to_offsets(entries["length"])[words.offsets],
        )

    def _learn(self, fingerprints: np.ndarray, words: list[str]) -> np.ndarray:
        ids, lengths = self._ask(words)
        entries = np.empty(len(words), self._words.dtype)
        entries["print"], entries["start"], entries["length"] = (
            fingerprints,
            self._used + lengths_to_offsets(lengths)[:-1],
            lengths,
        )
        if self._used + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, self._used + len(ids))
        self._ids[self._used : self._used + len(ids)] = ids
        self._used += len(ids)
        self._words[_cache_slot(fingerprints)] = entries
        return entries

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.fromiter(
            map(len, ids), np.int64
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return the worker process's shared encoder. Threading is off by default as Spark gives a task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _cache_slot(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.int64) & (_CACHE_SLOTS - 1)


def _split_independent_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word spans, starting a new span at closing punctuation that follows a letter or digit."""
    non_space = ~SPACES.take(data)
    same_span = (
        non_space[:-1]
        & non_space[1:]
        & ~(ALPHANUMERIC.take(data[:-1]) & _WORD_TERMINATORS.take(data[1:]))
    )
    starts = np.flatnonzero(non_space & ~np.concatenate([[False], same_span]))
    return starts, 1 + np.flatnonzero(non_space & ~np.concatenate([same_span, [False]]))
