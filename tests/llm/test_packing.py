"""Tests for tokenisation and packing: exact round trips, and bounds checked against the optimum."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate, groupby, permutations
from math import ceil
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blotter.llm import tokenization
from blotter.llm.packing import (
    DualFeasibleBound,
    assemble_sequences,
    pack_best_fit,
    pack_pieces,
)
from blotter.llm.queries import packing_plan
from blotter.llm.tokenization import DEFAULT_TOKENIZER, Encoder, tokenize_pieces
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_df, generate_text


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def reference_token_ids(texts, name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sequence_count_lower_bound(lengths, capacity):
    return DualFeasibleBound.strongest(
        np.bincount(lengths, minlength=capacity + 1)
    ).sequences(lengths)


def validate_and_count_sequences(packed, capacity):
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    placements = collect_sorted_rows(packed, "sequence_id", "offset", "length")
    for _, sequence_rows in groupby(placements, lambda row: row[0]):
        _, offsets, lengths = zip(*sequence_rows)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len({row[0] for row in placements})


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer_with_small_cache(monkeypatch, name):
    monkeypatch.setattr(tokenization, "_CACHE_SLOTS", 64)
    monkeypatch.setattr(tokenization, "_CACHE_IDS", 500)
    fragments = [
        *"aB7 .,!'\"#)<|\n\v\x1c\x85\u00a0\u0301ΣİÉ",
        "don't",
        "'S",
        "word",
        "\U0001f600",
        "e\u0301",
    ]
    encoder = Encoder(read_tokenizer_definition(name))
    rng = Random(0)
    for batch in range(60):
        texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(20))]
        texts += ["a<|endoftext|>. <|ENDOFTEXT|>"] * (batch % 10 == 0)
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts, name)


def test_splits_only_oversized_documents_and_checksums_each_piece(spark):
    texts = [
        "a " * 2047,
        "a " * 2048,
        "a " * 4095,
        generate_text(1, 3000),
        *(text for _, text in EDGE_CASE_ROWS[:6]),
    ]
    expected = []
    for doc_id, ids in enumerate(reference_token_ids(texts)):
        for piece_index, start in enumerate(range(0, len(ids) + 1, 2048)):
            piece_tokens = np.array([*ids, 0], "<u4")[start : start + 2048]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    packed = packing_plan(documents(spark, texts)).toArrow()
    assert (
        collect_sorted_rows(packed, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    assert validate_and_count_sequences(packed, 2048) == ceil(
        sum(piece[3] for piece in expected) / 2048
    )


def test_assembled_sequences_round_trip_all_documents(spark):
    texts = [generate_text(seed, 3 + seed % 40) for seed in range(60)]
    recovered = {}
    for row in assemble_sequences(
        pack_pieces(tokenize_pieces(documents(spark, texts)), capacity=256)
    ).collect():
        recovered |= zip(
            row.doc_ids,
            map(list, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])),
        )
    assert recovered == {
        doc_id: [*ids, 0] for doc_id, ids in enumerate(reference_token_ids(texts))
    }


def test_lower_bound_is_valid_and_tighter_than_total_length_bound():
    rng = Random(0)
    for capacity in [1, 2, 7, 12, 13] * 12:
        lengths = [rng.randint(1, capacity) for _ in range(6)]
        optimum = min(
            len(set(pack_best_fit(np.array(order), capacity)[0]))
            for order in set(permutations(lengths))
        )
        assert (
            ceil(sum(lengths) / capacity)
            <= sequence_count_lower_bound(np.array(lengths), capacity)
            <= optimum
        )
    assert [
        sequence_count_lower_bound(np.array([length] * 12), 100)
        for length in (51, 34, 26)
    ] == [12, 6, 4]


def test_packing_overhead_is_under_one_sequence_per_partition(spark):
    pieces_df = make_df(
        spark,
        [(n, 0, (70, 30)[n % 2]) for n in range(2000)],
        "doc_id long, piece int, length long",
    )
    assert (
        validate_and_count_sequences(
            pack_pieces(pieces_df, capacity=100, partition_pieces=100), 100
        )
        < 1000 + 20
    )


def test_packs_all_duplicate_rows_and_rejects_oversized_pieces(spark):
    pieces_df = make_df(
        spark,
        [(None, 0, 25, -1)] * 400,
        "doc_id long, piece int, length long, offset long",
    )
    packed = pack_pieces(pieces_df, capacity=100, partition_pieces=50).toArrow()
    assert (packed.num_rows, validate_and_count_sequences(packed, 100)) == (400, 100)
    with pytest.raises(ValueError, match="400 pieces"):
        pack_pieces(pieces_df, capacity=24)
