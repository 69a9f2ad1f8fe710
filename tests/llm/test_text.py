"""Tests for the NumPy text kernels against Python reference implementations."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import batches
from blotter.llm.context_mixing import extract_grams
from blotter.llm.near_duplicates import build_shingle_sets
from blotter.llm.text import Texts
from tests.llm import plain

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    "\x00",
    "longer than eight",
    " ",
    " ",
    "\n",
    "\v",
    "\x1c",
    "\u00a0",
]
given_texts = given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


def make_sliced_array(texts):
    return pa.array(["CUT off", *texts], pa.string())[1:]


@deterministic_settings
@given_texts
def test_fingerprints_are_equal_iff_words_are_equal(texts):
    words = Texts(make_sliced_array(texts), lower_case=True).words()
    expected = [plain.words(plain.lower(text)) for text in texts]
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, words.prints)))
        == len(set(all_words))
        == len(set(words.prints))
    )


@deterministic_settings
@given_texts
def test_shingle_set_sizes_and_overlaps_match_reference(texts):
    shingle_sets = build_shingle_sets(make_sliced_array(texts), 5)
    expected = list(map(plain.shingles, texts))
    assert shingle_sets.counts.tolist() == list(map(len, expected))
    assert len(set(shingle_sets.prints)) == len(frozenset().union(*expected))


@deterministic_settings
@given_texts
def test_grams_include_five_preceding_context_bytes(texts):
    streams = [
        ("\n" * 5 + " ".join([*plain.words(plain.lower(text)), "\n"])).encode()
        for text in texts
    ]
    grams, lengths = extract_grams(make_sliced_array(texts))
    assert lengths.tolist() == [len(stream) - 5 for stream in streams]
    expected = [
        stream[offset : offset + 6]
        for stream in streams
        for offset in range(len(stream) - 5)
    ]
    assert [gram.to_bytes(8, "little")[:6] for gram in grams.tolist()] == expected


def test_repeated_bigram_predicts_within_document_until_first_mismatch():
    grams, _ = extract_grams(pa.array(["a b cde a b cxe a b", "a b cde"]))
    predicted_bytes = bytes(
        gram.to_bytes(8, "little")[6] for gram in grams.tolist()
    ).replace(b"\0", b".")
    assert predicted_bytes == b"............cd......c" + b"........."


def test_slices_are_bounded_and_preserve_all_texts(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 10)
    texts = ["x" * 25, None, "", *["abc"] * 20, "y" * 40]
    slices = [
        text_slice.to_pylist() for text_slice in batches.slice_texts(pa.array(texts))
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(filter(None, text_slice[1:]))) < 10 for text_slice in slices)
