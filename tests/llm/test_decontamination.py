"""Test benchmark decontamination against a brute-force sliding window search. Benchmark items are synthetic."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash

from blotter.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
    build_hamming_index,
    find_hamming_candidates,
)
from tests.helpers import row_counts, collect_sorted_rows
from tests.llm.corpus import (
    collect_by_doc_id,
    documents,
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEMS = [
    generate_text(500 + n, size) for n, size in enumerate([12, 20, 20, 33, 58])
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_df(spark, enumerate(items), "item_id long, text string")


def fingerprint(words):
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words], np.uint64
    )
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
    return np.array(list(map(len, words))) @ (2 * bits.astype(int) - 1) > 0


def similarity(left_words, right_words):
    left, right = (
        {" ".join(words[i : i + 3]) for i in range(len(words) - 2)}
        for words in (left_words, right_words)
    )
    return sum(map(len, left & right)) / sum(map(len, left | right))


def plain_matches(text):
    words = re.findall(r"\w+", text.lower())
    matches = []
    for item_id, item in enumerate(map(str.split, BENCHMARK_ITEMS)):
        windows = (
            (start, words[start : start + len(item)])
            for start in range(max(1, len(words) - len(item) + 1))
        )
        best_score, neg_start = max(
            (similarity(window, item), -start) for start, window in windows
        )
        if best_score >= 0.5:
            matches.append(
                {
                    "item_id": item_id,
                    "similarity": best_score,
                    "first_word": -neg_start,
                    "n_words": len(item),
                }
            )
    return matches


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_contamination_matches_brute_force_reference(request, session):
    spark = request.getfixturevalue(session)
    rng = Random(0)
    leaks = [
        replace_random_words(item, num_edits, seed=num_edits)
        for item in BENCHMARK_ITEMS
        for num_edits in range(7)
    ]
    leaks += [
        " ".join(item.split()[start:])
        for item in BENCHMARK_ITEMS
        for start in (2, 5, 9)
    ] + [" ".join(BENCHMARK_ITEMS * 2)]
    padding = (
        generate_text(seed, rng.choice([0, 9, 30])) for seed in range(2 * len(leaks))
    )
    texts = [f"{next(padding)} {leak} {next(padding)}" for leak in leaks]
    expected = list(map(plain_matches, texts))
    assert 25 < sum(map(bool, expected)) < len(texts)
    assert (
        collect_by_doc_id(
            find_contamination(documents(spark, texts), benchmark(spark)), "matches"
        )
        == expected
    )


def test_finds_similar_excerpts_outside_hamming_radius(spark):
    excerpts = [
        " ".join(words[: len(words) * 3 // 4])
        for words in map(str.split, BENCHMARK_ITEMS)
    ]
    texts = [
        f"{excerpt} {generate_text(seed, 20)}"
        for excerpt in excerpts
        for seed in range(20)
    ]
    expected = list(map(plain_matches, texts))
    pairs = [
        (text.split(), BENCHMARK_ITEMS[match["item_id"]].split())
        for text, matches in zip(texts, expected)
        for match in matches
    ]
    assert any(
        sum(fingerprint(words[: len(item)]) != fingerprint(item)) > MatchConfig().radius
        for words, item in pairs
    )
    for matching in (MatchConfig(), MatchConfig(radius=0)):
        assert (
            collect_by_doc_id(
                find_contamination(documents(spark, texts), benchmark(spark), matching),
                "matches",
            )
            == expected
        )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(radius=9, blocks=4), MatchConfig(radius=3, blocks=2)],
)
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(spark, matching):
    rng = Random(1)
    item_fingerprint = -0x1234_5678_9ABC_DEF0
    bit_flips = [
        rng.sample(range(64), rng.randint(matching.radius - 1, matching.radius + 2))
        for _ in range(2000)
    ]
    masks = (
        np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64)
        .view(np.int64)
        .tolist()
    )
    rows = [(n, 5, item_fingerprint ^ mask) for n, mask in enumerate(masks)]
    windows_df = make_df(spark, rows, "key long, size int, fingerprint long")
    index = build_hamming_index(
        make_df(spark, [(5, item_fingerprint)], "size int, item_print long"), matching
    )
    expected = [
        (n,) for n, bits in enumerate(bit_flips) if len(bits) <= matching.radius
    ]
    assert (
        collect_sorted_rows(find_hamming_candidates(windows_df, index, matching), "key")
        == expected
    )


def test_short_overlaps_with_long_item_shuffle_few_rows(spark):
    item = generate_text(600, 1000)
    phrases = (
        " ".join(item.split()[start : start + 8]) for start in range(0, 1000, 10)
    )
    texts = [
        f"{generate_text(seed, 1000)} {phrase} {generate_text(seed + 100, 1000)}"
        for seed, phrase in enumerate(phrases)
    ]
    with row_counts(spark) as metrics:
        assert not any(
            collect_by_doc_id(
                find_contamination(documents(spark, texts), benchmark(spark, [item])),
                "contaminated",
            )
        )
    assert metrics["shuffled"] < 10_000


def test_drops_reformatted_and_embedded_leaks_and_preserves_clean_rows(spark):
    contaminated = [
        BENCHMARK_ITEMS[0].upper().replace(" ", ",\n"),
        f"{generate_text(1, 100_000)} {BENCHMARK_ITEMS[4]}",
        "Two plus two?",
    ]
    clean = [
        None,
        "",
        generate_text(2, 500),
        " ".join(reversed(BENCHMARK_ITEMS[1].split())),
        " ".join(BENCHMARK_ITEMS[4].split()[:15]),
    ]
    benchmark_df = benchmark(
        spark, [*BENCHMARK_ITEMS, BENCHMARK_ITEMS[0], None, "", "the", "two plus two"]
    )
    result_df = drop_contaminated(
        with_conflicting_columns(documents(spark, clean + contaminated)),
        with_conflicting_columns(benchmark_df),
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        with_conflicting_columns(documents(spark, clean))
    )
