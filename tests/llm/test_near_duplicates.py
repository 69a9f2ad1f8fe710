"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from contextlib import ExitStack
from itertools import combinations
from random import Random

import pytest

from blotter.llm.crowds import PrefixIndex
from blotter.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.helpers import row_counts, collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def make_edge_case_corpus():
    """Build a corpus of near-duplicate edge cases.

    Includes pairs at the similarity threshold, a transitive chain, a large cluster of borderline edits,
    shared boilerplate, exact duplicates and very short texts.
    """
    texts = [
        generate_text(seed, num_words)
        for seed in range(60)
        for num_words in (84, 64 - seed % 2)
    ]
    texts += [
        " ".join(generate_text(100, 400).split(" ")[start : start + 100])
        for start in range(0, 300, 10)
    ]
    texts += [
        replace_random_words(generate_text(101, 150), 1 + seed % 6, seed)
        for seed in range(150)
    ]
    texts += [
        f"{generate_text(102, 60)} {generate_text(200 + seed, 3 + seed % 40)}"
        for seed in range(150)
    ]
    texts += [generate_text(103, 30)] * 40 + [
        None,
        None,
        "",
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
    ]
    Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_groups_match_brute_force_reference(request, session):
    texts = make_edge_case_corpus()
    expected = plain.near_duplicate_groups(dict(enumerate(texts)))
    actual_df = group_near_duplicates(
        documents(request.getfixturevalue(session), texts)
    )
    assert collect_sorted_rows(actual_df) == [
        (doc_id, size, min_id, doc_id == min_id)
        for doc_id, (size, min_id) in expected.items()
    ]


@pytest.mark.parametrize("group_size", [1, 7, 50])
def test_prefix_index_candidates_include_all_similar_cross_group_pairs(
    spark, group_size
):
    rng = Random(1)
    sets = [set(rng.sample(range(16), rng.randint(8, 13))) for _ in range(120)]
    shingles_df = make_df(
        spark, enumerate(map(sorted, sets)), "node long, shingles array<long>"
    )
    members = [
        (node, node - node % group_size)
        for node in range(len(sets))
        if node % group_size
    ]
    with ExitStack() as stack:
        index = PrefixIndex(shingles_df, 75, stack)
        candidates_df = index.pairs_with_leaders().union(
            index.pairs_across(make_df(spark, members, "node long, group long"))
        )
        similar_pairs = {
            (a, b)
            for (a, x), (b, y) in combinations(enumerate(sets), 2)
            if 4 * len(x & y) >= 3 * len(x | y)
        }
        cross_group_pairs = {
            (a, b) for a, b in similar_pairs if a // group_size != b // group_size
        }
        assert len(cross_group_pairs) > 100 and cross_group_pairs <= set(
            collect_sorted_rows(candidates_df)
        )


def test_shuffled_rows_scale_linearly_with_group_size(spark):
    def count_shuffled_rows(size):
        texts = [
            generate_text(1, 150),
            *(
                replace_random_words(generate_text(1, 150), 1 + seed % 4, seed)
                for seed in range(size)
            ),
        ]
        with row_counts(spark) as metrics:
            assert (
                group_near_duplicates(documents(spark, texts)).filter("kept").count()
                == 1
            )
        return metrics["shuffled"]

    assert count_shuffled_rows(2000) < 5 * count_shuffled_rows(500)


def test_skips_within_group_pairs_when_posting_list_leader_is_an_excerpt(spark):
    """Enumerating all pairs of these 200,000 near duplicates would take about 10**11 comparisons."""
    duplicates_df = spark.range(200_000).selectExpr(
        "id AS node", "array_append(sequence(-12L, -1L), id) AS shingles"
    )
    excerpts = [(-1, list(range(-12, -6))), (-2, list(range(-6, 0)))]
    ungrouped_df = make_df(
        spark,
        [*excerpts, (-3, [*range(-12, 0), -20, -21])],
        "node long, shingles array<long>",
    )
    with ExitStack() as stack:
        candidates_df = PrefixIndex(
            duplicates_df.union(ungrouped_df), 75, stack
        ).pairs_across(duplicates_df.selectExpr("node", "0L AS group"))
        assert collect_sorted_rows(candidates_df.distinct().groupBy("a").count()) == [
            (-3, 200_000)
        ]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (None, text),
        (3, text),
        (3, text),
        (4, replace_random_words(text, 1, 0)),
        (3, other_text),
        (5, None),
        (6, None),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(with_conflicting_columns(make_df(spark, rows)))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        with_conflicting_columns(
            make_df(spark, [(3, text), (3, other_text), (5, None), (6, None)])
        )
    )
