"""Tests for quality counts against a Python reference, and for filtering synthetic low-quality text."""

from __future__ import annotations

from random import Random

import numpy as np

from blotter.llm.quality import assess_quality, drop_low_quality, fit_log_ratios
from blotter.llm.queries import read_table
from tests.helpers import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
    with_conflicting_columns,
)

NO_EVIDENCE = np.zeros(16)


def test_counts_match_python_reference(spark):
    rng, fragments = Random(0), [
        "a ",
        "a ",
        "b ",
        "A ",
        "é#",
        "\n",
        "\n",
        "\r",
        "\u00a0",
        "<|>",
        "\U0001f600 ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    texts += [
        " ".join(map(str, [*range(repeat_count), *range(100 - repeat_count)]))
        for repeat_count in (25, 26)
    ]
    texts += [" ".join(map(str, range(word_count))) for word_count in (49, 50)]
    assessed = (
        assess_quality(documents(spark, texts), NO_EVIDENCE).toArrow().sort_by("doc_id")
    )
    expected = list(map(plain.text_counts, texts))
    assert assessed.select(list(expected[0])).to_pylist() == expected
    assert assessed["kept"].to_pylist()[-4:] == [True, False, False, True]


def test_drops_low_quality_text_and_keeps_short_and_long_unlabelled_prose(
    strained_spark,
):
    clean_texts = [generate_text(seed, 120) for seed in range(200)] + [
        generate_text(200, 50),
        generate_text(201, 20_000),
    ]
    noisy_texts = [
        generate_text(seed, 120).replace(" ", noise)
        for seed in range(300, 320)
        for noise in (" | ", "$$$ ")
    ]
    noisy_texts += [generate_text(seed, 120).upper() for seed in range(320, 340)]
    corpus_df = with_conflicting_columns(
        documents(strained_spark, clean_texts + noisy_texts)
    )
    trusted_df = make_df(
        strained_spark, [(n,) for n in [*range(100), 0, None, -1]], "doc_id long"
    )
    filtered_df = drop_low_quality(corpus_df, fit_log_ratios(corpus_df, trusted_df))
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        with_conflicting_columns(documents(strained_spark, clean_texts))
    )


def test_empty_trusted_set_gives_zero_ratios_that_pass_inclusive_threshold(spark):
    corpus_df = documents(spark, [generate_text(1, 60), generate_text(2, 60).upper()])
    ratios = fit_log_ratios(corpus_df, make_df(spark, [], "doc_id long"))
    assert collect_by_doc_id(
        assess_quality(corpus_df, ratios, threshold=0), "kept"
    ) == [True, True]


def test_held_out_predictions_match_labels(spark, data_root):
    corpus_df, labels_df = (
        read_table(spark, str(data_root / "sf0.01"), name)
        for name in ("documents", "labels")
    )
    assessed_df = assess_quality(
        corpus_df,
        fit_log_ratios(corpus_df, labels_df.filter("quality = 1 AND doc_id % 2 = 0")),
    )
    held_out_df = assessed_df.filter("n_words >= 50 AND doc_id % 2 = 1").join(
        labels_df, "doc_id"
    )
    assert set(collect_sorted_rows(held_out_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }
