"""Test the context-mixing model and its unigram baseline."""

from __future__ import annotations

import zlib
from dataclasses import replace
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from blotter.llm.bit_counts import BitCounts
from blotter.llm.context_mixing import (
    Mixer,
    fit_context_model,
    score_by_context_mixing,
    with_code_lengths,
)
from blotter.llm.queries import language_model_scores
from blotter.llm.tallies import count_keys
from blotter.llm.unigram import score_by_unigrams
from tests.helpers import collect_sorted_rows
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    make_df,
    generate_text,
)

TRAINING = [generate_text(seed, 200) for seed in range(100)]
HELD_OUT = [generate_text(seed, 200) for seed in range(100, 120)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        documents(spark, TRAINING), table_bits=20, shard_grams=20_000
    )


def bits_per_byte(spark, model, texts):
    return np.array(
        collect_by_doc_id(
            score_by_context_mixing(documents(spark, texts), model), "bits_per_byte"
        )
    )


@pytest.mark.parametrize("context", [b" the ", b"\n\n\n\n\n", b"?!?!?"])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = np.array(
        [int.from_bytes(context + bytes([byte]), "little") for byte in range(256)],
        np.uint64,
    )
    assert np.sum(2.0 ** -model.price(ngrams)) == pytest.approx(1, abs=1e-4)


def test_trained_mixer_reduces_held_out_bits_per_byte(spark, model):
    trained, untrained = (
        bits_per_byte(spark, m, HELD_OUT)
        for m in (model, replace(model, mixer=Mixer.untrained()))
    )
    assert trained.mean() < 0.95 * untrained.mean()


def test_in_domain_text_has_fewer_bits_per_byte_than_shuffled_text(spark, model):
    shuffled = ["".join(Random(0).sample(text, len(text))) for text in HELD_OUT]
    assert (
        2 * bits_per_byte(spark, model, HELD_OUT).max()
        < bits_per_byte(spark, model, shuffled).min()
    )


def test_repeated_passage_reduces_bits_per_byte(spark):
    repetitive_df = documents(spark, [f"{text} {text[:150]}" for text in TRAINING])
    single_bpb, repeated_bpb = bits_per_byte(
        spark,
        fit_context_model(repetitive_df, 20),
        [HELD_OUT[0], f"{HELD_OUT[0]} " * 2],
    )
    assert repeated_bpb < 0.7 * single_bpb


def test_scores_are_independent_of_partitioning_and_other_documents(
    spark, strained_spark, model
):
    refit_model = fit_context_model(
        documents(strained_spark, TRAINING[::-1]).repartition(5), 20, shard_grams=20_000
    )
    assert bits_per_byte(spark, refit_model, HELD_OUT[-3:]) == pytest.approx(
        bits_per_byte(spark, model, HELD_OUT)[-3:]
    )


def test_model_too_large_to_broadcast_gives_same_scores(spark, strained_spark):
    texts = [Random(seed).randbytes(400).hex(" ", 4) for seed in range(40)]
    assert (
        sum(
            len({text[i : i + n] for text in texts for i in range(len(text))})
            for n in (4, 5, 6)
        )
        > 2**16
    )
    broadcast_model = fit_context_model(documents(spark, texts))
    join_model = fit_context_model(documents(strained_spark, texts), 16)
    eval_texts = [*texts[:3], *HELD_OUT[:3], None, ""]
    assert bits_per_byte(strained_spark, join_model, eval_texts) == pytest.approx(
        bits_per_byte(spark, broadcast_model, eval_texts)
    )


@pytest.mark.parametrize("common_grams", [0, 500])
def test_code_lengths_are_independent_of_broadcast_ngram_count(
    spark, model, common_grams
):
    join_model = fit_context_model(
        documents(spark, TRAINING), table_bits=0, shard_grams=20_000
    )
    df = make_df(
        spark,
        [(n, *row) for n, row in enumerate(EDGE_CASE_ROWS[:10])],
        "row long, doc_id long, text string",
    )
    expected_df, actual_df = (
        with_code_lengths(df, m, common_grams).select("row", "code.*")
        for m in (model, join_model)
    )
    assert join_model.counts is None
    assert collect_sorted_rows(actual_df) == [
        pytest.approx(row) for row in collect_sorted_rows(expected_df)
    ]


def test_bit_counts_are_per_context_and_zero_for_unseen_contexts():
    rng = np.random.default_rng(0)
    events = rng.choice(np.arange(512, 1280), 60, replace=False)
    counts = rng.integers(1, 100_000, 60)
    query_events = np.arange(256, 1536)

    def count_matches(event, shift, bit):
        return counts[events >> shift == (event >> shift & ~1 | bit)].sum()

    expected = [
        [
            [count_matches(event, shift, bit) for bit in (0, 1)]
            for shift in range(7, -1, -1)
        ]
        for event in query_events
    ]
    assert BitCounts(events, counts).seen(query_events).tolist() == expected


def test_counts_are_exact_when_task_flushes_partial_aggregates(spark):
    docs_df = documents(spark, ["x" * 2**20] * 4).coalesce(1)
    counts_df = count_keys(
        docs_df, lambda batch: np.tile(np.arange(1_100_000), len(batch))
    )
    assert collect_sorted_rows(counts_df.groupBy("count").agg({"key": "count"})) == [
        (4, 1_100_000)
    ]


@pytest.mark.parametrize("common_words", [3, 10**5])
def test_unigram_scores_match_reference_for_any_broadcast_vocabulary_size(
    strained_spark, common_words
):
    texts = [text for _, text in EDGE_CASE_ROWS[:9]] + HELD_OUT
    training_df = documents(strained_spark, TRAINING)
    score = plain.train_unigram_model(TRAINING)
    scored_df = score_by_unigrams(
        documents(strained_spark, texts), training_df, common_words=common_words
    )
    assert [row[1:] for row in collect_sorted_rows(scored_df)] == [
        pytest.approx(score(text), rel=1e-10) for text in texts
    ]


def test_context_mixing_outperforms_unigram_baseline_on_held_out_data(spark, large_dir):
    texts = dict(
        collect_sorted_rows(
            pq.read_table(f"{large_dir}/documents.parquet"), "doc_id", "text"
        )
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    score = plain.train_unigram_model(
        text for doc_id, text in texts.items() if doc_id not in held_out_ids
    )
    rows = language_model_scores(spark, large_dir).filter("held_out").collect()
    assert {row.doc_id: row[2:6] for row in rows} == {
        doc_id: pytest.approx(score(texts[doc_id])) for doc_id in held_out_ids
    }
    assert sum(row.score for row in rows) > sum(row.base_score for row in rows)
