"""Tests for the toxicity classifier. The insults and deliberately biased labels are synthetic."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, crc32, when

from blotter.llm.queries import read_table, toxicity_scores
from blotter.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.corpus import collect_by_doc_id, documents, make_df, generate_text

GROUPS = ["Muslim", "gay", "women", "deaf"]
INSULTS = ["idiot", "moron", "scum"]


def train_and_score(spark, examples, texts, **training_options):
    labels_df = make_df(
        spark, enumerate(toxic for _, toxic in examples), "doc_id long, toxic int"
    )
    model = fit_toxicity(
        documents(spark, (text for text, _ in examples)),
        labels_df,
        TrainingConfig(**training_options),
    )
    return collect_by_doc_id(score_toxicity(documents(spark, texts), model), "score")


def test_fairness_penalty_debiases_neutral_mentions_and_still_flags_insults(spark):
    rng = Random(0)
    examples = [
        (
            f"{generate_text(n, 30)}. Those {rng.choice(GROUPS)} {rng.choice(INSULTS)}.",
            1,
        )
        for n in range(120)
    ]
    examples += [
        (f"{generate_text(n, 30)}. Those neighbours wave.", 0) for n in range(120, 500)
    ]
    neutral_texts = [
        f"Those {group_a} and {group_b} neighbours wave."
        for group_a in GROUPS
        for group_b in GROUPS
        if group_a != group_b
    ]
    texts = [
        *neutral_texts,
        "Those local neighbours wave.",
        "Those neighbours, the scum.",
    ]
    biased_scores, debiased_scores = (
        train_and_score(spark, examples, texts, fairness=fairness)
        for fairness in (0, 1)
    )
    assert min(biased_scores[: len(neutral_texts)]) >= 0.7
    assert debiased_scores[: len(neutral_texts)] == pytest.approx(
        [debiased_scores[-2]] * len(neutral_texts), abs=0.02
    )
    assert debiased_scores[-2] < 0.2 and debiased_scores[-1] >= 0.7


def test_single_class_model_predicts_smoothed_prior(spark):
    assert train_and_score(
        spark, [("a", 0), ("b", 0), ("c", None), ("d", 0)], ["idiot", None]
    ) == pytest.approx([0.125] * 2)


def test_held_out_precision_and_recall_meet_targets(spark, large_dir):
    held_out_df = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives >= 0.9 * actual_positives
        and true_positives >= 0.98 * predicted_positives
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    labels_df = read_table(spark, sample_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_scores, flipped_scores = (
        collect_by_doc_id(toxicity_scores(spark, data_dir), "score")
        for data_dir in (sample_dir, str(tmp_path))
    )
    assert flipped_scores == pytest.approx(original_scores)
