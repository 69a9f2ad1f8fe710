"""Tests for secret detection. All keys and passwords are synthetic."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from blotter.llm.secrets import ENCODINGS, find_secrets, run_randomness_tests
from tests.llm import plain
from tests.llm.corpus import collect_by_doc_id, documents

NAME_PARTS = "Request Handler Session Factory Default Connection Manager Internal Server Element Reader".split()


def random_tokens(encoding, length, count):
    rng = Random(length)
    return ["".join(rng.choices(ENCODINGS[encoding], k=length)) for _ in range(count)]


def spans(spark, texts):
    return [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in collect_by_doc_id(
            find_secrets(documents(spark, texts)), "spans"
        )
    ]


def test_rule_based_spans_match_reference_patterns(spark):
    fragments = [
        "token",
        "API_Key",
        "paſsword",
        "secret",
        "=",
        ": ",
        " ",
        '"',
        "AKIA",
        "TESTTEST",
        "0123456789ab",
    ]
    rng = Random(0)
    texts = [
        "".join(rng.choices([*fragments, "\U0001f600"], k=14)) for _ in range(3000)
    ]
    rule_spans = [
        [span for span in doc_spans if span[0] != "random"]
        for doc_spans in spans(spark, texts)
    ]
    assert rule_spans == [plain.spans(text, plain.SECRET_RULES) for text in texts]
    assert {kind for doc_spans in rule_spans for kind, _, _ in doc_spans} == set(
        plain.SECRET_RULES
    )


def test_span_offsets_are_correct_with_many_matches(spark):
    text = "".join(f"é token={key} " for key in random_tokens("hex", 32, 20_000))
    assert spans(spark, [text]) == [plain.spans(text, plain.SECRET_RULES)]


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_random_token_scores_have_zero_mean_and_unit_variance(spark, encoding):
    scored_df = documents(spark, random_tokens(encoding, 48, 1500)).select(
        run_randomness_tests(col("text")).alias("z")
    )
    scores = scored_df.toArrow()["z"].combine_chunks()
    assert set(scores.field("encoding").to_pylist()) == {encoding}
    for test_name in ("uniformity", "runs", "serial"):
        values = scores.field(test_name).to_numpy()
        assert (np.mean(values), np.std(values)) == pytest.approx((0, 1), abs=0.1)


def test_each_randomness_test_detects_its_target_pattern(spark):
    tokens = {
        "uniformity": "a1" * 24,
        "runs": "qwhzkdmpbxvtQWHZKDMPBXVT8203957146",
        "serial": "0123456789abcdef" * 3,
    }
    scores = collect_by_doc_id(
        documents(spark, tokens.values()).withColumn(
            "z", run_randomness_tests(col("text"))
        ),
        "z",
    )
    assert all(
        abs(token_scores[test_name]) > 4
        for test_name, token_scores in zip(tokens, scores)
    )


def test_random_key_detection_meets_recall_and_false_discovery_targets(spark):
    rng = Random(1)
    keys = (
        random_tokens("base62", 32, 100)
        + random_tokens("base64", 44, 100)
        + random_tokens("base32", 32, 100)
    )
    non_secrets = [
        "".join(rng.sample(NAME_PARTS, rng.randint(3, 6))) for _ in range(1500)
    ]
    non_secrets += [f"src/{name.lower()}/v2" for name in non_secrets[:300]] + [
        "0" * 20 + "A" * 12,
        "internationalisations",
    ]
    spans_by_doc = spans(spark, [f"see {token} here" for token in keys + non_secrets])
    true_positives = sum(
        doc_spans == [("random", 4, 4 + len(key))]
        for key, doc_spans in zip(keys, spans_by_doc)
    )
    assert true_positives >= 0.85 * len(keys)
    assert sum(map(bool, spans_by_doc[len(keys) :])) <= 0.05 * true_positives


def test_detects_complete_keys_in_paths_matching_no_encoding(spark):
    # The keys and URLs are synthetic.
    keys = [
        key
        for encoding in ("base62", "base64", "base64url")
        for key in random_tokens(encoding, 40, 50)
    ]
    non_secrets = ["".join(Random(seed).sample(NAME_PARTS, 5)) for seed in range(50)]
    prefix = "é example.com/my-app/"
    spans_by_doc = spans(
        spark, [f"{prefix}{token}/v2 here" for token in keys + non_secrets]
    )
    fully_covered = [
        any(
            start <= len(prefix) and end >= len(prefix) + 40
            for _, start, end in doc_spans
        )
        for doc_spans in spans_by_doc
    ]
    assert all(
        sum(fully_covered[offset : offset + 50]) >= 45 for offset in (0, 50, 100)
    )
    assert sum(map(bool, spans_by_doc[len(keys) :])) <= 0.05 * sum(fully_covered)
    assert all(
        a[1] < b[1] and a[2] < b[2]
        for doc_spans in spans_by_doc
        for a, b in zip(doc_spans, doc_spans[1:])
    )


def test_many_non_secret_candidates_reduce_recall_only_for_short_keys(spark):
    keys = random_tokens("base62", 20, 30) + random_tokens("base62", 64, 10)
    rng = Random(2)
    non_secrets = [
        re.sub("^(.{20}).*", r"\1", "".join(rng.sample(NAME_PARTS, 4)))
        for _ in range(2000)
    ]
    baseline_hits, noisy_hits = (
        [bool(doc_spans) for doc_spans in spans(spark, texts)]
        for texts in (keys, keys + non_secrets)
    )
    assert sum(noisy_hits[:30]) < sum(baseline_hits[:30])
    assert noisy_hits[30:40] == baseline_hits[30:] and sum(baseline_hits[30:]) >= 9
