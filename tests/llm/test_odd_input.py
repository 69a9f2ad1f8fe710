"""Test every query with nulls, duplicates, very long texts, column name collisions and empty tables."""

from __future__ import annotations

from collections import Counter
from functools import partial
from hashlib import sha256

import pytest

from blotter.concurrency import run_concurrently
from blotter.llm import queries
from tests.llm.conftest import EDGE_CASE_TABLES

NO_SPANS = {"base_sha256": sha256(b"").hexdigest(), "spans": ""}

# Expected output of each query for a null text or URL.
EMPTY_TEXT_RESULTS = {
    "personal_data": {"n_email": 0, **NO_SPANS},
    "license_families": {"license": "unknown", "n_notices": 0},
    "secret_spans": {"n_hex": 0, **NO_SPANS},
    "language_model_scores": {"n_tokens": 1, "n_known": 1},
    "toxicity_scores": {"predicted": 0},
    "url_verdicts": {"host": "", "path": "", "rule": None, "verdict": "allow"},
    "near_duplicate_groups": {"n_shingles": 0, "component_id": 1, "kept": True},
    "benchmark_contamination": {"contaminated": False, "n_items": 0},
    "packed_pieces": {"piece": 0, "length": 1},
    "quality_verdicts": {
        "n_words": 0,
        "base_failed": True,
        "kept": False,
        "log_ratio": 0,
    },
}


def run_all(spark, folder):
    def run_query(name):
        return getattr(queries, name)(spark, folder).toArrow()

    return dict(
        zip(
            EMPTY_TEXT_RESULTS,
            run_concurrently(
                spark, [partial(run_query, name) for name in EMPTY_TEXT_RESULTS]
            ),
        )
    )


@pytest.fixture(scope="module")
def on_odd(strained_spark, odd_corpus):
    return run_all(strained_spark, odd_corpus)


@pytest.fixture(scope="module")
def on_empty(spark, empty_corpus):
    return run_all(spark, empty_corpus)


@pytest.mark.parametrize("name", EMPTY_TEXT_RESULTS)
def test_returns_result_for_every_edge_case_row(on_odd, name):
    rows = on_odd[name].to_pylist()
    id_column = on_odd[name].column_names[0]
    _, input_rows = EDGE_CASE_TABLES["pages" if id_column == "page_id" else "documents"]
    assert Counter(row[id_column] for row in rows if not row.get("piece")) == Counter(
        row[0] for row in input_rows
    )
    assert all(
        row.items() >= EMPTY_TEXT_RESULTS[name].items()
        for row in rows
        if row[id_column] == 1
    )


@pytest.mark.parametrize("name", EMPTY_TEXT_RESULTS)
def test_empty_input_returns_empty_result_with_same_column_types(
    on_odd, on_empty, name
):
    assert on_empty[name].num_rows == 0
    assert on_empty[name].schema.types == on_odd[name].schema.types
