"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pyarrow.parquet as pq

from blotter.llm.pii import find_personal_data, redact_personal_data
from blotter.llm.queries import personal_data
from tests.llm import plain
from tests.llm.corpus import collect_by_doc_id, documents

CARD = "4111111111111111"
OTHER_CARD = "5555 5555 5555 4444"


def redact_texts(spark, texts):
    return collect_by_doc_id(redact_personal_data(documents(spark, texts)), "text")


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        CARD,
        OTHER_CARD,
        "a",
        "b.c",
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "+1 (202) 555-0147",
    ]
    rng = Random(0)
    texts = [
        "".join(
            rng.choices([*fragments, "1.2", "256", "0009", "\U0001f600", "٣"], k=12)
        )
        for _ in range(4000)
    ]
    spans_by_doc = collect_by_doc_id(
        find_personal_data(documents(spark, texts)), "spans"
    )
    base_spans = [
        [(span["kind"], span["start"], span["end"]) for span in spans if span["base"]]
        for spans in spans_by_doc
    ]
    assert base_spans == [plain.spans(text, plain.PII_RULES) for text in texts]
    assert {kind for spans in base_spans for kind, _, _ in spans} == set(
        plain.PII_RULES
    )


def test_query_hashes_base_spans_of_sample_data(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    serialized = [
        ",".join(
            ":".join(map(str, span)) for span in plain.spans(text, plain.PII_RULES)
        )
        for text in texts
    ]
    assert any(serialized)
    assert collect_by_doc_id(personal_data(spark, sample_dir), "base_sha256") == [
        sha256(spans.encode()).hexdigest() for spans in serialized
    ]


def test_redaction_validates_checksums_and_disambiguates_by_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 NOW": "pay [IBAN] NOW",
        "pay GB83 WEST 1234 5698 7654 31": None,
        "call 202-555-0147": "call [PHONE]",
        "part 202-555-0147": None,
        "call about order 202-555-0147": None,
        "SSN 078-05-1120, not 666-05-1120": "SSN [SSN], not 666-05-1120",
        "routing 123456780 or 123456789": "routing [ROUTING] or 123456789",
        "from 2001:db8::1 at 12:30:45 in a::b": "from [IP] at 12:30:45 in a::b",
        f"{CARD[:-1]}2 {CARD}": f"{CARD[:-1]}2 [CARD]",
        "é +1 (202) 555-0147 192.0.2.111": "é [PHONE] [IP]",
    }
    assert redact_texts(spark, expected) == [
        redacted or text for text, redacted in expected.items()
    ]


def test_context_adjusts_base_span_score_without_removing_span(spark):
    spans_by_doc = collect_by_doc_id(
        find_personal_data(
            documents(spark, ["version 1.2.3.4", "1.2.3.4", "server 1.2.3.4"])
        ),
        "spans",
    )
    assert [span["score"] for (span,) in spans_by_doc] == [0.3, 0.6, 0.9]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    assert redact_texts(spark, [None, "", f"\U0001f600 {CARD}@example.org!"]) == [
        None,
        "",
        "\U0001f600 [EMAIL]!",
    ]


def test_redacts_pii_after_very_long_character_runs(spark):
    filler = "a" * 10**6 + " " + "1" * 10**6 + " x "
    assert redact_texts(spark, [f"{filler}me@example.org 192.0.2.1"]) == [
        f"{filler}[EMAIL] [IP]"
    ]
