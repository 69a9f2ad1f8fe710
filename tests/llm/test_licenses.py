"""Test license classification on notice variants not seen during training."""

from __future__ import annotations

import pytest

from blotter.llm.licenses import find_licenses, fit_license_model
from tests.llm.corpus import collect_by_doc_id, documents, generate_text

NOTICES = {
    "This library is made available and released under the MIT license; see the file.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': "Apache",
    "It is distributed under the terms of the GNU General Public License, version 2 or later.": "GPL",
    "Our code is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "// SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL",
    "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided": "BSD",
    "Photo by Zoé, licensed under CC BY 4.0.": "CC-BY",
    "Content is available under CC BY-SA 3.0 unless otherwise noted.": "CC-BY-SA",
    "RELEASED UNDER CC BY-NC-ND 4.0": "CC-BY-NC",
    "© 2020 Example. “All rights reserved”": "proprietary",
}
NON_NOTICE_TEXTS = [
    "Licensed under the Sample Public License, Version 9.",
    "She was released under the terms of the treaty.",
    "The MIT campus has a general public library.",
    "We reserved all the rooms and signed away the rights.",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        documents(
            spark,
            [generate_text(seed, 40) for seed in range(300)]
            + ["All rights reserved."] * 50,
        )
    )


def families(spark, model, texts, **thresholds):
    doc_notices = collect_by_doc_id(
        find_licenses(documents(spark, texts), model, **thresholds), "notices"
    )
    return [[notice["family"] for notice in notices] for notices in doc_notices]


def test_detects_license_family_and_paragraph_span(spark, model):
    texts = [
        f"{generate_text(1000 + n, 60)}.\n{notice}\n\n{generate_text(n, 30)}"
        for n, notice in enumerate(NOTICES)
    ]
    doc_notices = collect_by_doc_id(
        find_licenses(documents(spark, texts), model), "notices"
    )
    assert {
        text[span["start"] : span["end"]].strip(): span["family"]
        for text, (span,) in zip(texts, doc_notices)
    } == NOTICES


def test_ignores_unknown_licenses_and_prose(spark, model):
    assert not any(families(spark, model, NON_NOTICE_TEXTS))
    assert not any(
        families(
            spark,
            model,
            [generate_text(seed, 300) for seed in range(2000, 2200)],
            least_similarity=0,
        )
    )


def test_rejects_predictions_below_template_similarity_threshold(spark, model):
    texts = ["The Mozilla Public License was discussed at length."]
    assert (
        families(spark, model, texts, least_similarity=0),
        families(spark, model, texts),
    ) == ([["MPL"]], [[]])


def test_classifies_every_paragraph_of_long_document(spark, model):
    text = (
        "Released under the ISC License.\n"
        + f"{generate_text(1, 30)}.\n" * 20_000
        + "All rights reserved."
    )
    assert families(spark, model, [text]) == [["ISC", "proprietary"]]
