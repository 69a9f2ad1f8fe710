"""Edge-case and empty corpus fixtures. Every table has extra columns to test for name collisions."""

from __future__ import annotations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_df,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_TABLES = {
    "documents": ("doc_id long, text string", EDGE_CASE_ROWS),
    "labels": (
        "doc_id long, quality int, toxic int",
        [(6, 1, 0), (6, 1, 1), (None, 1, 1), (9, 1, 0), (2, None, None)],
    ),
    "benchmark": (
        "item_id long, text string",
        [(1, None), (2, ""), (3, "word"), *[(None, generate_text(8, 20))] * 2],
    ),
    "pages": (
        "page_id long, url string",
        [(1, None), (1, ""), (None, "://"), *[(2, "x://a" + "/b" * 2000)] * 2],
    ),
}


def write_corpus(spark, folder, filled: bool) -> str:
    for name, (schema, rows) in EDGE_CASE_TABLES.items():
        with_conflicting_columns(
            make_df(spark, rows if filled else [], schema)
        ).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("odd_corpus"), filled=True)


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty_corpus"), filled=False)
