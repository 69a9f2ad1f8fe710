"""Per-stage and end-to-end tests for the corpus pipeline. The email address is synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from blotter.llm.queries import read_table
from blotter.sources.scratch import save
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import documents, replace_random_words, make_df, generate_text


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    benchmark_text = generate_text(100, 25)
    clean_texts = [generate_text(seed, 100) for seed in range(30)]
    dirty_texts = [
        generate_text(30, 49),
        replace_random_words(clean_texts[0], 1, 0),
        f"{generate_text(31, 80)} {benchmark_text}",
        f"{generate_text(32, 80)} me@example.org",
    ]
    docs_df = documents(
        spark, [*dirty_texts, *clean_texts, generate_text(30, 50)]
    ).withColumn("n_chars", length("text").cast("long"))
    make_df(
        spark, [(n, 1) for n in range(4, 20)], "doc_id long, quality int"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    make_df(spark, [(0, benchmark_text)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, save(stage(spark, docs_df, str(tmp_path))).rows
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                input_df.join(docs_df, "doc_id", "left_anti"), "doc_id"
            )
        ]
    assert dropped_ids == {
        "quality": [0],
        "near_duplicates": [4],
        "decontamination": [2],
        "personal_data": [],
    }
    redacted = f"{generate_text(32, 80)} [EMAIL]"
    assert collect_sorted_rows(docs_df.filter("doc_id = 3")) == [
        (3, redacted, len(redacted))
    ]


def test_pipeline_handles_edge_case_rows(spark, odd_corpus):
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, odd_corpus).filter("piece = 0"), "doc_id"
    ) == [(6,), (6,), (9,)]


@pytest.mark.parametrize(
    ("stage", "rows"), list(zip(corpus_pipeline.STAGES[1:4], [11, 11, 12]))
)
def test_downstream_stages_handle_edge_case_rows(spark, odd_corpus, stage, rows):
    docs_df = read_table(spark, odd_corpus, "documents")
    result = stage[1](spark, docs_df, odd_corpus).toArrow()
    assert (result.column_names, result.num_rows) == (docs_df.columns, rows)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
