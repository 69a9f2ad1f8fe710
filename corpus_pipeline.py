"""Training corpus pipeline: quality filtering, deduplication, decontamination, PII redaction and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` also contains ``labels`` and ``benchmark``, and processes
the previous stage's full output. All stages except the last preserve the columns of ``docs``, and empty input
produces empty output. See each operator's documentation for how it handles nulls and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from blotter.llm.decontamination import drop_contaminated
from blotter.llm.near_duplicates import drop_near_duplicates
from blotter.llm.pii import redact_personal_data
from blotter.llm.quality import drop_low_quality, fit_log_ratios
from blotter.llm.queries import packing_plan, read_table, trusted_ids
from blotter.sources.scratch import save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, short, repetitive or dissimilar to those labelled good."""
    return drop_low_quality(docs, fit_log_ratios(docs, trusted_ids(spark, sf_dir)))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars`` if present. No rows are dropped."""
    redacted_df = redact_personal_data(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    materialized = None
    for _, stage in STAGES:
        materialized = save(stage(spark, docs, sf_dir), replacing=materialized)
        docs = materialized.rows
    return docs
