"""Queries that run each operator with its default settings on the full tables in a data directory.

The directory contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``) and ``pages`` (``page_id``, ``url``), each stored as ``<name>.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log10

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from blotter.llm import pii, secrets
from blotter.llm.context_mixing import fit_context_model, with_code_lengths
from blotter.llm.decontamination import find_contamination
from blotter.llm.licenses import UNKNOWN, find_licenses, fit_license_model
from blotter.llm.near_duplicates import group_near_duplicates
from blotter.llm.packing import pack_pieces
from blotter.llm.quality import assess_quality, fit_log_ratios
from blotter.llm.tokenization import tokenize_pieces
from blotter.llm.toxicity import fit_toxicity, score_toxicity
from blotter.llm.unigram import score_by_unigrams
from blotter.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of the base spans, plus all spans as a string."""
    spans_df = pii.find_personal_data(read_table(spark, data_dir, "documents"))
    return spans_df.select(
        "doc_id",
        *_span_digest(F.filter("spans", lambda span: span.base), pii.BASE_KINDS),
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching ``license`` family (or ``unknown``) and all its notices as a string."""
    documents = read_table(spark, data_dir, "documents")
    best_match = array_max(
        arrays_zip("notices.similarity", "notices.probability", "notices.family")
    )
    return find_licenses(documents, fit_license_model(documents)).select(
        "doc_id",
        coalesce(best_match.family, lit(UNKNOWN)).alias("license"),
        best_match.probability.alias("probability"),
        best_match.similarity.alias("similarity"),
        size("notices").cast("long").alias("n_notices"),
        _format_spans(col("notices"), "family").alias("notices"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document. Return counts and a digest of pattern matches, plus all spans as a string."""
    spans_df = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span.kind.isin(*secrets.BASE_KINDS))
    return spans_df.select("doc_id", *_span_digest(base_spans, secrets.BASE_KINDS))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing (``score``) and unigram (``base_score``) models.

    Both models are trained on four fifths of the documents; the rest are flagged as ``held_out``.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(5)
    )
    train_df = documents.filter("NOT held_out")
    code_lengths_df = with_code_lengths(documents, fit_context_model(train_df))
    return score_by_unigrams(
        code_lengths_df, train_df, carry=["doc_id", "held_out", "code"]
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        (-log10(2) * col("code.bits")).alias("score"),
        (col("code.bits") / col("code.n_bytes")).alias("bits_per_byte"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. Labels of the ``held_out`` third are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~_is_held_out(3))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(documents, model).select(
        "doc_id", _is_held_out(3), "score", predicted
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to its path template."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return group_near_duplicates(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    matches_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def packing_plan(documents: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    return pack_pieces(
        tokenize_pieces(documents).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is similar enough to the trusted documents to keep."""
    documents = read_table(spark, data_dir, "documents")
    return assess_quality(
        documents, fit_log_ratios(documents, trusted_ids(spark, data_dir))
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag one of ``num_folds`` folds as held out, using a checksum of the id. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def _span_digest(base: Column, kinds: Sequence[str]) -> list[Column]:
    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(_format_spans(base, "kind"), 256).alias("base_sha256")
    return [
        *map(count_spans, kinds),
        digest,
        _format_spans(col("spans"), "kind").alias("spans"),
    ]


def _format_spans(spans: Column, label: str) -> Column:
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span[label], span.start, span.end)
        ),
        ",",
    )
