"""Quality filtering by the likelihood ratio of a text's n-grams in trusted documents versus the raw corpus.

Both are modelled as multinomials over hashed n-grams, as in importance resampling (Xie et al., 2023). Counts
are taken over all documents, and a fixed threshold on the mean log ratio replaces sampling.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from blotter.llm.batches import map_batches, apply_text_udf, slice_texts
from blotter.llm.text import SPACES, Texts, Tokens, byte_class, combine_fingerprints
from blotter.operators.skew import join_saved
from blotter.sources.scratch import save

NUM_BUCKETS = 1 << 18
THRESHOLD = -0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Additive smoothing for each bucket's observed and expected trusted counts, so rare n-grams have little effect.
PRIOR_COUNT = 5.0

_SYMBOLS = byte_class(b"#*$%&|<>")
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


def fit_log_ratios(
    documents: DataFrame, trusted_df: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Compute the log ratio of each n-gram bucket's probability in trusted documents to that in all documents.

    ``trusted_df`` lists ``doc_id``s; null, duplicate and unknown ids have no effect. Without trusted text every
    log ratio is 0. Each task emits at most ``num_buckets`` rows, and the driver collects at most that many.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros((2, num_buckets), np.int64)
        for batch in batches:
            for label, mask in enumerate(
                (pc.is_null(batch["trusted"]), pc.is_valid(batch["trusted"]))
            ):
                for texts in map(Texts, slice_texts(batch["text"].filter(mask))):
                    for ngrams in _extract_features(texts, *texts.word_spans()):
                        counts[label] += np.bincount(
                            _hash_to_buckets(ngrams, num_buckets), minlength=num_buckets
                        )
        raw_counts = counts.sum(axis=0)
        bucket_ids = np.flatnonzero(raw_counts)
        yield {
            "bucket": bucket_ids,
            "raw": raw_counts[bucket_ids],
            "target": counts[1, bucket_ids],
        }

    with save(
        trusted_df.select("doc_id", lit(True).alias("trusted")).distinct()
    ) as trusted_ids:
        texts_df = documents.select("doc_id", col("text").cast("string"))
        flagged_df = join_saved(
            texts_df, trusted_ids.rows, ["doc_id"], "text", "left"
        ).select("text", "trusted")
        totals_df = (
            map_batches(flagged_df, count_ngrams, "bucket long, raw long, target long")
            .groupBy("bucket")
            .sum("raw", "target")
        )
        bucket_ids, raw_counts, target_counts = (
            column.to_numpy() for column in totals_df.toArrow().columns
        )
    expected_counts = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    log_ratios = np.zeros(num_buckets)
    log_ratios[bucket_ids] = np.log(
        (target_counts + PRIOR_COUNT) / (expected_counts + PRIOR_COUNT)
    )
    return log_ratios


def assess_quality(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, mean ``log_ratio`` per n-gram and ``kept`` flag.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line; ``n_repeat_words`` counts words in
    repeated trigrams. ``base_failed`` marks text that is too short or too repetitive. Any other text is kept
    if its log ratio is at least ``threshold``. Null text is treated as empty: all metrics are 0 and it fails.
    Each row is scored in full and independently, so ids may be duplicated or null.
    """
    metrics_df = documents.select(
        "doc_id",
        _compute_quality_metrics(documents, log_ratios, threshold).alias("verdict"),
    )
    return metrics_df.select("doc_id", "verdict.*")


def drop_low_quality(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, unchanged."""
    return documents.where(
        _compute_quality_metrics(documents, log_ratios, threshold)["kept"]
    )


def _compute_quality_metrics(
    documents: DataFrame, log_ratios: np.ndarray, threshold: float
) -> Column:
    broadcast_ratios = documents.sparkSession.sparkContext.broadcast(log_ratios)

    def score_batch(batch: pa.Array) -> dict:
        texts = Texts(batch)
        ratios = broadcast_ratios.value
        starts, ends = texts.word_spans()
        words, *_ = features = _extract_features(texts, starts, ends)
        total = sum(
            ngrams.sums(ratios[_hash_to_buckets(ngrams, len(ratios))])
            for ngrams in features
        )
        log_ratio = total / np.maximum(1, sum(ngrams.counts for ngrams in features))
        repeat_counts = _count_repeated_words(words)
        base_failed = (words.counts < MIN_WORDS) | (
            100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts
        )
        is_continuation_byte = (texts.data & 0xC0) == 0x80
        return {
            "n_words": words.counts,
            "word_chars": np.diff(texts.offsets)
            - texts.count(SPACES.take(texts.data) | is_continuation_byte),
            "n_symbols": texts.count(_SYMBOLS.take(texts.data)),
            "n_dup_lines": _count_duplicate_lines(texts, starts),
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= threshold),
            "log_ratio": log_ratio,
        }

    return apply_text_udf(documents.sparkSession, score_batch, _METRICS_SCHEMA)


def _extract_features(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> list[Tokens]:
    """Extract unigrams, bigrams and word-shape bigrams. Shapes capture all-caps text and noise in any vocabulary."""
    words = texts.tokens(starts, ends)
    first_class, last_class = (
        _classify_characters(texts.data[positions]) for positions in (starts, ends - 1)
    )
    shapes = Tokens(
        combine_fingerprints(first_class, last_class), words.rows, words.n_rows
    )
    return [words, words.ngrams(2), shapes.ngrams(2)]


def _classify_characters(data: np.ndarray) -> np.ndarray:
    """Map letters and digits to ``A``, ``a`` or ``0``, leaving ASCII punctuation unchanged."""
    char_classes = np.arange(256)
    for first, last in ("AZ", "az", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    return char_classes[data]


def _hash_to_buckets(ngrams: Tokens, num_buckets: int) -> np.ndarray:
    return (ngrams.prints % np.uint64(num_buckets)).view(np.int64)


def _count_duplicate_lines(texts: Texts, word_starts: np.ndarray) -> np.ndarray:
    starts, ends = texts.line_spans()
    has_words = np.searchsorted(word_starts, ends) > np.searchsorted(
        word_starts, starts
    )
    lines = texts.tokens(starts[has_words], ends[has_words])
    return lines.counts - lines.distinct().counts


def _count_repeated_words(words: Tokens) -> np.ndarray:
    trigrams = words.ngrams(3)
    is_repeated = (
        pd.Series(combine_fingerprints(trigrams.rows, trigrams.prints))
        .duplicated(keep=False)
        .to_numpy()
    )
    in_repeated_trigram = np.zeros(len(words.rows), bool)
    in_repeated_trigram[words.ngram_starts(3)[is_repeated, None] + np.arange(3)] = True
    return np.bincount(words.rows[in_repeated_trigram], minlength=words.n_rows)
