"""A toxicity classifier with a fairness penalty on sensitivity to identity terms.

The model is a logistic regression on words and word stems, scaled by their naive Bayes evidence (Wang and
Manning, 2012). Each labelled sentence with an identity term is paired with copies in which that term is swapped,
and the squared logit difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
    xxhash64,
)

from blotter.llm.batches import to_list_array, map_batches, apply_text_udf, slice_texts
from blotter.llm.sampling import sample_by_lowest_hash
from blotter.llm.text import Texts, combine_fingerprints, mix
from blotter.minimize import minimize
from blotter.sources.scratch import save

# Groups of interchangeable identity terms. Each group ends with a neutral word, so that merely
# mentioning an identity does not raise a text's score.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "queer",
        "transgender",
        "trans",
        "homosexual",
        "heterosexual",
        "local",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
        "local",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "people",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "hispanic",
        "mexican",
        "chinese",
        "indian",
        "local",
    ),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "people"),
    ("woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "person"),
    ("disabled", "deaf", "blind", "autistic", "elderly", "female", "male", "local"),
)

_STEM_BYTES = 6
_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")

# Counts are normalised to this text length in words. Smoothing treats a very short text as half this length.
_TYPICAL_WORDS = 200

# Minimum G statistic for feature selection, about p = 0.015.
_MIN_EVIDENCE = 6.0


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Training runs on the driver, on at most ``examples_per_class`` labelled documents per class and at most
    ``counterfactuals`` sentence pairs, all sampled by hash and reduced to the top ``features`` words and stems.
    ``fairness`` is the weight of a squared logit difference relative to the log loss of one document.
    """

    examples_per_class: int = 10_000
    counterfactuals: int = 100_000
    features: int = 4096
    ridge: float = 0.5
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per feature fingerprint and a bias term."""

    features: pd.Index
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _build_feature_matrix(texts, self.features).times(self.weights) + self.bias
        )


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def from_lists(
        cls, columns: pa.ChunkedArray, values: pa.ChunkedArray
    ) -> _SparseMatrix:
        rows = np.repeat(
            np.arange(len(columns)), pc.list_value_length(columns).to_numpy()
        )
        return cls(
            rows,
            pc.list_flatten(columns).to_numpy(),
            pc.list_flatten(values).to_numpy(),
            len(columns),
        )

    def to_lists(self) -> dict[str, pa.Array]:
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1))
        return {
            "columns": to_list_array(self.columns, offsets),
            "values": to_list_array(self.values, offsets),
        }

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, errors: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * errors[self.rows], n_columns)


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents that have a row in ``labels`` (``doc_id``, ``toxic``), using only text features.

    Null labels and ids are ignored, rows are deduplicated, and an id with conflicting labels is toxic. Classes
    are weighted equally. If either class is missing, the model predicts the smoothed toxic rate for every text.
    """
    spark = documents.sparkSession
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sampled_labels = _sample_per_class(
        valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic")),
        config.examples_per_class,
    )
    train_data = documents.select("doc_id", col("text").cast("string")).join(
        broadcast(sampled_labels), "doc_id"
    )
    deduplicated_df = train_data.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    with save(deduplicated_df, toxic=count_if("toxic")) as examples:
        toxic_rate = (examples.measures["toxic"] + 0.5) / (examples.count + 1)
        if examples.measures["toxic"] in (0, examples.count):
            return ToxicityModel(
                pd.Index([], np.int64),
                np.zeros(0),
                np.log(toxic_rate / (1 - toxic_rate)),
            )
        features, scales = _select_features(examples.rows, toxic_rate, config.features)
        schema = "columns array<long>, values array<double>"
        features_col = apply_text_udf(
            spark,
            lambda batch: _build_feature_matrix(batch, features).to_lists(),
            schema,
        ).alias("x")
        train_table = (
            examples.rows.select("doc_id", "toxic", features_col)
            .select("doc_id", "toxic", "x.*")
            .toArrow()
        )
        pairs_df = _generate_counterfactuals(examples.rows, config).select(
            "draw", posexplode("pair").alias("swapped", "text")
        )
        pair_table = (
            pairs_df.select("draw", "swapped", features_col)
            .select("draw", "swapped", "x.*")
            .toArrow()
        )
    train_table, pair_table = train_table.sort_by("doc_id"), pair_table.sort_by(
        [("draw", "ascending"), ("swapped", "ascending")]
    )
    train_data, pairs = (
        _SparseMatrix.from_lists(table["columns"], table["values"])
        for table in (train_table, pair_table)
    )
    pair_diffs = _SparseMatrix(
        pairs.rows // 2,
        pairs.columns,
        pairs.values * (-1) ** pairs.rows,
        pairs.n_rows // 2,
    )
    return ToxicityModel(
        features,
        *_fit(train_data, train_table["toxic"].to_numpy(), pair_diffs, scales, config),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 per row. A null or empty text gets the model's base score."""
    prediction = apply_text_udf(
        documents.sparkSession,
        lambda texts: {"score": model.score(texts)},
        "score double",
    )
    return documents.select("doc_id", prediction["score"].alias("score"))


def _sample_per_class(labels: DataFrame, max_per_class: int) -> DataFrame:
    class_dfs = (labels.where(col("toxic") == is_toxic) for is_toxic in (False, True))
    clean_df, toxic_df = (
        sample_by_lowest_hash(df, xxhash64("doc_id"), max_per_class) for df in class_dfs
    )
    return clean_df.union(toxic_df)


def _extract_feature_occurrences(
    batch: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and fingerprint of every word and stem, and the word count of each row."""
    texts = Texts(pc.utf8_lower(batch))
    starts, ends = texts.term_spans()
    stem_starts = starts[ends - starts > _STEM_BYTES]
    words = texts.tokens(starts, ends)
    stems = texts.tokens(stem_starts, stem_starts + _STEM_BYTES)
    fingerprints = np.concatenate([words.prints, mix(stems.prints)]).view(np.int64)
    return np.concatenate([words.rows, stems.rows]), fingerprints, words.counts


def _build_feature_matrix(batch: pa.Array, features: pd.Index) -> _SparseMatrix:
    rows, fingerprints, n_words = _extract_feature_occurrences(batch)
    columns = features.get_indexer(fingerprints)
    n_columns = max(1, len(features))
    flat_indices, counts = np.unique(
        (rows * n_columns + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_indices, n_columns)
    term_frequencies = counts * _TYPICAL_WORDS / (n_words[rows] + _TYPICAL_WORDS / 2)
    return _SparseMatrix(rows, columns, np.log1p(term_frequencies), len(batch))


def _select_features(
    examples: DataFrame, toxic_rate: float, max_features: int
) -> tuple[pd.Index, np.ndarray]:
    """Return the features most associated with the toxic class, and scales that grow with their G statistic."""

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for is_toxic in (False, True):
                for texts in slice_texts(
                    batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
                ):
                    rows, fingerprints, _ = _extract_feature_occurrences(texts)
                    is_first = (
                        ~pd.Series(combine_fingerprints(rows, fingerprints))
                        .duplicated()
                        .to_numpy()
                    )
                    features, counts = np.unique(
                        fingerprints[is_first], return_counts=True
                    )
                    yield {
                        "feature": features,
                        "toxic": counts * is_toxic,
                        "clean": counts * (not is_toxic),
                    }

    counts_df = map_batches(
        examples.select("text", "toxic"),
        count_doc_frequencies,
        "feature long, toxic long, clean long",
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    n_toxic, n_clean = col("toxic"), col("clean")
    class_stats = ((n_toxic, toxic_rate), (n_clean, 1 - toxic_rate))
    g_statistic = 2 * sum(
        observed * log(greatest(observed, lit(1)) / ((n_toxic + n_clean) * prior))
        for observed, prior in class_stats
    )
    log_ratio = log((n_toxic / toxic_rate + 1) / (n_clean / (1 - toxic_rate) + 1))
    significant_df = totals_df.where(
        (n_toxic >= 2) & (log_ratio > 0) & (g_statistic >= _MIN_EVIDENCE)
    )
    top_df = significant_df.orderBy(g_statistic.desc(), "feature").limit(max_features)
    table = top_df.select(
        "feature", (log_ratio * sqrt(g_statistic / _MIN_EVIDENCE)).alias("scale")
    ).toArrow()
    return pd.Index(table["feature"].to_numpy()), table["scale"].to_numpy()


def _generate_counterfactuals(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Sample distinct (original, swapped) sentence pairs, returning each ``pair`` and its sampling hash ``draw``."""
    swap = partial(_swap_identities, groups=config.identity_terms)
    pairs_df = map_batches(
        examples.select("text"), swap, "pair array<string>"
    ).distinct()
    return sample_by_lowest_hash(
        pairs_df.withColumn("draw", xxhash64("pair")),
        col("draw"),
        config.counterfactuals,
    )


def _swap_identities(
    batches: Iterator[pa.RecordBatch], groups: Sequence[Sequence[str]]
) -> Iterator[dict]:
    """Yield sentence pairs, replacing each identity term once with the next in its group and once with the neutral word."""
    to_next = {
        term: group[(i + 1) % (len(group) - 1)]
        for group in groups
        for i, term in enumerate(group[:-1])
    }
    to_neutral = {term: group[-1] for group in groups for term in group[:-1]}
    term_regex = re.compile(rf"\b(?:{'|'.join(map(re.escape, to_next))})\b")
    for batch in batches if to_next else ():
        texts = pc.utf8_lower(batch["text"])
        for text in texts.filter(
            pc.match_substring_regex(texts, term_regex.pattern)
        ).to_pylist():
            sentences = [
                sentence
                for sentence in _SENTENCE_PATTERN.findall(text)
                if term_regex.search(sentence)
            ]
            swaps = (lambda match: to_next[match[0]]), (
                lambda match: to_neutral[match[0]]
            )
            yield {
                "pair": [
                    [sentence, term_regex.sub(swap, sentence)]
                    for sentence in sentences
                    for swap in swaps
                ]
            }


def _fit(
    feature_matrix: _SparseMatrix,
    labels: np.ndarray,
    pair_diffs: _SparseMatrix,
    scales: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, float]:
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = feature_matrix.times(weights * scales) + bias
        logit_diffs = pair_diffs.times(weights * scales)
        errors = sample_weights * (_sigmoid(logits) - labels)
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        penalty = (
            config.fairness * logit_diffs @ logit_diffs
            + config.ridge * weights @ weights
        )
        gradient = feature_matrix.transposed_times(errors, len(scales))
        gradient = gradient + pair_diffs.transposed_times(
            2 * config.fairness * logit_diffs, len(scales)
        )
        return loss + penalty, np.append(
            gradient * scales + 2 * config.ridge * weights, errors.sum()
        )

    solution = minimize(objective, np.zeros(len(scales) + 1), tolerance=1e-7)
    return solution[:-1] * scales, float(solution[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
