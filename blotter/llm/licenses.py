"""Detect license notices by classifying each paragraph and verifying it against the predicted family's templates.

The classifier is a multinomial logistic regression on the templates' unigrams and bigrams. Positive examples
are templates augmented with word dropout and corpus text. Corpus paragraphs and hard negatives form the
*unknown* class. The temperature and the bias of that class are calibrated on held-out examples.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, left, lit, xxhash64

from blotter.llm.batches import apply_text_udf
from blotter.llm.license_notices import HARD_NEGATIVES, OTHER_NOTICES, TEMPLATES
from blotter.llm.sampling import sample_by_lowest_hash
from blotter.llm.text import LINE_FEED, Texts, Tokens, byte_class
from blotter.minimize import minimize

UNKNOWN = "unknown"
BACKGROUND_PARAGRAPHS = 2000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7

_EXAMPLES_PER_FAMILY = 250
_WORD_DROPOUT_RATE = 0.08
_L2_PENALTY = 0.05

# Truncate background paragraphs, since training needs only short snippets of context for the notices.
_BACKGROUND_CHARS = 600

_PARAGRAPH_TERMINATORS = byte_class(b".!?\n")
_NOTICES_SCHEMA = "notices array<struct<family: string, start: long, end: long, probability: double, similarity: double>>"


@dataclass(frozen=True)
class LicenseModel:
    """License family classifier and the templates used to verify its predictions.

    ``weights`` has one row per feature and one column per family. The last row is the bias, and the last
    column is the unknown class.
    """

    families: tuple[str, ...]
    features: pd.Index
    weights: np.ndarray
    templates: tuple[tuple[frozenset[int], ...], ...]

    def classify(self, paragraphs: Tokens) -> np.ndarray:
        """Return the probability of each license family for each paragraph."""
        return _softmax(
            _compute_logits(
                *_extract_binary_features(paragraphs, self.features),
                paragraphs.n_rows,
                self.weights,
            )
        )

    def similarity(self, bigrams: set[int], family: int) -> float:
        """Return the highest fraction of any ``family`` template's bigrams contained in ``bigrams``."""
        return max(
            len(template & bigrams) / len(template)
            for template in self.templates[family]
        )


def fit_license_model(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    background_paragraphs: int = BACKGROUND_PARAGRAPHS,
) -> LicenseModel:
    """Train a classifier for the license families in ``templates``, using corpus text as negative examples.

    Each template must have at least two words. Up to ``background_paragraphs`` paragraphs are sampled by hash
    and collected as examples of the unknown class, excluding any that resemble a template. If the corpus is
    empty, that class is trained on the built-in negatives only.
    """
    template_tokens = [_tokenize_paragraphs(texts) for texts in templates.values()]
    template_bigrams = tuple(
        tuple(map(frozenset, _extract_bigram_sets(paragraphs)))
        for paragraphs in template_tokens
    )
    ngram_hashes = [
        paragraphs.ngrams(size).prints
        for paragraphs in template_tokens
        for size in (1, 2)
    ]
    features = pd.Index(np.unique(np.concatenate(ngram_hashes)))
    untrained_model = LicenseModel(
        (*templates, UNKNOWN), features, np.zeros(0), template_bigrams
    )

    sampled = _sample_paragraphs(documents, background_paragraphs)
    background = [
        text
        for text, bigrams in zip(
            sampled, _extract_bigram_sets(_tokenize_paragraphs(sampled))
        )
        if all(
            untrained_model.similarity(bigrams, family) < MIN_SIMILARITY
            for family in range(len(templates))
        )
    ]
    train_set, calibration_set = (
        zip(*_generate_examples(templates, background[split::2], random.Random(split)))
        for split in (0, 1)
    )
    weights = _calibrate(_fit(features, *train_set), features, *calibration_set)
    return LicenseModel(untrained_model.families, features, weights, template_bigrams)


def find_licenses(
    documents: DataFrame,
    model: LicenseModel,
    least_probability: float = MIN_PROBABILITY,
    least_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id`` and the verified license ``notices`` for each row, in order of appearance.

    Each notice has a ``family``, its paragraph's ``start`` and ``end`` offsets in code points, the classifier's
    ``probability`` and its ``similarity`` to a template. A paragraph ends at a blank line or a line that ends
    a sentence. Every paragraph is classified into one family; ties go to the first listed. Null or empty texts
    have no notices. Rows are processed independently, so ids may be duplicated or null.
    """

    def detect_notices(batch: pa.Array) -> dict:
        texts = Texts(batch, lower_case=True)
        notices = [[] for _ in range(len(batch))]
        starts, ends, paragraphs = _split_paragraphs(texts)
        probs = model.classify(paragraphs)
        predictions = probs.argmax(axis=1)
        max_probs = probs.max(axis=1, initial=0)
        continuation_offsets = np.flatnonzero((texts.data & 0xC0) == 0x80)
        for idx in np.flatnonzero(
            (predictions < len(model.templates)) & (max_probs >= least_probability)
        ):
            word_hashes = paragraphs.prints[
                paragraphs.offsets[idx] : paragraphs.offsets[idx + 1]
            ]
            (bigrams,) = _extract_bigram_sets(
                Tokens(word_hashes, np.zeros(len(word_hashes), int), 1)
            )
            if (
                similarity := model.similarity(bigrams, predictions[idx])
            ) >= least_similarity:
                row = np.searchsorted(texts.offsets, starts[idx], "right") - 1
                byte_offsets = np.array([texts.offsets[row], starts[idx], ends[idx]])
                doc_start, start, end = byte_offsets - np.searchsorted(
                    continuation_offsets, byte_offsets
                )
                family = model.families[predictions[idx]]
                notices[row].append(
                    (
                        family,
                        start - doc_start,
                        end - doc_start,
                        max_probs[idx],
                        similarity,
                    )
                )
        return {"notices": notices}

    return documents.select(
        "doc_id",
        apply_text_udf(documents.sparkSession, detect_notices, _NOTICES_SCHEMA)[
            "notices"
        ].alias("notices"),
    )


def _split_paragraphs(texts: Texts) -> tuple[np.ndarray, np.ndarray, Tokens]:
    """Return paragraph start and end byte offsets, and word tokens with one row per paragraph."""
    line_breaks = np.flatnonzero(texts.data == LINE_FEED)
    last_byte_offsets = line_breaks - 1 - (texts.data[line_breaks - 1] == ord("\r"))
    ends = np.union1d(
        line_breaks[_PARAGRAPH_TERMINATORS[texts.data[last_byte_offsets]]],
        texts.offsets[1:] - 1,
    )
    word_starts, word_ends = texts.term_spans()
    rows = np.repeat(
        np.arange(len(ends)), np.diff(np.searchsorted(word_starts, ends), prepend=0)
    )
    words = Tokens(texts.tokens(word_starts, word_ends).prints, rows, len(ends))
    return np.concatenate([[0], ends + 1])[:-1], ends, words


def _tokenize_paragraphs(texts: Sequence[str]) -> Tokens:
    return Texts(pa.array(texts, pa.string()), lower_case=True).terms()


def _extract_bigram_sets(paragraphs: Tokens) -> list[set[int]]:
    bigrams = paragraphs.ngrams(2)
    return [
        set(hashes.tolist())
        for hashes in np.split(bigrams.prints, bigrams.offsets[1:])[:-1]
    ]


def _extract_binary_features(
    paragraphs: Tokens, features: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, column) indices of the nonzero entries in the paragraph-feature matrix."""
    flat_indices = []
    for ngrams in map(paragraphs.ngrams, (1, 2)):
        columns = features.get_indexer(ngrams.prints)
        flat_indices.append((ngrams.rows * len(features) + columns)[columns >= 0])
    return np.divmod(pd.unique(np.concatenate(flat_indices)), len(features))


def _compute_logits(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, weights: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.bincount(rows, coefs[columns], n_rows) + coefs[-1] for coefs in weights.T],
        axis=1,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _log_loss(logits: np.ndarray, labels: Sequence[int]) -> tuple[float, np.ndarray]:
    """Return the cross-entropy loss and its gradient with respect to the logits."""
    logit_grads = _softmax(logits)
    label_indices = (np.arange(len(labels)), np.array(labels))
    loss = -np.log(np.maximum(logit_grads[label_indices], np.finfo(float).tiny)).sum()
    logit_grads[label_indices] -= 1
    return loss, logit_grads


def _sample_paragraphs(documents: DataFrame, max_paragraphs: int) -> list[str]:
    texts = documents.select(
        col("text").cast("string"), xxhash64("doc_id", "text").alias("draw")
    )
    line = expr(
        "split_part(text, '\\n', 1 + int(pmod(draw, 1 + regexp_count(text, '\\n'))))"
    )
    lines = texts.select("draw", left(line, lit(_BACKGROUND_CHARS)))
    return sorted(
        {
            text
            for _, text in sample_by_lowest_hash(
                lines, col("draw"), max_paragraphs
            ).collect()
            if text
        }
    )


def _generate_examples(
    templates: Mapping[str, Sequence[str]], background: list[str], rng: random.Random
) -> Iterator[tuple[str, int]]:
    """Yield (text, label) examples, applying word dropout to notices and prepending context to about half of them."""
    contexts = [*background, *HARD_NEGATIVES]
    for label, notices in enumerate(
        [*templates.values(), OTHER_NOTICES + HARD_NEGATIVES]
    ):
        for _ in range(_EXAMPLES_PER_FAMILY):
            words = rng.choice(notices).split()
            augmented = " ".join(
                word
                for word in words
                if len(words) < 10 or rng.random() >= _WORD_DROPOUT_RATE
            )
            yield (
                f"{rng.choice(contexts)} {augmented}"
                if rng.random() < 0.5
                else augmented
            ), label
    yield from ((text, len(templates)) for text in ["", *background])


def _fit(features: pd.Index, texts: Sequence[str], labels: Sequence[int]) -> np.ndarray:
    rows, columns = _extract_binary_features(_tokenize_paragraphs(texts), features)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _log_loss(
            _compute_logits(rows, columns, len(texts), weights), labels
        )
        weight_grads = [
            np.append(np.bincount(columns, grad[rows], len(features)), grad.sum())
            for grad in logit_grads.T
        ]
        return (
            loss + _L2_PENALTY * np.vdot(weights, weights),
            np.stack(weight_grads, axis=1) + 2 * _L2_PENALTY * weights,
        )

    return minimize(
        objective, np.zeros((len(features) + 1, max(labels) + 1)), tolerance=1e-5
    )


def _calibrate(
    weights: np.ndarray, features: pd.Index, texts: Sequence[str], labels: Sequence[int]
) -> np.ndarray:
    """Calibrate the weights on held-out examples using temperature scaling and a bias shift for the unknown class."""
    logits = _compute_logits(
        *_extract_binary_features(_tokenize_paragraphs(texts), features),
        len(texts),
        weights,
    )
    unknown_one_hot = np.eye(weights.shape[1])[-1]
    initial_params = np.array([1.0, 0.0])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, logit_grads = _log_loss(
            params[0] * logits + params[1] * unknown_one_hot, labels
        )
        delta = params - initial_params
        return (
            loss + delta @ delta,
            np.array([np.vdot(logit_grads, logits), logit_grads[:, -1].sum()])
            + 2 * delta,
        )

    scale, shift = minimize(objective, initial_params)
    calibrated = scale * weights
    calibrated[-1, -1] += shift
    return calibrated
