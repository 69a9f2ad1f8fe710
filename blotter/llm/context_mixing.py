"""A bit-level language model based on logistic context mixing (Mahoney, 2005).

1. An exact count table records the zeros and ones observed after each context of 0 to 5 bytes. An additional
   match context adapts to the current document: the byte that followed the previous occurrence of the last two words.
2. A mixer computes a weighted sum of the predicted logits. Its weights are learned online and *gated*: there is one
   weight set per combination of bit position, observation count of the longest contexts and match strength.
3. An adaptive probability map (APM), trained alongside the mixer, refines the result.

Counts are additive, so they cover the whole corpus regardless of row order. A *gram* is a byte together with its
contexts, and it determines all eight bit predictions. One mixer per shard is therefore trained on distinct grams
weighted by frequency, and the mixers are averaged. The model is then frozen, so scores do not depend on
partitioning or on previously scored documents.

The count table grows with the corpus. A small table is broadcast to the executors. A larger one remains a Spark
table and is joined to the distinct grams. Both strategies produce the same scores.

Text is modelled as a sequence of words, with A-Z lowercased and a space after each word, followed by an end marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from blotter.llm.batches import (
    concat_batches,
    to_list_array,
    map_batches,
    map_groups,
    apply_text_udf,
)
from blotter.llm.bit_counts import BitCounts, lookup_event_counts, unpack_counts
from blotter.llm.tallies import select_most_frequent, count_keys
from blotter.llm.text import (
    LINE_FEED,
    SPACES,
    Texts,
    Tokens,
    combine_fingerprints,
    sliding_uint64_view,
    mix,
    lengths_to_offsets,
    concat_ranges,
)
from blotter.operators.skew import join_saved
from blotter.sources.scratch import MaterializedFrame, save

TABLE_BITS = 23
SHARD_GRAMS = 200_000
COMMON_GRAMS = 1 << 21

# Gram layout, least significant byte first: five context bytes, next byte, match-predicted byte, match strength.
_MAX_ORDER = 5
_NEXT, _MATCHED, _STRENGTH = (
    np.uint64(8 * byte_index) for byte_index in range(_MAX_ORDER, 8)
)
_CONTEXT_MASKS = np.array(
    [*(256**order - 1 for order in range(_MAX_ORDER + 1)), 256**2 - 1]
)
_CONTEXT_SHIFTS = np.array(
    [*(8 * (_MAX_ORDER - order) for order in range(_MAX_ORDER + 1)), int(_MATCHED)]
)
_CONTEXTS = np.arange(len(_CONTEXT_MASKS))
_MATCH_STRENGTHS = 4

_COUNT_PRIOR = np.float32(0.05)
_EVIDENCE_LEVELS = 12
_NUM_GATES = 8 * _EVIDENCE_LEVELS * (_EVIDENCE_LEVELS + _MATCH_STRENGTHS)
_LOGIT_LIMIT = 15

_LEARNING_RATE = 0.08
_TRAINING_BATCH_SIZE = 512
_SCORING_BATCH_SIZE = 1 << 12
_CACHE_BITS = 21


@dataclass(frozen=True)
class Mixer:
    """Gated predictor ``weights`` and the APM correction (``refinement``) for each integer logit and bit position."""

    weights: np.ndarray
    refinement: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        weights = np.full((len(_CONTEXTS), _NUM_GATES), 1 / len(_CONTEXTS), np.float32)
        return cls(weights, np.zeros(8 * (2 * _LOGIT_LIMIT + 2), np.float32))

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return np.clip(
            (inputs * self.weights.take(gates, axis=1)).sum(axis=0),
            -_LOGIT_LIMIT,
            _LOGIT_LIMIT,
        )

    def refine(
        self, mixed_logits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the APM and return the refined logits, lower bin indices and interpolation fractions."""
        fractions, lower_bins = np.modf(mixed_logits + _LOGIT_LIMIT)
        indices = lower_bins.astype(np.intp) + np.arange(8)[:, None] * (
            len(self.refinement) // 8
        )
        correction = (1 - fractions) * self.refinement[
            indices
        ] + fractions * self.refinement[indices + 1]
        return mixed_logits + correction, indices, fractions

    def price(self, grams: np.ndarray, bit_counts: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's next byte, given the bit counts for its contexts."""
        inputs, gates, targets = _compute_predictions(grams, bit_counts)
        logits, _, _ = self.refine(self.mix(inputs, gates))
        return np.log2(1 + np.exp(np.where(targets, -logits, logits))).sum(axis=0)


@dataclass(frozen=True)
class ContextModel:
    """A fitted model whose next-byte counts are either broadcast or stored in a table.

    The methods of this class require the broadcast ``counts``. A model that is too large to broadcast uses the
    ``events`` table instead. ``with_code_lengths`` supports both.
    """

    events: MaterializedFrame | None
    counts: Broadcast | None
    mixer: Mixer

    def code_lengths(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return the code length (``bits``) and number of encoded bytes (``n_bytes``) for each text."""
        grams, lengths = extract_grams(texts)
        slots = (
            (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _CACHE_BITS)
        ).view(np.int64)
        cached_grams, cached_bits = self._memo
        bits = cached_bits.take(slots)
        misses = np.flatnonzero(cached_grams.take(slots) != grams)
        new_grams, first, inverse = np.unique(
            grams[misses], return_index=True, return_inverse=True
        )
        new_bits = np.concatenate(
            [
                self.price(batch)
                for batch in np.array_split(
                    new_grams, 1 + len(new_grams) // _SCORING_BATCH_SIZE
                )
            ]
        )
        (
            bits[misses],
            cached_grams[slots[misses[first]]],
            cached_bits[slots[misses[first]]],
        ) = (new_bits[inverse], new_grams, new_bits)
        return {
            "bits": np.add.reduceat(
                bits.astype(np.float64), lengths_to_offsets(lengths)[:-1]
            ),
            "n_bytes": lengths,
        }

    def price(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's next byte."""
        return self.mixer.price(grams, self.counts.value.seen(_events(grams)))

    @cached_property
    def _memo(self) -> tuple[np.ndarray, np.ndarray]:
        """Per-task cache of recently scored grams and their code lengths."""
        return np.full(1 << _CACHE_BITS, np.iinfo(np.uint64).max), np.zeros(
            1 << _CACHE_BITS, np.float32
        )


def fit_context_model(
    documents: DataFrame, table_bits: int = TABLE_BITS, shard_grams: int = SHARD_GRAMS
) -> ContextModel:
    """Fit the model on the full text of every document.

    Null text is treated as empty, and duplicate rows are counted each time. An empty DataFrame gives a model that
    predicts every bit with probability 0.5.

    Counts are broadcast, at 16 bytes each, if there are at most ``2 ** table_bits`` distinct (context, next byte)
    pairs. Otherwise all lookups use joins. ``table_bits`` does not affect scores.
    """
    with ExitStack() as stack:
        gram_counts = stack.enter_context(save(_count_grams(documents)))
        events, counts = (
            save(
                _explode_events(gram_counts.rows)
                .groupBy("event")
                .agg(F.sum("count").alias("count"))
            ),
            None,
        )
        if events.count <= 1 << table_bits:
            with events:
                events, counts = None, _broadcast_counts(events.rows)
        n_shards = max(1, ceil(gram_counts.count / shard_grams))
        training_df = (
            _with_context_counts(gram_counts.rows, events, stack)
            if events
            else gram_counts.rows
        )
        sharded_df = training_df.withColumn(
            "shard", pmod(xxhash64("key"), lit(n_shards))
        )
        params_df = map_groups(
            sharded_df,
            "shard",
            partial(_learn, counts=counts),
            "at long, value double, evidence double",
        )
        weighted_mean = F.sum(col("value") * col("evidence")) / F.sum("evidence")
        averaged_params = (
            params_df.groupBy("at").agg(weighted_mean.alias("value")).toArrow()
        )
    initial_mixer = Mixer.untrained()
    params = np.concatenate([initial_mixer.weights.ravel(), initial_mixer.refinement])
    params[averaged_params["at"].to_numpy()] = averaged_params["value"].to_numpy()
    weights, refinement = np.split(params, [initial_mixer.weights.size])
    return ContextModel(
        events, counts, Mixer(weights.reshape(initial_mixer.weights.shape), refinement)
    )


def with_code_lengths(
    documents: DataFrame, model: ContextModel, max_broadcast_grams: int = COMMON_GRAMS
) -> DataFrame:
    """Add a ``code`` struct column with the ``bits`` and ``n_bytes`` of ``text``.

    Null or empty text is encoded as just the end marker.

    A table-backed model scores the distinct grams with a join. Code lengths for up to ``max_broadcast_grams`` of the
    most frequent grams are broadcast to avoid join skew. The rest are joined back to the documents.
    """
    spark = documents.sparkSession
    if not model.events:
        return documents.withColumn(
            "code",
            apply_text_udf(spark, model.code_lengths, "bits double, n_bytes long"),
        )
    gram_bits_df = _compute_gram_code_lengths(documents, model.events, model.mixer)
    frequent_grams = (
        select_most_frequent(gram_bits_df, max_broadcast_grams)
        .select("key", "bits")
        .toArrow()
    )
    broadcast_lookup = spark.sparkContext.broadcast(
        (pd.Index(frequent_grams["key"].to_numpy()), frequent_grams["bits"].to_numpy())
    )

    def score_frequent_grams(texts: pa.Array) -> dict:
        (grams, lengths), (keys, code_lengths) = (
            extract_grams(texts),
            broadcast_lookup.value,
        )
        indices = keys.get_indexer(grams.view(np.int64))
        offsets = lengths_to_offsets(lengths)
        bits = np.zeros(len(grams))
        bits[indices >= 0], missing = code_lengths[
            indices[indices >= 0]
        ], np.flatnonzero(indices < 0)
        rare_grams = to_list_array(
            grams[missing].view(np.int64), np.searchsorted(missing, offsets)
        )
        return {
            "bits": np.add.reduceat(bits, offsets[:-1]),
            "n_bytes": lengths,
            "rare": rare_grams,
        }

    partial_score = apply_text_udf(
        spark, score_frequent_grams, "bits double, n_bytes long, rare array<long>"
    ).alias("found")
    row_id = monotonically_increasing_id().alias("row")
    partial_df = save(
        documents.select(row_id, struct("*").alias("document"), partial_score)
    ).rows
    rare_df = join_saved(
        partial_df.select("row", explode("found.rare").alias("key")),
        gram_bits_df,
        ["key"],
        "row",
    )
    scored_df = partial_df.join(
        rare_df.groupBy("row").agg(F.sum("bits").alias("rare_bits")), "row", "left"
    )
    code = expr(
        "struct(found.bits + coalesce(rare_bits, 0) AS bits, found.n_bytes AS n_bytes)"
    )
    return scored_df.select(
        col("document").withField("code", code).alias("document")
    ).select("document.*")


def score_by_context_mixing(documents: DataFrame, model: ContextModel) -> DataFrame:
    """Return ``doc_id``, ``bits``, ``n_bytes`` and ``bits_per_byte`` for the full text of each document.

    Duplicate and null IDs are allowed.
    """
    scored_df = with_code_lengths(documents.select("doc_id", "text"), model)
    return scored_df.select(
        "doc_id",
        "code.*",
        (col("code.bits") / col("code.n_bytes")).alias("bits_per_byte"),
    )


def extract_grams(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one gram per modelled byte, and the number of grams in each text.

    The end marker is a line feed, which cannot occur in a word. Five line feeds pad the context of a text's first byte.
    """
    texts = Texts(batch, lower_case=True)
    in_word = ~SPACES.take(texts.data)
    keep_mask = in_word | np.roll(in_word, 1)
    offsets = lengths_to_offsets(texts.count(keep_mask))
    normalized = np.where(in_word, texts.data, np.uint8(ord(" ")))[keep_mask]
    grams = sliding_uint64_view(
        np.insert(normalized, np.repeat(offsets, _MAX_ORDER), LINE_FEED)
    )[: -_MAX_ORDER - 1]
    padding = (offsets[1:] + _MAX_ORDER * np.arange(len(texts)))[:, None] + np.arange(
        1, _MAX_ORDER
    )
    grams = np.delete(grams & np.uint64(256 ** (_MAX_ORDER + 1) - 1), padding.ravel())
    _mark_matches(grams, texts.words().ended())
    return grams, np.diff(offsets) + 1


def _mark_matches(grams: np.ndarray, tokens: Tokens) -> None:
    """Write match predictions and strengths into ``grams`` in place.

    When a word bigram repeats, predict the word that last followed it, up to and including the first mismatched byte.
    Match strength increases after the first correct byte, and when the match continues from the preceding word.
    """
    next_tokens = tokens.ngram_starts(3) + 2
    bigram_hashes = combine_fingerprints(
        combine_fingerprints(tokens.rows[next_tokens], tokens.prints[next_tokens - 2]),
        tokens.prints[next_tokens - 1],
    )
    order = np.argsort(bigram_hashes, kind="stable")
    repeats = np.flatnonzero(np.diff(bigram_hashes[order]) == 0)
    previous = next_tokens[order[repeats]]
    current = next_tokens[order[repeats + 1]]

    data = _next_bytes(grams)
    word_starts = np.concatenate([[0], 1 + np.flatnonzero(SPACES.take(data))])
    lengths = np.diff(word_starts)[current]
    positions = concat_ranges(word_starts[current], lengths)
    predicted = data[concat_ranges(word_starts[previous], lengths)]
    mismatches = lengths_to_offsets(predicted != data[positions])[:-1]
    match_starts = np.repeat(lengths_to_offsets(lengths)[:-1], lengths)
    is_continuation = np.repeat(
        tokens.prints[previous - 3] == tokens.prints[current - 3], lengths
    )
    strength = (
        1 + (np.arange(len(positions)) > match_starts) + 2 * is_continuation
    ).astype(np.uint64)
    grams[positions] |= (mismatches == mismatches[match_starts]) * (
        predicted.astype(np.uint64) << _MATCHED | strength << _STRENGTH
    )


def _next_bytes(grams: np.ndarray) -> np.ndarray:
    return (grams >> _NEXT).astype(np.uint8)


def _events(grams: np.ndarray) -> np.ndarray:
    """Pack one event per gram and context, most significant byte first: 1-based context ID, context bytes, next byte."""
    contexts = (grams.view(np.int64)[:, None] >> _CONTEXT_SHIFTS) & _CONTEXT_MASKS | (
        _CONTEXTS + 1
    ) << 8 * _MAX_ORDER
    return contexts << 8 | _next_bytes(grams)[:, None]


def _compute_predictions(
    grams: np.ndarray, bit_counts: np.ndarray, unseen: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-context logits, gate index and target for each bit of each gram's next byte.

    Setting ``unseen`` subtracts one occurrence of the gram from the counts (leave-one-out). Without it, the mixer
    would overfit to contexts whose only observation is the training example itself.
    """
    targets = np.unpackbits(_next_bytes(grams)[None], axis=0).astype(bool)
    zeros, ones = np.ascontiguousarray(bit_counts.transpose(3, 1, 2, 0))
    if unseen:
        zeros = np.maximum(zeros - ~targets, 0)
        ones = np.maximum(ones - targets, 0)
    inputs = np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR))
    totals = zeros + ones
    lower_order_level, max_order_level = np.minimum(
        np.frexp(totals[_MAX_ORDER - 1 : _MAX_ORDER + 1])[1], _EVIDENCE_LEVELS - 1
    )
    strength = (grams >> _STRENGTH).astype(np.intp)
    support = np.where(strength > 0, _EVIDENCE_LEVELS - 1 + strength, lower_order_level)
    return (
        inputs,
        8 * (support * _EVIDENCE_LEVELS + max_order_level) + np.arange(8)[:, None],
        targets,
    )


def _count_grams(documents: DataFrame) -> DataFrame:
    return count_keys(documents, lambda texts: extract_grams(texts)[0])


def _explode_events(grams_df: DataFrame) -> DataFrame:
    """Explode each gram into one row per context, with columns ``key``, ``count`` and ``event``."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for events in _events(batch["key"].to_numpy().view(np.uint64)).T:
                yield {"key": batch["key"], "count": batch["count"], "event": events}

    return map_batches(grams_df, explode_batches, "key long, count long, event long")


def _broadcast_counts(events_df: DataFrame) -> Broadcast:
    table = events_df.toArrow()
    return events_df.sparkSession.sparkContext.broadcast(
        BitCounts(table["event"].to_numpy(), table["count"].to_numpy())
    )


def _with_context_counts(
    grams_df: DataFrame, events: MaterializedFrame, stack: ExitStack
) -> DataFrame:
    """Return each gram's ``key``, ``count`` and serialized bit counts (``seen``), concatenated in context order."""
    gram_events_df = _explode_events(grams_df)
    with save(gram_events_df.select("event").distinct()) as query_events:
        bit_counts_df = stack.enter_context(
            save(lookup_event_counts(query_events, events))
        ).rows
    joined_df = join_saved(gram_events_df, bit_counts_df, ["event"], "key")
    grouped_df = joined_df.groupBy("key", "count").agg(
        expr("sort_array(collect_list(struct(event, seen))) AS parts")
    )
    return grouped_df.select(
        "key",
        "count",
        concat(*(expr(f"parts[{i}].seen") for i in _CONTEXTS)).alias("seen"),
    )


def _compute_gram_code_lengths(
    documents: DataFrame, events: MaterializedFrame, mixer: Mixer
) -> DataFrame:
    """Return a materialized table of the documents' distinct grams: ``key``, ``count`` and ``bits`` per occurrence."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            keys = batch["key"].to_numpy().view(np.uint64)
            bit_counts = unpack_counts(batch["seen"].to_pylist(), len(_CONTEXTS))
            yield {
                "key": batch["key"],
                "count": batch["count"],
                "bits": mixer.price(keys, bit_counts),
            }

    with ExitStack() as stack:
        grams_df = stack.enter_context(save(_count_grams(documents))).rows
        return save(
            map_batches(
                _with_context_counts(grams_df, events, stack),
                score_batches,
                "key long, count long, bits float",
            )
        ).rows


def _learn(batches: Iterator[pa.RecordBatch], counts: Broadcast | None) -> dict:
    """Train the mixer and APM on one shard, processing its grams in hash-ordered mini-batches."""
    shard = concat_batches(batches)
    mixer = Mixer.untrained()
    grams = shard["key"].view(np.uint64)
    order = np.argsort(mix(shard["key"]))
    weight_optimizer = _AdaGradOptimizer(mixer.weights)
    apm_optimizer = _AdaGradOptimizer(mixer.refinement)
    for minibatch in np.array_split(order, ceil(len(order) / _TRAINING_BATCH_SIZE)):
        bit_counts = (
            counts.value.seen(_events(grams[minibatch]))
            if counts
            else unpack_counts(shard["seen"][minibatch], len(_CONTEXTS))
        )
        inputs, gates, targets = _compute_predictions(
            grams[minibatch], bit_counts, unseen=True
        )
        mixed_logits, sample_weights = (
            mixer.mix(inputs, gates),
            shard["count"][minibatch],
        )
        refined_logits, indices, fractions = mixer.refine(mixed_logits)
        mixed_error, refined_error = (
            1 / (1 + np.exp(-logits)) - targets
            for logits in (mixed_logits, refined_logits)
        )
        weight_optimizer.update(
            gates + _NUM_GATES * np.reshape(_CONTEXTS, (-1, 1, 1)),
            mixed_error * inputs,
            sample_weights,
        )
        bin_indices = np.stack([indices, indices + 1])
        bin_weights = np.stack([1 - fractions, fractions])
        apm_optimizer.update(bin_indices, refined_error * bin_weights, sample_weights)
    params = np.concatenate([weight_optimizer.values, apm_optimizer.values])
    evidence = np.concatenate([weight_optimizer.evidence, apm_optimizer.evidence])
    updated_indices = np.flatnonzero(evidence)
    return {
        "at": updated_indices,
        "value": params[updated_indices].astype(np.float64),
        "evidence": evidence[updated_indices],
    }


class _AdaGradOptimizer:
    """In-place AdaGrad optimizer. ``evidence`` tracks the number of training bits observed by each parameter."""

    def __init__(self, values: np.ndarray):
        self.values = values.reshape(-1)
        self.evidence = np.zeros(values.size)
        self._squares = np.ones(values.size)

    def update(
        self,
        indices: np.ndarray,
        sample_gradients: np.ndarray,
        sample_weights: np.ndarray,
    ) -> None:
        gradient = np.bincount(
            indices.ravel(),
            (sample_gradients * sample_weights).ravel(),
            self.values.size,
        )
        observation_counts = np.broadcast_to(sample_weights, indices.shape)
        self.evidence += np.bincount(
            indices.ravel(), observation_counts.ravel(), self.values.size
        )
        self._squares += gradient**2
        self.values -= _LEARNING_RATE * gradient / np.sqrt(self._squares)
