"""An exact word-unigram model, used as the baseline for the context-mixing model.

The vocabulary grows with the corpus, so it stays in a distributed table. A bounded number of the most frequent
words, which would be hot join keys, are broadcast. All other words are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from blotter.llm.batches import to_list_array, apply_text_udf
from blotter.llm.tallies import select_most_frequent, count_keys
from blotter.llm.text import Texts, Tokens
from blotter.operators.skew import join_saved
from blotter.sources.scratch import save

COMMON_WORDS = 1 << 19
PSEUDO_COUNT = 0.5


def score_by_unigrams(
    documents: DataFrame,
    train_df: DataFrame,
    carry: Sequence[Column | str] = ("doc_id",),
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Score each document with a unigram model fitted on ``train_df``.

    Returns the ``carry`` columns, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10 probability
    ``unigram_score``. Tokens are words, with A-Z lower-cased, plus an end-of-text token; a null or empty text
    has only that token. Smoothing adds ``PSEUDO_COUNT`` to every training token and to a single
    out-of-vocabulary token. Rows are scored independently, so ids may be duplicated or null. If ``train_df``
    is empty, every score is 0.
    """
    spark = documents.sparkSession
    vocabulary = save(
        count_keys(train_df, lambda texts: _tokenize(texts).prints),
        tokens=F.sum("count"),
    )
    train_tokens = vocabulary.measures["tokens"] or 0
    common_table = select_most_frequent(vocabulary.rows, common_words).toArrow()
    common_broadcast = spark.sparkContext.broadcast(
        (pd.Index(common_table["key"].to_numpy()), common_table["count"].to_numpy())
    )

    def lookup_common_words(texts: pa.Array) -> dict:
        tokens, (words, counts) = _tokenize(texts), common_broadcast.value
        indices = words.get_indexer(tokens.prints.view(np.int64))
        common, rare = (
            Tokens(tokens.prints[mask], tokens.rows[mask], len(texts))
            for mask in (indices >= 0, indices < 0)
        )
        return {
            "n_tokens": tokens.counts,
            "n_common": common.counts,
            "log_counts": common.sums(
                np.log10(counts[indices[indices >= 0]] + PSEUDO_COUNT)
            ),
            "rare": to_list_array(rare.prints.view(np.int64), rare.offsets),
        }

    lookup_col = apply_text_udf(
        spark,
        lookup_common_words,
        "n_tokens long, n_common long, log_counts double, rare array<long>",
    )
    row_id = monotonically_increasing_id().alias("row")
    partial_df = save(
        documents.select(
            row_id, struct(*carry).alias("carried"), lookup_col.alias("found")
        )
    ).rows
    rare_df = join_saved(
        partial_df.select("row", explode("found.rare").alias("key")),
        vocabulary.rows,
        ["key"],
        "row",
    )
    rare_aggs = count("*").alias("n_rare"), F.sum(
        F.log10(col("count") + PSEUDO_COUNT)
    ).alias("log_rare")
    scored_df = partial_df.join(
        rare_df.groupBy("row").agg(*rare_aggs), "row", "left"
    ).fillna(0, ["n_rare", "log_rare"])

    n_tokens = col("found.n_tokens")
    n_known = col("found.n_common") + col("n_rare")
    log_counts = (
        col("found.log_counts")
        + col("log_rare")
        + (n_tokens - n_known) * log10(PSEUDO_COUNT)
    )
    log_total = log10(train_tokens + PSEUDO_COUNT * (vocabulary.count + 1))
    return scored_df.select(
        "carried.*",
        n_tokens,
        n_known.alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (log_counts - n_tokens * log_total).alias("unigram_score"),
    )


def _tokenize(texts: pa.Array) -> Tokens:
    return Texts(texts, lower_case=True).words().ended()
