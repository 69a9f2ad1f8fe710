"""Corpus-wide fingerprint counting with map-side aggregation before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from blotter.llm.batches import map_batches, slice_texts

# A task merges its partial counts at this buffer size, and flushes them if the buffer is still mostly full.
_MAX_BUFFERED_ENTRIES = 1 << 20


def count_keys(
    documents: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return each 64-bit ``key`` that ``extract_keys`` finds in the texts, with its exact ``count``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for texts in (
            chunk for batch in batches for chunk in slice_texts(batch["text"])
        ):
            buffer.append(
                np.unique(extract_keys(texts).view(np.int64), return_counts=True)
            )
            if sum(len(keys) for keys, _ in buffer) >= _MAX_BUFFERED_ENTRIES:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0][0]) >= 0.75 * _MAX_BUFFERED_ENTRIES:
                    yield dict(zip(("key", "count"), buffer.pop()))
        if buffer:
            yield dict(zip(("key", "count"), _merge_counts(buffer)))

    counts_df = map_batches(
        documents.select(col("text").cast("string")),
        count_partition,
        "key long, count long",
    )
    return counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def select_most_frequent(counts_df: DataFrame, max_keys: int) -> DataFrame:
    """Return at most ``max_keys`` of the most frequent keys.

    The cutoff comes from a histogram, because a top-k would gather every task's top rows on a single node.
    """
    count_bucket = floor(4 * log2("count"))
    histogram = sorted(counts_df.groupBy(count_bucket).count().collect(), reverse=True)
    cumulative = zip(histogram, accumulate(num_keys for _, num_keys in histogram))
    return counts_df.filter(
        count_bucket
        > next((bucket for (bucket, _), total in cumulative if total > max_keys), -1)
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    keys, is_first = keys[order], np.ones(len(keys), bool)
    is_first[1:] = keys[1:] != keys[:-1]
    return keys[is_first], np.add.reduceat(counts[order], np.flatnonzero(is_first))
