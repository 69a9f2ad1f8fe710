"""Size-limited sampling of training examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit


def sample_by_lowest_hash(df: DataFrame, hash_col: Column, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest 64-bit ``hash_col`` values, regardless of partitioning.

    A prefilter keeps about twice that many rows, so the sort does not fetch ``max_rows`` from every task.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(1, df.count()))
    return (
        df.filter(hash_col <= lit(2.0**63 * (2 * fraction - 1)))
        .orderBy(hash_col)
        .limit(max_rows)
    )
