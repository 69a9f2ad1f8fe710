"""Compute exact distinct counts for multiple grouping sets at once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import grouping_id

from blotter.functions.aggregates import set_fingerprint


def subtotals(
    df: DataFrame,
    dimensions: Sequence[str],
    grouping_sets: Sequence[Sequence[str]],
    entity_col: str,
    counts: Mapping[str, Column],
) -> DataFrame:
    """Compute additive ``counts`` and the number of distinct ``entities`` for each grouping set.

    ``count_distinct`` would shuffle every entity once per grouping set. However, entities that occur in the
    same set of finest-grain cells contribute equally to every distinct count. They are merged into weighted
    patterns, whose number plateaus as the data grows, and only those are expanded. ``grouping_id`` follows
    Spark's convention: one bit per dimension, set when that dimension is rolled up.
    """
    by_entity = df.groupBy(entity_col, *dimensions).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    sums = [F.sum(name).alias(name) for name in counts]

    # After aggregation an entity has at most one row per cell, regardless of its input record count.
    fingerprint = set_fingerprint(*dimensions, over=Window.partitionBy(entity_col))
    patterns = (
        by_entity.withColumn("pattern", fingerprint)
        .groupBy("pattern.high", "pattern.low", *dimensions)
        .agg(*sums, F.count("*").alias("entities"))
    )
    expanded = patterns.groupingSets(
        [["high", "low", *grouping_set] for grouping_set in grouping_sets],
        "high",
        "low",
        *dimensions,
    ).agg(
        grouping_id().alias("grouping_id"), *sums, F.max("entities").alias("entities")
    )
    return expanded.groupBy("grouping_id", *dimensions).agg(
        *sums, F.sum("entities").alias("entities")
    )
