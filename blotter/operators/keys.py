"""Deduplicate and match rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from blotter.frames import is_broadcastable, repartition_compactly
from blotter.operators.skew import SkewedGroups


def keep_first(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Keep the first row for each key in the given order, unlike ``dropDuplicates``, which keeps an arbitrary one.

    Spark plans this as a window group limit applied before the shuffle, so a heavily
    duplicated key shuffles only one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")


def keep_first_in_buckets(
    df: DataFrame, num_buckets: int, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Apply ``keep_first`` and partition like ``repartition(num_buckets, *keys)`` in the same shuffle.

    Hot keys are deduplicated beforehand so that they do not skew their bucket.
    """
    if skew := SkewedGroups(df, keys):
        df = df.filter(~skew.is_hot()).unionByName(
            keep_first(df.filter(skew.is_hot()), keys, *order_by)
        )
    return keep_first(repartition_compactly(df, num_buckets, *keys), keys, *order_by)


def prefilter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large table before joining it to a materialized batch.

    If the batch is small, a broadcast semi join filters the table during the scan, so the later join
    shuffles only matching rows. Otherwise the table is returned unchanged.
    """
    if not is_broadcastable(batch_df):
        return stored_df
    return stored_df.join(broadcast(batch_df.select(*keys)), list(keys), "left_semi")


def find_new_rows(
    batch_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a materialized batch whose keys are not yet in the stored table."""
    return batch_df.join(
        prefilter_by_batch_keys(stored_df.select(*keys), batch_df, keys),
        list(keys),
        "left_anti",
    )
