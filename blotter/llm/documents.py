"""Row keys for joining per-document results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64


def row_key() -> Column:
    """Build a join key that distinguishes rows with duplicate or null ids by text. Keys sort by id, nulls last."""
    doc_id = col("doc_id")
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id,
        xxhash64(col("text").cast("string")).alias("text_hash"),
    )
    return struct(*fields).alias("key")


def with_row_key(documents: DataFrame) -> DataFrame:
    """Return each row's ``key``, with the original columns nested in a ``document`` struct to avoid name collisions."""
    return documents.select(row_key(), struct("*").alias("document"))
