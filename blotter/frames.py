"""DataFrame helpers for literals, unions, and size-aware broadcasting and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    is_valid_utf8,
    lit,
    nullif,
    split,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from blotter import settings

# Typical size of a Parquet row group, which cannot be split across tasks.
_SPLIT_SIZE_BYTES = 128 * 1024 * 1024

# Delimiter and null marker for string columns packed into one value for a shuffle.
_SEPARATOR, _NULL = "\x00", "\x01"


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so its size is known and no Python worker is needed."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def numeric_array_literal(values: Iterable[float]) -> Column:
    """Build an array literal from one string via constant folding. ``lit`` would make a JVM call per value."""
    return array_remove(split(lit(",".join(map(repr, values))), ","), "").cast(
        "array<double>"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, usually an overestimate after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the broadcast threshold."""
    return estimate_size_bytes(df) <= settings.broadcast_bytes(df.sparkSession)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is within the threshold; larger ones fall back to a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores if the scan is too small to split, to parallelize expensive per-row work."""
    if estimate_size_bytes(df) > _SPLIT_SIZE_BYTES:
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def repartition_compactly(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Apply ``repartition(num_partitions, *keys)`` with a smaller shuffle for rows with many short strings.

    Per-column shuffle overhead exceeds the size of a short string, so non-key string columns are packed into one.
    Rows whose strings would not round-trip through concatenation and splitting use an array instead.
    """
    aliases = [f"_{index}" for index in range(len(df.columns))]
    key_cols = [aliases[df.columns.index(key)] for key in keys]
    string_cols = [
        name
        for name, field in zip(aliases, df.schema)
        if field.dataType == StringType() and name not in key_cols
    ]
    if len(string_cols) < 2:
        return df.repartition(num_partitions, *keys)
    content = concat_ws(" ", *string_cols)
    is_packable = (
        is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL)
    )
    packed = concat_ws(
        _SEPARATOR, *(coalesce(name, lit(_NULL)) for name in string_cols)
    )
    encodings = {
        "_joined": when(col("_splits"), packed),
        "_apart": when(~col("_splits"), array(*string_cols)),
    }
    packed_df = (
        df.toDF(*aliases)
        .withColumn("_splits", is_packable)
        .withColumns(encodings)
        .drop("_splits", *string_cols)
    )
    shuffled_df = packed_df.repartition(num_partitions, *key_cols).withColumn(
        "_parts", split("_joined", _SEPARATOR)
    )
    unpacked_cols = {
        name: coalesce(nullif(col("_parts")[index], lit(_NULL)), col("_apart")[index])
        for index, name in enumerate(string_cols)
    }
    return shuffled_df.withColumns(unpacked_cols).select(*aliases).toDF(*df.columns)
