"""Helpers for running NumPy code over a text column in size-limited slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from blotter.sources.filesystem import TemporaryFolder
from blotter.sources.scratch import get_checkpoint_dir

ColumnMapping = Mapping[str, Any]

# Target bytes of text per slice. Intermediate arrays are tens of times larger. Longer texts are never split.
SLICE_BYTES = 1 << 20

# Spark's default allows Arrow batches of up to 64 MiB, and the JVM and Python each hold several copies.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * SLICE_BYTES

_ARCHIVE_NAME = "blotter.zip"
_archive_lock = Lock()


def apply_text_udf(
    spark: SparkSession, compute: Callable[[pa.Array], ColumnMapping], schema: str
) -> Column:
    """Apply ``compute`` to slices of ``text`` and return a struct column. It must produce one row per input text."""
    _configure_executors(spark)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _to_record_batch(compute(chunk), arrow_schema).to_struct_array()
                for chunk in slice_texts(texts)
            ]
        )

    return arrow_udf(process_batch, schema)(col("text").cast("string"))


def map_batches(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnMapping]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to values."""
    _configure_executors(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return rows.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        schema,
    )


def map_groups(
    rows: DataFrame,
    key: str,
    compute: Callable[[Iterator[pa.RecordBatch]], ColumnMapping],
    schema: str,
) -> DataFrame:
    """Run ``applyInArrow`` with a function that iterates over a group's batches and returns a column mapping."""
    _configure_executors(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _to_record_batch(compute(batches), arrow_schema)

    return rows.groupBy(key).applyInArrow(process_group, schema)


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a text array at row boundaries into slices of about ``SLICE_BYTES``."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    split_indices = 1 + np.flatnonzero(np.diff(end_offsets // SLICE_BYTES))
    return (
        texts[start:end] for start, end in pairwise([0, *split_indices, len(texts)])
    )


def concat_batches(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Concatenate record batches into one NumPy array per column."""
    table = pa.Table.from_batches(batches)
    return {name: table[name].to_numpy() for name in table.column_names}


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _configure_executors(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset, and ship this library to executors in case only the driver has it."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    with _archive_lock:
        if not any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "code")
            temp_dir.create(_ARCHIVE_NAME, _zip_sources())
            spark.sparkContext.addPyFile(temp_dir.uri(_ARCHIVE_NAME))


@lru_cache(maxsize=1)
def _zip_sources() -> bytes:
    package_dir = Path(__file__).resolve().parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()


def _to_record_batch(columns: ColumnMapping, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
