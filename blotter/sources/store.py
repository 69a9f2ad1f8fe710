"""The table store: a folder of Parquet tables with atomic multi-table commits."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import partial
from itertools import groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.concurrency import run_concurrently
from blotter.frames import create_literal_df, union_all
from blotter.schemas import STORED_TABLES, TABLE_SCHEMAS
from blotter.sources.commits import CommitLog, Manifest
from blotter.sources.scratch import create_session_folder

FILE, POSITION = "_file", "_position"

# Each partitioned write gets a partition-style folder name so that Spark can read many writes in one scan.
_WRITE_PARTITION_PREFIX = "write="


class Layout(NamedTuple):
    """The columns used to range-partition and sort rows, and the subset used for directory partitioning."""

    order: Sequence[str] = ()
    partition_by: Sequence[str] = ()


class Tables:
    """A snapshot of a folder's tables, taken when it was opened. Read a table with ``tables[name]``."""

    def __init__(self, spark: SparkSession, log: CommitLog, manifest: Manifest):
        self.spark = spark
        self._log = log
        self._manifest = manifest
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    @property
    def state(self) -> dict[str, Any]:
        """Small metadata values that jobs commit along with the tables, such as a watermark."""
        return self._manifest.state

    @property
    def layouts(self) -> dict[str, Layout]:
        """The most recent write layout of each committed table, by table name."""
        return {
            name: Layout(*metadata.get("layout", ()))
            for name, metadata in self._manifest.datasets.items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self._manifest.datasets or self._log.folder.has(
            f"{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.with_files(name).drop(FILE, POSITION)

    def with_files(self, name: str) -> DataFrame:
        """Read a table with each row's file path (``FILE``) and row index (``POSITION``)."""
        return self._scan(name, self._describe(name)["parts"])

    def get(self, name: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with the given schema if it does not exist yet."""
        return self[name] if name in self else create_literal_df(self.spark, [], schema)

    def rows_in(self, name: str, files: Collection[str]) -> DataFrame:
        """Read one or more of a table's files, including the ``FILE`` and ``POSITION`` columns."""
        selected_parts, _ = self._log.divide(self._describe(name)["parts"], files)
        return self._scan(name, selected_parts)

    def as_written(self, name: str) -> DataFrame:
        """Read a table with its on-disk schema; the declared schema would fill missing columns with nulls."""
        return self.spark.read.parquet(
            self._log.locate(self._describe(name)["parts"][0])
        )

    def in_session(self, spark: SparkSession) -> Tables:
        """Return the same snapshot bound to another session."""
        return Tables(spark, self._log, self._manifest)

    def _describe(self, name: str) -> dict[str, Any]:
        """Return a table's metadata, falling back to ``<name>.parquet`` if it is not in the manifest."""
        if name in self._manifest.datasets:
            return self._manifest.datasets[name]
        return {
            "schema": TABLE_SCHEMAS[name].jsonValue(),
            "parts": [self._log.folder.uri(f"{name}.parquet")],
        }

    def _scan(self, name: str, parts: Sequence[str]) -> DataFrame:
        """Read the given parts. Files are immutable, so scans are memoized to avoid repeated file listing."""
        paths = tuple(sorted(map(self._log.locate, parts), key=_partition_root))
        if paths not in self._scans:
            schema = StructType.fromJson(self._describe(name)["schema"])
            scans = []
            location_cols = col("_metadata.file_path").alias(FILE), col(
                "_metadata.row_index"
            ).alias(POSITION)
            for base_path, group_paths in groupby(paths, _partition_root):
                reader = self.spark.read.schema(schema).options(
                    **({"basePath": base_path} if base_path else {})
                )
                scans.append(
                    reader.parquet(*group_paths).select(*schema.names, *location_cols)
                )
            self._scans[paths] = union_all(scans)
        return self._scans[paths]


class Transaction(Tables):
    """A pending version of a store. It reads its own writes, which other readers cannot see until commit."""

    def replace(self, name: str, rows: DataFrame, layout: Layout = Layout()) -> None:
        """Overwrite a table with ``rows``."""
        self._write(name, rows, layout, [])

    def append(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout = Layout(),
        retiring: Collection[str] = (),
        ranged: bool = True,
    ) -> None:
        """Append rows to a table, creating it if needed, and remove the ``retiring`` files from the table.

        If ``ranged`` is false, skip range partitioning: each task sorts and writes its own rows without a shuffle.
        """
        _, retained_parts = self._log.divide(
            self._describe(name)["parts"] if name in self else [], retiring
        )
        self._write(name, rows, layout, retained_parts, ranged)

    def link(self, name: str, source: Tables) -> None:
        """Shallow-clone a table from ``source``. Files are immutable, so both tables can share them."""
        metadata = source._describe(name)
        folder = source._log.folder
        parts = [
            folder.uri(part) if part.startswith("data/") else part
            for part in metadata["parts"]
        ]
        self._manifest.datasets[name] = {**metadata, "parts": parts}

    def _write(
        self,
        name: str,
        rows: DataFrame,
        layout: Layout,
        retained_parts: list[str],
        ranged: bool = True,
    ) -> None:
        part = self._log.new_part(
            _WRITE_PARTITION_PREFIX + name if layout.partition_by else name
        )
        if layout.order:
            rows = (
                rows.repartitionByRange(*layout.order) if ranged else rows
            ).sortWithinPartitions(*layout.order)
        rows.write.partitionBy(*layout.partition_by).parquet(
            self._log.locate(part), compression="zstd"
        )
        self._manifest.datasets[name] = {
            "schema": rows.schema.jsonValue(),
            "layout": layout,
            "parts": [*retained_parts, part],
        }


class Store:
    """A folder of tables that supports concurrent readers and a single writer."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._log = CommitLog(spark, location)
        self.location = self._log.folder.location

    def tables(self) -> Tables:
        """Return a snapshot of the latest committed version. Later commits do not affect it."""
        return Tables(self.spark, self._log, self._log.latest())

    @contextmanager
    def update(self) -> Iterator[Transaction]:
        """Yield a transaction and commit its changes atomically, unless the block raises."""
        current_manifest = self._log.latest()
        new_manifest = deepcopy(current_manifest)
        yield Transaction(self.spark, self._log, new_manifest)
        if new_manifest != current_manifest:
            self._log.publish(new_manifest)

    def create_missing(self) -> None:
        """Create any missing ``STORED_TABLES`` as empty tables with their declared schemas."""
        with self.update() as txn:
            missing_tables = [name for name in STORED_TABLES if name not in txn]
            empty_dfs = {
                name: create_literal_df(self.spark, [], TABLE_SCHEMAS[name])
                for name in missing_tables
            }
            run_concurrently(
                self.spark,
                [partial(txn.replace, name, df) for name, df in empty_dfs.items()],
            )


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Open the tables in ``data_dir``, which is either a store or a folder of ``<name>.parquet`` tables."""
    return Store(spark, data_dir).tables()


def create_temp_store(
    spark: SparkSession, source: Tables | None = None, table_names: Iterable[str] = ()
) -> Store:
    """Create a session-scoped store with shallow clones of the named tables from ``source``."""
    store = Store(spark, create_session_folder(spark, "store"))
    with store.update() as txn:
        for name in table_names:
            txn.link(name, source)
    return store


def publish_table(
    rows: DataFrame, name: str, store_dir: str | None = None, layout: Layout = Layout()
) -> DataFrame:
    """Overwrite a table in a store (a temporary one by default) and return the committed table."""
    store = (
        Store(rows.sparkSession, store_dir)
        if store_dir
        else create_temp_store(rows.sparkSession)
    )
    with store.update() as txn:
        txn.replace(name, rows, layout)
    return store.tables()[name]


def is_laid_out(file: str) -> bool:
    """Return whether a file is from a store's partitioned write, so its rows share a partition and were sorted by one task."""
    return bool(_partition_root(file))


def _partition_root(path: str) -> str:
    return path.rpartition(f"/{_WRITE_PARTITION_PREFIX}")[0]
