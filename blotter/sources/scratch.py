"""Materialize intermediate DataFrames in the cluster's shared checkpoint directory.

Unlike a cached DataFrame, a table written to storage survives executor loss, truncates the lineage
and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blotter.sources.filesystem import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the system temp directory."""
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
    )


def create_session_folder(spark: SparkSession, label: str) -> str:
    """Create an empty, session-scoped folder on shared storage and return its location."""
    return TemporaryFolder(spark, get_checkpoint_dir(spark), label).location


@dataclass(frozen=True)
class MaterializedFrame:
    """A DataFrame materialized to storage. Use it as a context manager to delete its files early."""

    rows: DataFrame
    count: int
    measures: dict[str, Any]
    folder: TemporaryFolder

    def __enter__(self) -> MaterializedFrame:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def discard(self) -> None:
        self.folder.remove()

    def read_by(self, spark: SparkSession) -> DataFrame:
        """Read the same data using another session and its configuration."""
        return spark.read.schema(self.rows.schema).parquet(self.folder.location)


def save(
    df: DataFrame, replacing: MaterializedFrame | None = None, **measures: Column
) -> MaterializedFrame:
    """Write a DataFrame to scratch storage, collecting its row count and the given aggregates in the same pass.

    Iterative callers can pass the previous result as ``replacing`` to delete it once the new write completes.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "table")
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    df.observe(observation, F.count("*").alias("count"), *metric_exprs).write.mode(
        "append"
    ).parquet(folder.location)
    metrics = dict(observation.get)
    if replacing:
        replacing.discard()
    saved_df = spark.read.schema(df.schema).parquet(folder.location)
    return MaterializedFrame(saved_df, metrics.pop("count"), metrics, folder)


def save_in_buckets(
    df: DataFrame, num_buckets: int, key: str, **measures: Column
) -> MaterializedFrame:
    """Like ``save``, but bucket by ``key`` so that later joins, windows and aggregations on it avoid a shuffle.

    Partition the input as ``repartition(num_buckets, key)`` would, or each task writes a file to every bucket.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), "table")
    # Spark reads bucketing metadata only from the catalog, but the DataFrame stays valid after the table is dropped.
    table_name = f"blotter_{uuid.uuid4().hex}"
    observation = Observation()
    metric_exprs = [expr.alias(name) for name, expr in measures.items()]
    writer = df.observe(
        observation, F.count("*").alias("count"), *metric_exprs
    ).write.bucketBy(num_buckets, key)
    try:
        writer.saveAsTable(
            table_name, "parquet", path=folder.uri(""), compression="zstd"
        )
        saved_df = spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    metrics = dict(observation.get)
    return MaterializedFrame(saved_df, metrics.pop("count"), metrics, folder)


def read_union(tables: list[MaterializedFrame]) -> DataFrame:
    """Read any number of materialized tables with the same schema in a single scan."""
    first_df = tables[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(table.folder.location for table in tables)
    )
