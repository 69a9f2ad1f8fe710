"""SparkSession builders with defaults tuned for these jobs. The library also works with any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A row of ``feed_pages`` or ``raw_files`` can hold a megabyte of JSON.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Iterative and streaming jobs repeat the same stages, so let them reuse the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing Python call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALL_SPLIT_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "4m",
    # Pack small files into one task, which compacts those from the same directory.
    "spark.sql.files.openCostInBytes": "64k",
    # An isolated session would recompile its stages on every load.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("blotter").config(
        map={**DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the configuration of ``spark`` plus ``overrides``, without its temporary views."""
    session = spark.newSession()
    defaults = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if defaults.get(key) != value and (
            session.conf.isModifiable(key) or key.startswith("spark.blotter.")
        ):
            session.conf.set(key, value)
    return session


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a session for tasks that sort their input: each reads a few megabytes, or one row group if larger.

    The session is cloned to preserve settings unknown to Spark, such as storage credentials.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in _SMALL_SPLIT_CONFIG.items():
        session.conf.set(key, value)
    return session
