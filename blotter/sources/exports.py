"""JSON snapshots and CSV exports.

Overwrites are atomic: the previous version stays readable until the new one is committed, and
subsequent reads see only the new version.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from blotter.frames import create_literal_df
from blotter.sources.commits import CommitLog


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options needed to round-trip text unchanged."""

    name: str
    options: dict[str, str]


JSON_LINES = FileFormat("json", {"mode": "FAILFAST"})

# For full downloads, whose repeated field names compress well. Gzip is not splittable, so files are kept small.
GZIP_JSON_LINES = FileFormat(
    "json", {**JSON_LINES.options, "compression": "gzip", "maxRecordsPerFile": "500000"}
)

# RFC 4180 with null as an empty field. By default Spark would trim values and escape with backslashes.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "encoding": "UTF-8",
        "escape": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "lineSep": "\n",
        "multiLine": "true",
        "mode": "FAILFAST",
    },
)

# Gzip-compressed CSV. Multiline CSV is not splittable anyway, so compression costs no read parallelism.
GZIP_CSV = FileFormat("csv", {**CSV.options, "compression": "gzip"})


class Export:
    """A folder that stores the current version of one dataset as UTF-8 part files."""

    def __init__(self, spark: SparkSession, location: str, file_format: FileFormat):
        self._spark = spark
        self._log = CommitLog(spark, location)
        self._format = file_format

    def write(self, df: DataFrame) -> str:
        """Overwrite the whole dataset and return the folder that contains its files."""
        manifest = self._log.latest()
        part = self._write_part(df)
        manifest.datasets = {"all": {"parts": [part]}}
        self._log.publish(manifest)
        return self._log.locate(part)

    def write_sections(
        self, df: DataFrame, partition_col: str, values: Iterable[int]
    ) -> None:
        """Overwrite the partitions for the given values of ``partition_col`` in one pass, keeping all others."""
        manifest = self._log.latest()
        part = self._write_part(df.withColumn("section", col(partition_col)), "section")
        written = set(self._log.folder.names(part))
        for partition in (f"section={value}" for value in values):
            manifest.datasets[partition] = {
                "parts": [f"{part}/{partition}"] if partition in written else []
            }
        self._log.publish(manifest)

    def read(self, schema: StructType, partition: int | None = None) -> DataFrame:
        """Read the current version or one partition, without schema inference. Empty before the first write."""
        datasets = self._log.latest().datasets
        selected = (
            datasets.values()
            if partition is None
            else [datasets[f"section={partition}"]]
        )
        paths = [
            self._log.locate(part) for dataset in selected for part in dataset["parts"]
        ]
        if not paths:
            return create_literal_df(self._spark, [], schema)
        reader = self._spark.read.schema(schema).options(
            recursiveFileLookup=True, **self._format.options
        )
        return reader.format(self._format.name).load(paths)

    def _write_part(self, df: DataFrame, *partition_by: str) -> str:
        part = self._log.new_part(self._format.name)
        writer = df.write.format(self._format.name).options(**self._format.options)
        writer.partitionBy(*partition_by).save(self._log.locate(part))
        return part
