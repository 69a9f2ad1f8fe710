"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Spark's readers ignore files whose names start with these prefixes.
HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A folder on cluster storage, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")

    def uri(self, name: str) -> str:
        """Return an entry's fully qualified URI, independent of the working directory and default file system."""
        return self._files.makeQualified(self._path(name)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, subfolder: str) -> list[str]:
        """List the entry names in a subfolder, in sorted order."""
        if not self.has(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(subfolder))
        )

    def files_spark_skips(self) -> list[str]:
        """List the URIs of empty or hidden files. The location may also be a single file or a glob."""
        skipped = []
        for match in self._files.globStatus(self._hadoop_path(self.location)) or ():
            for entry in (
                self._files.listStatus(match.getPath())
                if match.isDirectory()
                else [match]
            ):
                if (
                    not entry.getLen()
                    or entry.getPath().getName().startswith(HIDDEN_PREFIXES)
                ) and entry.isFile():
                    skipped.append(entry.getPath().toString())
        return sorted(skipped)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.pending")
        target_path = self._path(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder, created immediately and deleted on exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/blotter-{label}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._path(""))
        self._files.deleteOnExit(self._path(""))

    def remove(self) -> None:
        self._files.delete(self._path(""), True)
        self._files.cancelDeleteOnExit(self._path(""))
