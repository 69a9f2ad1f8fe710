"""Atomic commits of Spark output on plain file storage.

Writers put their files in new subfolders of ``data/`` and then add one versioned manifest to
``_commits/`` that references them. Readers use the latest manifest, so an interrupted write has no
visible effect, and files that a running query may be reading are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import SparkSession

from blotter.sources.filesystem import HIDDEN_PREFIXES, Folder


class ConcurrentUpdateError(RuntimeError):
    """Raised when another writer committed first. Nothing was changed, and the update can be retried."""


@dataclass
class Manifest:
    """Metadata for one commit: datasets by name, each listing its folders under ``parts``, and job state."""

    version: int = 0
    datasets: dict[str, dict[str, Any]] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)


class CommitLog:
    """The versioned manifests of one output folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.folder = Folder(spark, location)

    def latest(self) -> Manifest:
        """Return the latest manifest, or an empty one at version 0 if there are no commits."""
        upper_bound = 1
        while self.folder.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        versions = range(1, upper_bound)
        latest_version = bisect_left(
            versions,
            True,
            lo=upper_bound // 2,
            key=lambda version: not self.folder.has(_manifest_name(version)),
        )
        return self._read(latest_version) if latest_version else Manifest()

    def publish(self, manifest: Manifest) -> None:
        """Commit an updated manifest as the next version after the one it was read from."""
        version = manifest.version + 1
        manifest_json = json.dumps({**vars(manifest), "version": version})
        try:
            self.folder.create(_manifest_name(version), manifest_json.encode("utf-8"))
        except FileExistsError as exc:
            raise ConcurrentUpdateError(
                f"{exc} was published by another writer"
            ) from None

    def new_part(self, prefix: str) -> str:
        """Return a unique path for new data files. It is relative, so the output folder can be moved."""
        return f"data/{prefix}-{uuid.uuid4().hex}"

    def locate(self, part: str) -> str:
        """Resolve a part to its location. External parts already have a fully qualified path."""
        return f"{self.folder.location}/{part}" if part.startswith("data/") else part

    def divide(
        self, parts: Sequence[str], file_uris: Collection[str]
    ) -> tuple[list[str], list[str]]:
        """Split parts into those matching ``file_uris`` and the rest. Only folders containing a match are listed."""
        target_paths = {_uri_to_path(unquote(uri)) for uri in file_uris}
        ancestors = {
            folder for target_path in target_paths for folder in target_path.parents
        }
        root = _uri_to_path(self.folder.uri(""))
        queue = list(parts)
        matched = []
        unmatched = []
        for part in queue:
            path = root / _uri_to_path(part)
            if path in ancestors:
                names = Folder(self._spark, self.locate(part)).names("")
                queue += [
                    f"{part}/{name}"
                    for name in names
                    if not name.startswith(HIDDEN_PREFIXES)
                ]
            else:
                (matched if path in target_paths else unmatched).append(part)
        return matched, unmatched

    def superseded(self) -> list[str]:
        """List subfolders referenced only by older manifests, for the owner's retention policy to expire."""
        latest = self.latest()
        obsolete = _referenced_subfolders(
            map(self._read, range(1, latest.version))
        ) - _referenced_subfolders([latest])
        return [
            self.locate(f"data/{name}")
            for name in self.folder.names("data")
            if name in obsolete
        ]

    def unpublished(self) -> list[str]:
        """List subfolders that no manifest references. They belong to aborted or in-progress writes."""
        existing = self.folder.names("data")
        referenced = _referenced_subfolders(
            map(self._read, range(1, self.latest().version + 1))
        )
        return [
            self.locate(f"data/{name}") for name in existing if name not in referenced
        ]

    def _read(self, version: int) -> Manifest:
        return Manifest(**json.loads(self.folder.read_text(_manifest_name(version))))


def _referenced_subfolders(manifests: Iterable[Manifest]) -> set[str]:
    parts = (
        part
        for manifest in manifests
        for dataset in manifest.datasets.values()
        for part in dataset["parts"]
    )
    return {part.split("/")[1] for part in parts if part.startswith("data/")}


def _uri_to_path(uri: str) -> PurePosixPath:
    return PurePosixPath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", uri))


def _manifest_name(version: int) -> str:
    return f"_commits/{version:012d}.json"
