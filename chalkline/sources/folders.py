"""Versioned output folders whose contents are replaced atomically.

Spark's overwrite mode deletes the old output before writing the new one, so a failed job leaves no
data. Instead, each write goes to a hidden staging folder and is then published as the next numbered
version. Readers use the latest published version. Nothing is ever deleted; expiring old versions is
left to storage retention policies. Each folder supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

_VERSION_NAME = re.compile(r"v(\d{6,})-(.+)")
_LABEL_PATTERN = re.compile(r"[\w.-]+")
_STAGING_PREFIX = "_staging-"
# Folder renames are not atomic on object stores, so a version is committed only by this marker.
_COMMIT_MARKER = "_PUBLISHED"


class Version(NamedTuple):
    """A published version of a folder. The label identifies the run or batch that wrote it."""

    number: int
    label: str
    path: str


def make_run_label(run_id: str, *inputs: object) -> str:
    """Build a deterministic label from the run ID and a hash of the inputs' ``repr``."""
    return f"{run_id}-{hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]}"


class VersionedFolder:
    """A folder of numbered versions on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> str:
        """Create the folder if needed and return a URI that PyArrow can use on executors."""
        path = self._files.makeQualified(self._hadoop_path(self.path))
        self._files.mkdirs(path)
        return re.sub("^s3[an]:", "s3:", path.toUri().toASCIIString())

    def versions(self) -> list[Version]:
        """List the published versions, oldest first."""
        return self._published("v*")

    def newest(self) -> Version | None:
        """Return the latest published version, if any, without checking older commit markers."""
        return next(filter(self.is_published, reversed(self.numbered())), None)

    def is_at(self, label: str) -> bool:
        """Check whether the latest published version has the given label."""
        latest = self.newest()
        return latest is not None and latest.label == label

    def numbered(self) -> list[Version]:
        """Return all versions from a single listing, oldest first, including uncommitted ones."""
        return self._parse(
            path.split("/")[-1] for path in self.matching(f"{self.path}/v*")
        )

    def is_published(self, version: Version) -> bool:
        """Check whether the version has a commit marker."""
        return self._files.exists(self._hadoop_path(f"{version.path}/{_COMMIT_MARKER}"))

    def find(self, label: str) -> Version | None:
        """Return the latest published version with the given label, if any."""
        candidates = self._published(f"v*-{label}")
        return next(
            (version for version in reversed(candidates) if version.label == label),
            None,
        )

    def current(self) -> str:
        """Return the latest version's path, or the root for unversioned data from other tools."""
        if latest := self.newest():
            return latest.path
        if self.matching(f"{self.path}/{_STAGING_PREFIX}*") or self.numbered():
            raise FileNotFoundError(f"No write to {self.path} has finished")
        return self.path

    @contextmanager
    def publish(self, label: str = "run") -> Iterator[str]:
        """Yield a staging path and publish it as the next version if the block succeeds."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label holds letters, digits, '.', '_' and '-' only: {label!r}"
            )
        staging_path = f"{self.path}/{_STAGING_PREFIX}{uuid.uuid4().hex}"
        yield staging_path
        next_number = 1 + max(
            (version.number for version in self.numbered()), default=0
        )
        target_path = f"{self.path}/v{next_number:06d}-{label}"
        self.rename(staging_path, target_path)
        self._files.create(
            self._hadoop_path(f"{target_path}/{_COMMIT_MARKER}"), False
        ).close()

    def matching(self, pattern: str) -> list[str]:
        """List the files and folders whose full path matches a glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(pattern))
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return path_seq.mkString("\0").split("\0")

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. The target must not already exist."""
        if not self._files.rename(self._hadoop_path(source), self._hadoop_path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def _published(self, pattern: str) -> list[Version]:
        markers = self.matching(f"{self.path}/{pattern}/{_COMMIT_MARKER}")
        return self._parse(marker.split("/")[-2] for marker in markers)

    def _parse(self, names: Iterator[str]) -> list[Version]:
        matches = filter(None, map(_VERSION_NAME.fullmatch, names))
        return sorted(Version(int(m[1]), m[2], f"{self.path}/{m[0]}") for m in matches)
