"""File system operations that sinks need beyond Spark's built-in writers."""

from __future__ import annotations

import posixpath
import re
import time
import uuid
from collections import deque
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession

READER_GRACE_SECONDS = 3600


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A directory on any Hadoop file system. ``folder / name`` returns a child path."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        # Fully qualify the path, since the catalog would resolve a relative one against the warehouse directory.
        self.path = self._system.makeQualified(self._as_path(path)).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self, name: str = "") -> None:
        """Create the directory, or the subdirectory ``name``, if it does not exist."""
        self._system.mkdirs(self._as_path(self / name))

    def glob(self, pattern: str) -> list[str]:
        """List the matching paths, relative to this directory, in ascending order."""
        depth = pattern.count("/") + 1
        statuses = (
            self._system.globStatus(
                self._as_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(statuses[i].getPath().toString().split("/")[-depth:])
            for i in range(len(statuses))
        )

    def read_text(self, name: str) -> str:
        """Read a small text file, returning an empty string if it does not exist."""
        path = self._as_path(self / name)
        if not self._system.exists(path):
            return ""
        with closing(self._system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._system.create(self._as_path(self / name))) as stream:
            stream.write(text.encode())


class StagingFolder(Folder):
    """A staging directory hidden from readers of ``parent`` until publishing exposes all its files atomically.

    The library only ever deletes directories created through this class. One that is still unpublished when its
    ``with`` block exits is deleted.
    """

    def __init__(self, parent: Folder, cleaner: RetentionCleaner | None = None):
        super().__init__(parent.spark, parent / f"_drafts/_{uuid.uuid4().hex}")
        self._parent = parent
        self._janitor = cleaner
        self._published = False

    def __enter__(self) -> StagingFolder:
        return self

    def __exit__(self, *_) -> None:
        if not self._published:
            self.discard()

    def publish(self, name: str) -> None:
        """Commit the staging directory by renaming it to ``name`` under its parent."""
        target = self._as_path(self._parent / name)
        self._parent.create(posixpath.dirname(name))
        if self._system.exists(target) or not self._system.rename(
            self._as_path(self.path), target
        ):
            raise FileExistsError(
                f"Could not publish {self._parent / name}; is another writer at work?"
            )
        self.path, self._published = self._parent / name, True
        if self._janitor:
            self._janitor.own[self.path] = self

    def discard(self) -> None:
        """Recursively delete the directory at its current path, whether staged or published."""
        self._system.delete(self._as_path(self.path), True)


class RetentionCleaner:
    """Limits a long-running job's disk usage by deleting its own superseded directories after a grace period."""

    def __init__(self) -> None:
        self.own: dict[str, StagingFolder] = {}
        self._retired: deque[tuple[float, StagingFolder]] = deque()

    def retire(self, path: str, child_paths: Sequence[str] = ()) -> None:
        """Delete expired directories, and schedule ``path`` for deletion if this job published it and all ``child_paths``."""
        now = time.monotonic()
        while self._retired and now - self._retired[0][0] >= READER_GRACE_SECONDS:
            self._retired.popleft()[1].discard()
        owned_dirs = [self.own.pop(name, None) for name in (path, *child_paths)]
        if all(owned_dirs):
            self._retired.append((now, owned_dirs[0]))
