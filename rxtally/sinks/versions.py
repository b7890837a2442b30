"""Atomic, versioned output on plain file storage."""

import re
from bisect import insort
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import SparkSession

from rxtally.storage import list_child_names, exists, removed_on_failure, write_marker


class Versions:
    """Numbered version folders under `root`, each committed by a sibling `v<number>.done` marker.

    Committed versions are never modified or deleted, so readers never see a mix of two runs.
    Superseded versions are left to the storage's retention policy. A single writer is assumed, so
    `finished`, the committed version numbers in ascending order, is listed from storage only once.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        markers = (
            re.fullmatch(r"v(\d+)\.done", name)
            for name in list_child_names(spark, root)
        )
        self.finished = sorted(int(marker[1]) for marker in markers if marker)

    def path(self, version: int) -> str:
        """Return the folder path of a version."""
        return f"{self.root}/v{version:06d}"

    def current(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return self.path(self.finished[-1]) if self.finished else None

    def finish(self, version: int) -> None:
        """Commit a version by writing its marker file."""
        write_marker(self.spark, f"{self.path(version)}.done")
        insort(self.finished, version)

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield an unused version folder, committing it on success and deleting it on failure."""
        candidates = count(max(self.finished, default=0) + 1)
        version = next(
            version
            for version in candidates
            if not exists(self.spark, self.path(version))
        )
        with removed_on_failure(self.spark, self.path(version)):
            yield self.path(version)
            self.finish(version)
