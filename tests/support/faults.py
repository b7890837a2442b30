"""Fault injection helpers for failing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from rxtally.sinks.versions import Versions


@contextmanager
def stopped_before_finishing(table: str) -> Iterator[None]:
    """Inject and expect a failure after a version of `table` is written but before its commit."""
    original_finish = Versions.finish

    def fail_or_finish(folder: Versions, version: int) -> None:
        if table in Path(folder.root).parts:
            raise RuntimeError("stopped on purpose")
        original_finish(folder, version)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(Versions, "finish", fail_or_finish)
        yield


def get_parquet_mtimes(directory: Path | str) -> dict[str, int]:
    """Map each Parquet file under `directory` to its modification time, to detect rewrites."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*.parquet")
    }
