"""Fault injection: fail a job after its output is written but before it is moved to the final path."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from halfstar.storage.folder import Folder


@contextmanager
def stopped_before(path_end: str) -> Iterator[None]:
    """Inject and expect a failure just before the enclosed job publishes a path ending in ``path_end``."""
    original_publish = Folder.publish

    def failing_publish(folder, write):
        def write_then_fail(staging):
            write(staging)
            if folder.path.endswith(path_end):
                raise InterruptedError("stopped by the test")

        original_publish(folder, write_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish", failing_publish)
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
