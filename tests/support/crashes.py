"""Inject a job failure after rows are written but before they are committed."""

import contextlib
from collections.abc import Iterator

import pytest

from scorebox.sources.filesystem import FileSystem


@contextlib.contextmanager
def crash_at(table: str) -> Iterator[None]:
    """Make the commit to `table` fail and assert that the `with` block raises that error."""
    original_publish = FileSystem.publish

    def failing_publish(
        fs: FileSystem, folder: str, name: str, content: str | bytes
    ) -> bool:
        if folder.endswith(f"/{table}/commits"):
            raise OSError("made-up crash")
        return original_publish(fs, folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(FileSystem, "publish", failing_publish)
        yield
