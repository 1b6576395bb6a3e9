"""File operations that the DataFrame API lacks, for any storage Spark can access."""

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return `path` qualified with its scheme, matching how Spark reports file paths."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._fs.exists(self._path(path))

    def names(self, pattern: str) -> list[str]:
        """Return the filenames matching the glob `pattern`. Intended for small listings only."""
        return [
            file.getPath().getName()
            for file in self._fs.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, path: str) -> str:
        """Return the content of a small text file."""
        with contextlib.closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def publish(self, folder: str, name: str, content: str | bytes) -> bool:
        """Create a small file atomically, so readers never see a partial write.

        Return False and change nothing if the file already exists.
        """
        target_path = self._path(f"{folder}/{name}")
        temp_path = self._path(f"{folder}/_{uuid.uuid4().hex}")
        with contextlib.closing(self._fs.create(temp_path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        if not self._fs.exists(target_path) and self._fs.rename(temp_path, target_path):
            return True
        self._fs.delete(temp_path, False)
        if not self._fs.exists(target_path):
            raise OSError(f"Could not create {folder}/{name}")
        return False

    def application_folder(self, parent: str) -> str:
        """Create a folder in `parent` that is deleted when the application exits."""
        folder = self._path(f"{parent}/scorebox-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        self._fs.deleteOnExit(folder)
        return folder.toString()

    @contextlib.contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new folder in `parent` and delete it recursively when the context exits."""
        folder = self._path(f"{parent}/temporary-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        try:
            yield folder.toString()
        finally:
            self._fs.delete(folder, True)
