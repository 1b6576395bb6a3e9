"""Distribute this library to Python workers on clusters where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from scorebox.sources.filesystem import FileSystem
from scorebox.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-shipped.zip"

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it was loaded from an archive submitted with the job.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        folder = new_scratch_path(spark, "library")
        FileSystem(spark, folder).publish(folder, _ARCHIVE_NAME, _zip_package())
        sc.addPyFile(f"{folder}/{_ARCHIVE_NAME}")
        _shipped_app_ids.add(sc.applicationId)


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
