"""Distribute this library to executors so that Python workers can import it."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from reelkin.storage import files
from reelkin.storage.scratch import get_application_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_applications: set[str] = set()
_shipping_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship the library's source to all current and future executors, once per application."""
    sc = spark.sparkContext
    with _shipping_lock:
        if sc.applicationId in _shipped_applications:
            return
        path = f"{get_application_folder(spark)}/{_PACKAGE_DIR.name}-workers.zip"
        files.create(spark, path, _build_archive())
        sc.addPyFile(path)
        _shipped_applications.add(sc.applicationId)


def _build_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
