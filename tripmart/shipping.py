"""Distribute this library so that Python tasks can import it on executors where it is not installed."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tripmart.session import new_scratch_path
from tripmart.storage.files import Folder

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and distribute them to all current and future executors, once per application."""
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.create_file("tripmart-sources.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/tripmart-sources.zip")
        _shipped_contexts.add(spark.sparkContext)
