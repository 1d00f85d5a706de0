"""Make this package importable on executors where it is not installed."""

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from creaseline.runtime.filesystem import Folder
from creaseline.runtime.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package sources to all current and future executors, once per application.

    Skipped if the package was loaded from an archive, since ``--py-files`` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        folder = Folder(spark, create_scratch_folder(spark, "package"))
        folder.write_bytes("creaseline-sources.zip", zip_buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/creaseline-sources.zip")
        _shipped_contexts.add(spark.sparkContext)
