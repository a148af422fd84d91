"""Ship the package to the Python workers so that it does not need to be installed on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from routemart.sources.files import Folder
from routemart.sources.scratch import new_app_scratch_dir

_PACKAGE_DIR = Path(__file__).parent
_ARCHIVE_NAME = "routemart-sources.zip"
_lock = threading.Lock()
_shipped_to: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip and ship the package once per application, unless it was imported from an archive."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        folder = Folder(spark, new_app_scratch_dir(spark))
        folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
        sc.addPyFile(f"{folder.path}/{_ARCHIVE_NAME}")
        _shipped_to.add(sc.applicationId)
