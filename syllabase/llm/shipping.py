"""Distribute this library and small models to Python workers that may not have it installed."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from syllabase.folders import Folder
from syllabase.scratch import create_temp_path

_PACKAGE_DIR = Path(__file__).parents[1]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Add the package to the workers' Python path, once per application.

    Skipped if the package was imported from an archive, as `--py-files` already distributed it.
    """
    context = spark.sparkContext
    with _ship_lock:
        if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                relative_path = module.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(relative_path, module.read_bytes())
        folder = Folder(spark, create_temp_path(spark, "library"))
        zip_name = f"{_PACKAGE_DIR.name}-tasks.zip"
        folder.put(zip_name, buffer.getvalue())
        context.addPyFile(f"{folder.path}/{zip_name}")
        _shipped_app_ids.add(context.applicationId)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size and ship the library code it depends on."""
    ship_library(spark)
    return spark.sparkContext.broadcast(model)
