"""Make this package importable in the executors' Python workers."""

import io
import threading
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from blotter.sources.storage import write_shared_file

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to the executors, once per application.

    Tasks can then call its functions on a cluster where it is not installed.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, files(__package__), __package__)
        sc.addPyFile(write_shared_file(spark, "code", ".zip", buffer.getvalue()))
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
