"""Distribute this package to executors for jobs that run Python code on them, such as UDFs."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from slatehouse.sources.folders import generate_unique_name
from slatehouse.sources.scratch import get_run_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_contexts: WeakSet = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and ship it with ``addPyFile`` so executors need not have it installed."""
    context = spark.sparkContext
    with _lock:
        # If the package is not a directory, spark-submit has already distributed it as an archive.
        if context in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
                zip_file.writestr(
                    str(module_path.relative_to(_PACKAGE_DIR.parent)),
                    module_path.read_bytes(),
                )
        run_folder = get_run_folder(spark)
        zip_name = generate_unique_name("slatehouse-") + ".zip"
        run_folder.create(zip_name, buffer.getvalue())
        context.addPyFile(f"{run_folder.path}/{zip_name}")
        _shipped_contexts.add(context)
