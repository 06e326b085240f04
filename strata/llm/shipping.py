"""Making this package importable in tasks."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import strata


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors once per session, so that its functions can run wherever it is installed."""
    context, folder = spark.sparkContext, Path(strata.__file__).parent
    if folder.is_dir() and not any(f.endswith("/strata.zip") for f in context.listFiles):
        name = Path(tempfile.mkdtemp(prefix="strata-package-"), "strata")
        context.addPyFile(shutil.make_archive(str(name), "zip", folder.parent, folder.name))
