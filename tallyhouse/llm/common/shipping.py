"""Make this package importable on the executors."""

import io
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tallyhouse
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.files import write_small_file

_shipped_contexts = weakref.WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to current and future executors via shared storage, once per application.

    Skipped if the package was loaded from an archive, since executors already received it through ``--py-files``.
    """
    package_dir = Path(tallyhouse.__file__).parent
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, package_dir.name)}.zip"
    write_small_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)
