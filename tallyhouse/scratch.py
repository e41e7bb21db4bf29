"""Scratch storage that is shared by all executors and survives executor loss."""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import is_local
from tallyhouse.sources.files import resolve_hadoop_path

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark qualifies the path and appends a subdirectory for this application.
        if (
            current_dir is None
            or posixpath.normpath(urlparse(configured_dir).path or "/")
            not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage, for use when the caller specifies no output location."""
    return f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a unique path in shared storage and delete it recursively on exit."""
    fs, temp_dir = resolve_hadoop_path(spark, new_scratch_path(spark, "temporary"))
    fs.mkdirs(temp_dir)
    try:
        yield f"{temp_dir.toString()}/{name}"
    finally:
        fs.delete(temp_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so later steps avoid recomputing it even after executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()
