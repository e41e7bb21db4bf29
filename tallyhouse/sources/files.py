"""Read and write Parquet and CSV files on any file system that Spark supports."""

import posixpath
import re
import secrets
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from fnmatch import fnmatchcase

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyhouse.functions.columns import column
from tallyhouse.operators.joins import shuffle_join

# Quotes inside quoted fields are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}


def scan_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet. An explicit schema avoids the schema inference job."""
    return spark.read.load(path, format="parquet", schema=schema)


def scan_csv(
    spark: SparkSession,
    path: str | list[str],
    sep: str = ",",
    schema: str | None = None,
    multiline: bool = False,
    **options: object,
) -> DataFrame:
    """Read CSV with a header. Types are inferred, in an extra pass, unless a schema is given.

    Set ``multiline`` if quoted values contain line breaks; each file is then read by a single task.
    """
    defaults = {
        **_CSV_DIALECT,
        "sep": sep,
        "multiLine": multiline,
        "inferSchema": schema is None,
    }
    return spark.read.load(path, format="csv", schema=schema, **{**defaults, **options})


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a single Parquet file or a directory of them as a stream, oldest file first."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The streaming source only accepts directories and globs, so build a glob that matches just this file.
        path = f"{escape_glob(hadoop_path.getParent().toString())}/{{{escape_glob(hadoop_path.getName())}}}"
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.load(path, format="parquet", schema=schema, **options)


def sink_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting the previous output, and read it back."""
    _prepare_overwrite(df, path, "parquet").save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sink_tables(
    spark: SparkSession,
    output_dir: str,
    builders: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, DataFrame]:
    """Build independent tables and write each to ``<output_dir>/<name>`` with :func:`sink_parquet`.

    The jobs are submitted concurrently so that the small stages of one do not leave the cluster idle.
    """

    def write_table(name: str) -> DataFrame:
        return sink_parquet(builders[name](), f"{output_dir}/{name}")

    with ThreadPoolExecutor(len(builders)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(write_table), name)
            for name in builders
        }
    return {name: future.result() for name, future in futures.items()}


def sink_append(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Append rows to a Parquet table, creating it if it does not exist.

    A partitioned write is rebalanced first: small partitions get one file, and large ones are split across tasks.
    """
    if partition_by is not None:
        df = df.hint("rebalance", column(partition_by))
    # Appends share a staging directory by default, so the next one would commit the files left by a killed job.
    writer = df.write.option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31)
    )
    writer.parquet(path, mode="append", partitionBy=partition_by)


def sink_new_rows(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    partition_by: str,
    partitions: Sequence | None = None,
) -> None:
    """Append the rows whose unique ``keys`` are not yet in a partitioned Parquet table, so retries are idempotent.

    If the rows are known to fall into certain ``partitions``, only those are scanned for existing keys.
    """
    if exists(df.sparkSession, path):
        existing_df = df.sparkSession.read.schema(df.schema).parquet(path)
        if partitions is not None:
            existing_df = existing_df.filter(
                column(partition_by).isin(list(partitions))
            )
        df = shuffle_join(df, existing_df.select(*map(column, keys)), keys, "left_anti")
    sink_append(df, path, partition_by)


def sink_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write CSV with a header, ISO dates and nulls as empty fields, overwriting the previous export."""
    _prepare_overwrite(df, path, "csv").options(**_CSV_DIALECT, sep=sep).save(path)


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{secrets.token_hex(8)}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(content)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file into driver memory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``base_dir`` that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, f"{escape_glob(base_dir)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


def _prepare_overwrite(df: DataFrame, path: str, file_format: str) -> DataFrameWriter:
    """Return a writer in overwrite mode, or raise if ``path`` contains anything but previous output in this format."""
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
    names = {
        posixpath.basename(entry) for entry in glob(df.sparkSession, path, "*")
    } - {"_SUCCESS", "_temporary"}
    if fs.isFile(hadoop_path) or not all(
        fnmatchcase(name, f"part-*.{file_format}*") for name in names
    ):
        raise FileExistsError(
            f"{path} holds something other than a previous {file_format} result"
        )
    return df.write.format(file_format).mode("overwrite")


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for ``path``, since PySpark has no file system API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
