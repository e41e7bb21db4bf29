"""Read the raw bytes of files of any name or size in parallel, as pages split on line boundaries."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join, shuffle_join
from tallyhouse.operators.reshape import union_all
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import escape_glob, resolve_hadoop_path

LINES_PER_PAGE = 2000

# Hadoop job artifacts written alongside the data: success markers, checksums and uncommitted output.
_JOB_ARTIFACT_PATTERN = re.compile(r"/(_SUCCESS|\.[^/]+\.crc|_temporary/.*)\Z")
# File names that Spark would skip (hidden or still being copied) or decompress (codec extensions).
_SPECIAL_FILENAME_PATTERN = re.compile(
    r"/[_.][^/]*\Z|\._COPYING_\Z|\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\Z",
    re.IGNORECASE,
)
_BYTE_ORDER_MARK_LENGTH = 3


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_id``, ``file_name``, ``page`` (1-based) and ``content`` for every file at or under ``path``.

    Concatenating a file's pages gives its bytes, minus any leading byte-order mark. An empty file has one empty page.
    Only the file listing is held on the driver, as with any Spark file scan.
    """
    mount = f"files{uuid.uuid4().hex}"
    sizes = dict(_list_files(spark, path))
    # Read files with special names through numbered ViewFs links, whose mount table exists only in the reader options.
    links = {
        uri: f"/{link_id}"
        for link_id, uri in enumerate(filter(_SPECIAL_FILENAME_PATTERN.search, sizes))
    }
    sources = [
        f"viewfs://{mount}{links[uri]}" if uri in links else uri for uri in sizes
    ]
    options = {
        f"fs.viewfs.mounttable.{mount}.link.{link}": uri for uri, link in links.items()
    }
    names = [unquote(posixpath.basename(uri)) for uri in sizes]
    listing = pa.table(
        {
            "uri": list(sizes),
            "source": sources,
            "file_name": names,
            "size": list(sizes.values()),
        }
    )
    files = spark.createDataFrame(
        listing, "uri string, source string, file_name string, size long"
    )
    files = files.select(
        F.xxhash64("uri").alias("file_id"),
        "file_name",
        "size",
        _extract_uri_path("source"),
    )

    paths = [escape_glob(unquote(source)) for source in sources]
    lines = spark.read.options(**options).text(
        paths, lineSep="\n", recursiveFileLookup=True
    )
    # Line IDs are consecutive within a block, but are not stable across scans.
    line_id = F.monotonically_increasing_id().alias("place")
    block = F.col("_metadata.file_block_start").alias("block")
    lines = lines.select(
        _extract_uri_path("_metadata.file_path"), block, line_id, "value"
    )
    page_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "value")))["value"], "\n"
    )
    pages = lines.groupBy(
        "path", "block", F.expr(f"place DIV {LINES_PER_PAGE}").alias("run")
    )
    pages = materialize(
        pages.agg(F.concat(page_text, F.lit("\n")).cast("binary").alias("content"))
    )

    # The reader strips the byte-order mark and newlines, so use the file size to detect a trailing newline.
    file_window = Window.partitionBy("path")
    page_order = file_window.orderBy("block", "run")
    has_trailing_newline = (F.col("size") - F.sum("length").over(file_window)).isin(
        0, _BYTE_ORDER_MARK_LENGTH
    )
    excess = (F.lead("run").over(page_order).isNull() & ~has_trailing_newline).cast(
        "int"
    )
    index = shuffle_join(
        files,
        pages.withColumn("length", F.length("content")).drop("content"),
        ["path"],
        "left",
    )
    index = materialize(
        index.withColumns(
            {
                "page": F.row_number().over(page_order),
                "length": F.col("length") - excess,
            }
        )
    )
    non_empty = lookup_join(pages, index, ["path", "block", "run"])
    non_empty = non_empty.withColumn("content", F.substring("content", 1, "length"))
    empty = index.filter(F.col("run").isNull()).withColumn("content", F.lit(b""))
    return union_all(
        df.select("file_id", "file_name", "page", "content")
        for df in (non_empty, empty)
    )


def _list_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    depth = hadoop_path.depth()
    statuses = fs.listFiles(hadoop_path, True)
    while statuses.hasNext():
        status = statuses.next()
        uri = status.getPath().toUri().toString()
        relative_parts = urlsplit(uri).path.split("/")[depth + 1 :]
        if not _JOB_ARTIFACT_PATTERN.search("/".join(["", *relative_parts])):
            yield uri, status.getLen()


def _extract_uri_path(uri: str) -> Column:
    """Strip the scheme and authority from a URI, since Spark and Hadoop may format them differently."""
    return F.regexp_replace(uri, r"\A[^:/]+:(//[^/]*)?", "").alias("path")
