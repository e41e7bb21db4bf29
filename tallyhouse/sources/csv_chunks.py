"""Parse CSV files with mixed encodings and schemas into one long-format table.

Spark's CSV reader requires all files to share a schema and encoding. This module splits each file into decoded
chunks of complete records, each with the file's header attached, so chunks can be parsed independently.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import csv_text
from tallyhouse.functions.columns import null_to_false
from tallyhouse.functions.encodings import (
    choose_encoding,
    cp1251_from_latin1,
    is_valid_cp1251,
    is_valid_utf8,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.reshape import explode_records, with_columns_no_pushdown
from tallyhouse.scratch import materialize
from tallyhouse.session import get_parallelism

RECORDS_PER_CHUNK = 2000

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


@dataclass(frozen=True)
class CsvChunks:
    """Rows of ``file_id``, ``encoding``, ``header``, the text ``chunk`` and the number of its ``first_record``.

    The header is record 0. Any other columns are passed through to the records.
    """

    df: DataFrame
    sep: str

    def records(self) -> DataFrame:
        """Return one row per record with ``record_no`` and ``fields``; both are null for a file with no records."""
        records = csv_text.split_records(F.col("chunk"), self.sep)
        return (
            self.df.select("*", F.posexplode_outer(records).alias("place", "record"))
            .withColumn("record_no", F.col("first_record") + F.col("place"))
            .withColumn("fields", csv_text.split_fields(F.col("record"), self.sep))
            .drop("first_record", "chunk", "place", "record")
        )

    def cells(
        self, named: Callable[[Column], Column] | None = None, with_header: bool = False
    ) -> DataFrame:
        """Return ``file_id``, ``record_no``, ``position``, ``column_name`` and ``value`` for each cell.

        Values are untrimmed strings, or null if missing. Short records are padded and extra fields dropped.
        ``named`` is a predicate that filters columns by name. ``with_header`` adds an all-null record 0, so
        that the columns of header-only files are included.
        """

        def to_column_struct(name: Column, index: Column) -> Column:
            return F.struct((index + 1).alias("position"), name.alias("column_name"))

        columns = F.transform("header", to_column_struct)
        if named is not None:
            columns = F.filter(columns, lambda column: named(column["column_name"]))
        records = CsvChunks(self.df.withColumn("header", columns), self.sep).records()
        field = csv_text.unless_missing(F.try_element_at("fields", F.col("position")))
        return (
            records.filter(F.col("record_no") >= (0 if with_header else 1))
            .select("file_id", "record_no", "fields", F.inline("header"))
            .withColumn("value", F.when(F.col("record_no") > 0, field))
            .drop("fields")
        )


def chunk_contents(files: DataFrame, sep: str = csv_text.SEPARATOR) -> CsvChunks:
    """Split files into chunks, given one row per file with ``file_id`` and ``content``.

    The task that reads a file only finds the chunk boundaries. The chunks are then repartitioned, so that a
    large file is parsed in parallel across the cluster.
    """
    content = F.col("content")
    has_bom = F.startswith(content, F.lit(_BYTE_ORDER_MARK))
    body = F.when(
        has_bom, F.substr(content, F.lit(len(_BYTE_ORDER_MARK) + 1))
    ).otherwise(content)
    with_encoding = with_columns_no_pushdown(
        files,
        {"encoding": choose_encoding(is_valid_utf8(content), is_valid_cp1251(content))},
    )
    chunks = (
        with_columns_no_pushdown(
            with_encoding,
            {
                "chunks": csv_text.split_record_batches(
                    _decode_for_splitting(body), sep, RECORDS_PER_CHUNK
                )
            },
        )
        .withColumn(
            "header", _restore_cyrillic(csv_text.first_record(F.get("chunks", 0), sep))
        )
        .withColumn("header", csv_text.split_fields(F.col("header"), sep))
        .select("*", F.posexplode_outer("chunks").alias("chunk_no", "chunk"))
        .withColumn("first_record", F.col("chunk_no").cast("long") * RECORDS_PER_CHUNK)
        .drop("content", "chunks", "chunk_no")
        .repartition(get_parallelism(files.sparkSession), "file_id", "first_record")
        .withColumn("chunk", _restore_cyrillic(F.col("chunk")))
    )
    return CsvChunks(chunks, sep)


def chunk_pages(pages: DataFrame, sep: str = csv_text.SEPARATOR) -> CsvChunks:
    """Chunk files of any size from numbered pages of complete lines, processing the pages in parallel.

    A page may start inside a quoted field. The rest of that record is reassigned to the page where it started,
    so the records are identical to those from :func:`chunk_contents`.
    """
    text = F.col("text")
    starts_inside = F.col("starts_inside")
    resolved_pages = lookup_join(
        pages, materialize(_resolve_page_boundaries(pages, sep)), ["file_id", "page"]
    )
    resolved_pages = with_columns_no_pushdown(
        resolved_pages, {"text": _decode_for_splitting(F.col("content"))}
    )
    balanced_text = F.concat(
        F.lit('"'), text, F.when(F.col("ends_inside"), '"').otherwise("")
    )
    split_position = F.when(
        starts_inside, F.length(csv_text.first_record(balanced_text, sep))
    ).otherwise(1)
    resolved_pages = with_columns_no_pushdown(resolved_pages, {"cut": split_position})
    continuation = {
        "owner": F.col("previous_owner"),
        "part": F.left(text, F.col("cut") - 1),
        "applies": starts_inside,
    }
    owned_part = {
        "owner": F.col("page"),
        "part": F.substr(text, F.col("cut")),
        "applies": F.col("is_owner"),
    }
    parts = resolved_pages.select(
        "file_id",
        "file_name",
        "encoding",
        "page",
        explode_records([continuation, owned_part]),
    ).filter("applies")
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("page", "part")))["part"], ""
    )
    parts = parts.repartition(get_parallelism(pages.sparkSession), "file_id", "owner")
    chunks = parts.groupBy("file_id", "file_name", "encoding", "owner").agg(
        merged_text.alias("chunk")
    )
    chunks = materialize(chunks.withColumn("chunk", _restore_cyrillic(F.col("chunk"))))

    chunk, count = F.col("chunk"), F.col("count")
    record_counts = chunks.select(
        "file_id", "owner", F.size(csv_text.split_records(chunk, sep)).alias("count")
    )
    record_offset = (
        F.sum(count).over(Window.partitionBy("file_id").orderBy("owner")) - count
    )
    with_offsets = lookup_join(
        chunks,
        materialize(record_counts.withColumn("first_record", record_offset)),
        ["file_id", "owner"],
    )
    first_chunks = with_offsets.filter((F.col("first_record") == 0) & (count > 0))
    headers = materialize(
        first_chunks.select(
            "file_id", csv_text.first_record(chunk, sep).alias("header")
        )
    )
    with_headers = lookup_join(
        with_offsets.drop("owner", "count"), headers, ["file_id"], "left"
    )
    return CsvChunks(
        with_headers.withColumn("header", csv_text.split_fields(F.col("header"), sep)),
        sep,
    )


def _resolve_page_boundaries(pages: DataFrame, sep: str) -> DataFrame:
    """Use per-page flags to detect each file's encoding and which pages start or end inside a quoted field.

    Each page is evaluated for both initial quote states, and either sets, toggles or preserves the state. A page
    owns a chunk (``is_owner``) unless it lies entirely within a record started by its ``previous_owner``.
    """
    content, text = F.col("content"), F.col("text")
    with_opening_quote = F.concat(F.lit('"'), text)
    quoted_text = F.concat(with_opening_quote, F.lit('"'))
    page_flags = with_columns_no_pushdown(
        pages, {"text": F.decode(content, "ISO-8859-1")}
    ).select(
        "file_id",
        "page",
        is_valid_utf8(content).alias("is_utf8"),
        is_valid_cp1251(content).alias("is_cp1251"),
        csv_text.has_unclosed_quote(text, sep).alias("open_if_outside"),
        csv_text.has_unclosed_quote(with_opening_quote, sep).alias("open_if_inside"),
        csv_text.closes_quote(text).alias("closes"),
        (csv_text.first_record(quoted_text, sep) == quoted_text).alias(
            "ends_no_record"
        ),
    )
    file_window = Window.partitionBy("file_id")
    ordered_window = file_window.orderBy("page")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    open_if_outside = F.col("open_if_outside")
    open_if_inside = F.col("open_if_inside")
    base_state = F.last(
        F.when(open_if_outside == open_if_inside, open_if_outside != F.col("flipped")),
        ignorenulls=True,
    ).over(ordered_window)
    # A quote that is never closed is treated as literal text.
    closed_later = F.max(F.when(F.col("closes"), F.col("page"))).over(
        file_window
    ) > F.col("page")
    return (
        page_flags.withColumn(
            "flipped",
            F.count_if(open_if_outside & ~open_if_inside).over(ordered_window) % 2 == 1,
        )
        .withColumn(
            "ends_inside",
            (null_to_false(base_state) != F.col("flipped"))
            & null_to_false(closed_later),
        )
        .withColumn(
            "starts_inside", null_to_false(F.lag("ends_inside").over(ordered_window))
        )
        .withColumn(
            "is_owner",
            ~(F.col("starts_inside") & F.col("ends_inside") & F.col("ends_no_record")),
        )
        .withColumn(
            "previous_owner",
            F.max(F.when(F.col("is_owner"), F.col("page"))).over(preceding_window),
        )
        .withColumn(
            "encoding",
            choose_encoding(
                F.min("is_utf8").over(file_window), F.min("is_cp1251").over(file_window)
            ),
        )
        .select(
            "file_id",
            "page",
            "encoding",
            "starts_inside",
            "ends_inside",
            "is_owner",
            "previous_owner",
        )
    )


def _decode_for_splitting(content: Column) -> Column:
    """Decode bytes as UTF-8 or Latin-1 to find record boundaries, deferring the cp1251 conversion."""
    return F.when(F.col("encoding") == "utf-8", content.cast("string")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def _restore_cyrillic(text: Column) -> Column:
    return F.when(F.col("encoding") == "cp1251", cp1251_from_latin1(text)).otherwise(
        text
    )
