"""File and column profiling with type inference. A column is numeric if all its non-null values parse as numbers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_text import unless_missing
from tallyhouse.functions.dates import DATE_FORMATS, parse_timestamp
from tallyhouse.functions.text import matches_keywords, parse_decimal
from tallyhouse.operators.cleaning import DATE_KEYWORDS
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.quantiles import MEDIAN, with_group_stats, summarise
from tallyhouse.operators.reshape import with_columns_no_pushdown
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_chunks import CsvChunks
from tallyhouse.sources.uploads import Uploads

COLUMN_KEY = ("file_id", "position")


def file_inventory(chunks: CsvChunks) -> DataFrame:
    """Return each file's name, encoding, shape and counts of records with fewer or more fields than the header."""
    n_fields = F.array_size("fields")
    n_columns = F.array_size("header")
    return (
        chunks.records()
        .groupBy("file_id", "file_name", "encoding")
        .agg(
            F.zeroifnull(F.max(n_columns)).alias("n_columns"),
            F.count_if(F.col("record_no") > 0).alias("n_rows"),
            F.count_if(n_fields < n_columns).alias("n_short"),
            F.count_if(n_fields > n_columns).alias("n_long"),
        )
    )


def profile_columns(
    uploads: Uploads, keywords: Sequence[str] = DATE_KEYWORDS
) -> DataFrame:
    """Return each column's kind and missing count, plus mean, exact median and standard deviation if numeric.

    A non-numeric column is classified as ``datetime`` if its name contains a keyword, otherwise as ``text``.
    """

    def parse(chunks: CsvChunks) -> DataFrame:
        value_cols = [
            F.isnotnull("value").alias("present"),
            parse_decimal("value").alias("number"),
        ]
        return chunks.cells(with_header=True).select(
            *COLUMN_KEY, "column_name", *value_cols
        )

    def analyse(cells: DataFrame, hot: HotKeys) -> DataFrame:
        aggregations = {
            "n_rows": F.count("*") - 1,
            "n_present": F.count_if("present"),
            "n_numbers": F.count("number"),
            "mean": F.avg("number"),
            "stddev": F.stddev_samp("number"),
        }
        return summarise(
            cells, [*COLUMN_KEY, "column_name"], "number", MEDIAN, aggregations, hot=hot
        )

    is_numeric = F.col("n_numbers") == F.col("n_present")
    kind = (
        F.when(is_numeric, "numeric")
        .when(matches_keywords("column_name", keywords), "datetime")
        .otherwise("text")
    )
    return uploads.by_size(parse, analyse).select(
        *COLUMN_KEY,
        "column_name",
        kind.alias("kind"),
        "n_rows",
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        *(
            F.when(is_numeric, F.col(name)).alias(name)
            for name in ("mean", "median", "stddev")
        ),
    )


def parse_date_columns(
    uploads: Uploads,
    keywords: Sequence[str] = DATE_KEYWORDS,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse every cell of the ``datetime`` columns into ``parsed``, which is null if parsing fails."""

    def parse(chunks: CsvChunks) -> DataFrame:
        return chunks.cells(named=lambda name: matches_keywords(name, keywords))

    def analyse(cells: DataFrame, hot: HotKeys) -> DataFrame:
        return with_group_stats(
            cells, COLUMN_KEY, {"has_text": F.max(is_text())}, hot=hot
        ).filter("has_text")

    parsed = parse_timestamp("value", formats).alias("parsed")
    return uploads.by_size(parse, analyse).select(
        "file_id", "record_no", "position", "column_name", parsed
    )


def column_kinds(
    chunks: CsvChunks, keywords: Sequence[str] = DATE_KEYWORDS
) -> DataFrame:
    """Return each file's column ``names`` and inferred ``kinds`` in header order. Both are empty without a header."""
    field = unless_missing(F.get("fields", F.col("index")))
    cells = chunks.records().select(
        "*", F.posexplode_outer("header").alias("index", "name")
    )
    cells = cells.withColumn("value", F.when(F.col("record_no") > 0, field))
    column_stats = cells.groupBy("file_id", "index", "name").agg(
        F.max(is_text()).alias("has_text")
    )
    kind = (
        F.when(~F.col("has_text"), "numeric")
        .when(matches_keywords("name", keywords), "datetime")
        .otherwise("text")
    )
    column_info = F.when(
        F.col("index").isNotNull(), F.struct("index", "name", kind.alias("kind"))
    )
    schemas = column_stats.groupBy("file_id").agg(
        F.sort_array(F.collect_list(column_info)).alias("columns")
    )
    return schemas.select(
        "file_id",
        F.col("columns.name").alias("names"),
        F.col("columns.kind").alias("kinds"),
    )


def typed_records(chunks: CsvChunks) -> DataFrame:
    """Parse each record into ``numbers``, ``moments`` (timestamps) and ``texts`` arrays, each in header order.

    Missing values are null. This format supports files with different schemas. For named columns, pass a single
    file's chunks to ``tolerant_csv.build_wide_table``.
    """
    # Serialize each file's kinds to a single string so their size can be measured for the join.
    kinds = materialize(
        column_kinds(chunks).select(
            "file_id", F.array_join("kinds", " ").alias("kinds")
        )
    )
    with_kinds = lookup_join(chunks.df, kinds, ["file_id"]).withColumn(
        "kinds", F.split("kinds", " ")
    )
    parsers = {
        "numeric": parse_decimal,
        "datetime": parse_timestamp,
        "text": unless_missing,
    }

    def find_indexes(kind: str) -> Column:
        return F.array_compact(
            F.transform(
                "kinds", lambda column_kind, index: F.when(column_kind == kind, index)
            )
        )

    def parse_values(kind: str) -> Column:
        return F.transform(
            F.transform(kind, lambda index: F.get("fields", index)),
            lambda text: parsers[kind](text),
        )

    with_kinds = with_columns_no_pushdown(
        with_kinds, {kind: find_indexes(kind) for kind in parsers}
    )
    records = CsvChunks(with_kinds, chunks.sep).records().filter(F.col("record_no") > 0)
    array_cols = (
        parse_values(kind).alias(name)
        for kind, name in zip(parsers, ("numbers", "moments", "texts"))
    )
    return records.select("file_id", "record_no", *array_cols)


def is_text() -> Column:
    """Return whether a cell's ``value`` is non-null and non-numeric."""
    return F.col("value").isNotNull() & parse_decimal("value").isNull()
