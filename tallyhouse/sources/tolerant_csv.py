"""Read CSV uploads into a table with one named, typed column per header field."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.functions.csv_text import SEPARATOR, unless_missing
from tallyhouse.functions.text import parse_decimal
from tallyhouse.operators.cleaning import coerce_date_columns
from tallyhouse.sources.csv_chunks import CsvChunks, chunk_pages
from tallyhouse.sources.text_pages import read_pages

MAX_LAYOUTS = 100


def scan_csv_any_encoding(
    spark: SparkSession, path: str, sep: str = SEPARATOR
) -> DataFrame:
    """Read a file, or all files under a directory, with :func:`build_wide_table`. Encodings may differ by file."""
    return build_wide_table(chunk_pages(read_pages(spark, path), sep))


def build_wide_table(chunks: CsvChunks) -> DataFrame:
    """Union the records of one or more uploads by column name, filling missing columns with null.

    Numeric columns are cast to ``bigint`` or ``double``, and string columns with date-like names are parsed. Duplicate
    names in a header (case-insensitive) get a numeric suffix, as in ``price_2``, and an empty name becomes ``unnamed``.
    """
    headers_df = (
        chunks.df.filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.min("file_name").alias("file"))
    )
    headers = [
        row.header for row in headers_df.orderBy("file", "header").take(MAX_LAYOUTS + 1)
    ]
    if not 0 < len(headers) <= MAX_LAYOUTS:
        raise ValueError(
            f"a table needs files with at least one and at most {MAX_LAYOUTS} different headers"
        )
    layouts = [_deduplicate_column_names(header) for header in headers]
    names = {key: name for layout in layouts for key, name in layout.items()}
    indexes = F.lit(
        [
            [list(layout).index(key) if key in layout else -1 for key in names]
            for layout in layouts
        ]
    )
    indexed_df = chunks.df.withColumn(
        "indexes", F.get(indexes, F.array_position(F.lit(headers), F.col("header")) - 1)
    )
    records = CsvChunks(indexed_df, chunks.sep).records().filter(F.col("record_no") > 0)
    fields = (
        unless_missing(F.get("fields", F.col("indexes")[i])) for i in range(len(names))
    )
    return coerce_date_columns(
        _cast_numeric_columns(records.select(*fields).toDF(*names.values()))
    )


def _deduplicate_column_names(header: list[str]) -> dict[str, str]:
    """Return a unique name for each field, keyed by its lowercase form since Spark ignores case in column names."""
    names = {}
    for field in header:
        base_name = field or "unnamed"
        candidates = itertools.chain(
            [base_name], (f"{base_name}_{suffix}" for suffix in itertools.count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return names


def _cast_numeric_columns(df: DataFrame) -> DataFrame:
    def infer_type(name: str) -> Column:
        text, number = column(name), parse_decimal(name)
        return (
            F.when(F.count(number) < F.count(text), "string")
            .when(
                F.count(F.when(number.isNotNull(), text.try_cast("bigint")))
                < F.count(text),
                "double",
            )
            .otherwise("bigint")
        )

    dtypes = df.agg(*map(infer_type, df.columns)).first()
    return df.select(
        *(
            column(name).cast(dtype).alias(name)
            for name, dtype in zip(df.columns, dtypes)
        )
    )
