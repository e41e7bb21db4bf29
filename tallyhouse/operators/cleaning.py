"""Drop or impute missing values and parse date columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.columns import column, normalize_missing
from tallyhouse.functions.dates import DATE_FORMATS, parse_timestamp
from tallyhouse.operators.quantiles import MEDIAN, summarise
from tallyhouse.operators.reshape import explode_records
from tallyhouse.operators.skew import ALL_LARGE, ALL_SMALL
from tallyhouse.session import get_skew_threshold_rows

# English and Russian substrings that identify date or time columns by name.
DATE_KEYWORDS = ("date", "time", "дата", "время")

# A median task merges value counts rather than rows, so it can handle this multiple of the skew threshold.
_COLLECTED_MEDIAN_FACTOR = 10


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``cols`` is null or NaN."""
    for name in cols:
        # The plain null check allows predicate pushdown to Parquet and JDBC scans.
        df = df.filter(
            column(name).isNotNull() & normalize_missing(df, name).isNotNull()
        )
    return df


def column_medians(
    df: DataFrame, cols: Sequence[str], relative_error: float | None = None
) -> dict[str, float | None]:
    """Return each column's global median, or ``None`` if it has no non-missing values.

    Medians are exact by default. With a ``relative_error`` such as 0.001, they are approximated in one pass
    using a quantile sketch, with a rank error of at most that fraction of the value count.
    """
    values = {name: normalize_missing(df, name).cast("double") for name in cols}
    if relative_error is not None:
        approx_medians = [
            F.percentile_approx(value, 0.5, math.ceil(2 / relative_error))
            for value in values.values()
        ]
        return dict(zip(cols, df.agg(*approx_medians).first()))
    unpivoted_df = df.select(
        explode_records(
            {"index": index, "value": values[name]} for index, name in enumerate(cols)
        )
    )
    is_small = df.count() <= _COLLECTED_MEDIAN_FACTOR * get_skew_threshold_rows(
        df.sparkSession
    )
    medians = summarise(
        unpivoted_df,
        ["index"],
        "value",
        MEDIAN,
        hot=ALL_SMALL if is_small else ALL_LARGE,
    )
    median_by_index = {row["index"]: row["median"] for row in medians.collect()}
    return {name: median_by_index.get(index) for index, name in enumerate(cols)}


def fill_median(
    df: DataFrame, cols: Sequence[str], relative_error: float | None = None
) -> DataFrame:
    """Impute null and NaN values with each column's global median, skipping columns that are not in ``df``.

    Medians are computed eagerly and added to the plan as literals, so downstream filters cannot change them.
    """
    existing_cols = [name for name in cols if name in df.columns]
    if not existing_cols:
        return df
    medians = column_medians(df, existing_cols, relative_error)
    return df.withColumns(
        {
            name: F.coalesce(normalize_missing(df, name), F.lit(medians[name]))
            for name in existing_cols
        }
    )


def fill_flag(df: DataFrame, col: str, value: int = 0) -> DataFrame:
    """Cast a 0/1 column to integer and fill its missing values. Do nothing if the column does not exist."""
    if col not in df.columns:
        return df
    return df.withColumn(
        col, F.coalesce(normalize_missing(df, col).cast("int"), F.lit(value))
    )


def coerce_date_columns(
    df: DataFrame,
    keywords: Sequence[str] = DATE_KEYWORDS,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse string columns whose name contains a keyword as timestamps. Unparseable values become null.

    Keywords are matched as substrings, so a column named ``candidate`` also matches.
    """
    date_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType)
        and any(keyword in field.name.lower() for keyword in keywords)
    ]
    return df.withColumns({name: parse_timestamp(name, formats) for name in date_cols})
