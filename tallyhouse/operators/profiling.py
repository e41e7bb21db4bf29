"""Table profiling: row counts, null counts, distinct values and column statistics."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, normalize_missing
from tallyhouse.operators.cleaning import column_medians
from tallyhouse.operators.ordering import add_row_number, top_k
from tallyhouse.operators.quantiles import QUARTILES
from tallyhouse.operators.reshape import explode_records, constant_rows, union_all
from tallyhouse.operators.selection import select_by_type

_SKETCHES_PER_COLUMN = 64


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each of the named tables."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )


def table_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return each column's position, type and null count, plus the table's row and column counts, in one pass."""
    all_cols = df.columns
    selected_cols = all_cols if cols is None else cols
    counts = df.agg(
        F.count("*").alias("n_rows"),
        F.array(*(F.count(column(name)) for name in selected_cols)).alias("present"),
    )
    profile_records = explode_records(
        {
            "column_name": name,
            "position": all_cols.index(name) + 1,
            "data_type": df.schema[name].dataType.simpleString(),
            "n_null": F.col("n_rows") - F.col("present")[index],
        }
        for index, name in enumerate(selected_cols)
    )
    return counts.select(
        profile_records, "n_rows", F.lit(len(all_cols)).alias("n_columns")
    )


def distinct_values(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """Return a column's sorted distinct values, nulls last, as ``position``, ``value`` and ``n_distinct``.

    ``n_distinct`` is the total distinct count, regardless of ``limit``.
    """
    values = df.select(column(col).alias("value")).distinct()
    if limit is None:
        ranked = values = add_row_number(values, ["value"])
    else:
        ranked = top_k(values, ["value"], limit)
    n_distinct = values.agg(F.count("*")).scalar().alias("n_distinct")
    return ranked.select(F.col("position").cast("long"), "value", n_distinct)


def value_bounds(df: DataFrame, col: str) -> DataFrame:
    """Return one row with a column's ``min_value`` and ``max_value``."""
    value = normalize_missing(df, col)
    return df.agg(F.min(value).alias("min_value"), F.max(value).alias("max_value"))


def column_stats(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Return the count, mean, exact median, sample standard deviation, min and max of numeric columns.

    Defaults to all numeric columns. Missing values are excluded per column.
    """
    cols = select_by_type(df, "numeric").columns if cols is None else cols
    if not cols:
        raise ValueError("there is no numeric column to describe")
    medians = column_medians(df, cols)

    def build_stats_record(name: str) -> dict:
        value = normalize_missing(df, name).cast("double")
        return {
            "column_name": name,
            "n": F.count(value),
            "mean": F.avg(value),
            "median": F.lit(medians[name]).cast("double"),
            "stddev": F.stddev_samp(value),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }

    return df.agg(explode_records(map(build_stats_record, cols)))


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact ``n_present`` and approximate ``n_distinct`` (about 1% error) in one pass.

    Values are hash-partitioned across many small HyperLogLog++ sketches, whose estimates are summed. These merge
    in parallel and cost less than one large sketch. Row order and duplicates do not affect the estimate.
    """
    names = df.columns
    hashes = [
        F.when(column(name).isNotNull(), F.xxhash64(column(name))) for name in names
    ]
    unpivoted = df.select(F.posexplode(F.array(*hashes)).alias("index", "hash"))
    placeholders = constant_rows(
        df.sparkSession, ({"index": index} for index in range(len(names)))
    )
    return (
        union_all([unpivoted, placeholders])
        .groupBy("index", F.pmod("hash", F.lit(_SKETCHES_PER_COLUMN)))
        .agg(
            F.count("hash").alias("n_present"),
            F.approx_count_distinct("hash").alias("n_distinct"),
        )
        .groupBy(F.lit(names)[F.col("index")].alias("column_name"))
        .agg(
            F.sum("n_present").alias("n_present"),
            F.sum("n_distinct").alias("n_distinct"),
        )
    )


def approx_quartiles(
    df: DataFrame, by: Sequence[str], cols: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Estimate the quartiles of each ``measure`` per group in one pass, with its exact count ``n``.

    An estimate's rank is off by at most ``rank_error`` times ``n``.
    """

    def build_quartile_record(name: str) -> dict:
        value = normalize_missing(df, name).cast("double")
        estimates = F.percentile_approx(
            value, list(QUARTILES.values()), math.ceil(2 / rank_error)
        )
        quartiles = {
            quartile: F.get(estimates, index)
            for index, quartile in enumerate(QUARTILES)
        }
        return {"measure": name, "n": F.count(value), **quartiles}

    return df.groupBy(*map(column, by)).agg(
        explode_records(map(build_quartile_record, cols))
    )
