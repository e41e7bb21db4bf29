"""Grouped counts, percentages, rates and means. Null keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, normalize_missing
from tallyhouse.operators.ordering import sort_with_position, sort_rows
from tallyhouse.operators.reshape import explode_records, constant_rows


def count_by_group(
    df: DataFrame, *cols: str, where: Column | None = None, name: str = "n"
) -> DataFrame:
    """Count rows grouped by ``cols``, optionally filtered by ``where``."""
    filtered_df = df if where is None else df.filter(where)
    return filtered_df.groupBy(*map(column, cols)).agg(F.count("*").alias(name))


def value_counts(
    df: DataFrame, col: str, where: Column | None = None, name: str = "n"
) -> DataFrame:
    """Count each distinct value of a column, sorted by descending frequency."""
    return sort_rows(
        count_by_group(df, col, where=where, name=name), [column(name).desc(), col]
    )


def class_distribution(
    df: DataFrame, col: str, classes: Sequence | None = None, name: str = "n"
) -> DataFrame:
    """Return each class's row count and its ``percent`` of all rows.

    If ``classes`` is given, return exactly those classes, including empty ones. The total still includes all rows.
    """
    if classes is None:
        counts = count_by_group(df, col, name=name)
        counts = counts.withColumn("_total", counts.agg(F.sum(column(name))).scalar())
    else:
        class_counts = explode_records(
            {col: label, name: F.count_if(column(col) == label)} for label in classes
        )
        counts = df.agg(class_counts, F.count("*").alias("_total"))
    return counts.withColumn(
        "percent", F.try_divide(100.0 * column(name), "_total")
    ).drop("_total")


def rate_by_group(df: DataFrame, by: Sequence[str], flag_col: str) -> DataFrame:
    """Return the ``rate`` of a 0/1 column and its non-missing count ``n`` per group."""
    value = normalize_missing(df, flag_col)
    return df.groupBy(*map(column, by)).agg(
        F.count(value).alias("n"), F.avg(value).alias("rate")
    )


def rate_pivot(
    df: DataFrame,
    index_col: str,
    pivot_col: str,
    flag_col: str,
    row_order: Sequence,
    pivot_values: Sequence,
) -> DataFrame:
    """Pivot the rate of a 0/1 column into one ``<pivot_col>_<value>`` column for each of ``pivot_values``.

    The result has exactly the rows in ``row_order``, numbered by ``position``. Cells without data are null.
    """
    filtered_df = df.filter(
        column(index_col).isin(list(row_order))
        & column(pivot_col).isin(list(pivot_values))
    )
    rates = (
        filtered_df.groupBy(column(index_col))
        .pivot(pivot_col, list(pivot_values))
        .agg(F.avg(normalize_missing(df, flag_col)))
    )
    rates = rates.toDF(index_col, *(f"{pivot_col}_{value}" for value in pivot_values))
    row_labels = constant_rows(
        df.sparkSession,
        (
            {index_col: value, "position": index}
            for index, value in enumerate(row_order, start=1)
        ),
    )
    # Safe to broadcast: the filter above leaves at most one row of rates per row label.
    return row_labels.join(F.broadcast(rates), index_col, "left")


def group_means(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Return the mean of each column per group in long format, as ``variable`` and ``value``."""
    means = explode_records(
        {"variable": name, "value": F.avg(normalize_missing(df, name))} for name in cols
    )
    return df.groupBy(*map(column, by)).agg(means)


def append_total_row(
    df: DataFrame, label: str, value: str, total_label: str = "Total"
) -> DataFrame:
    """Number the rows by ``value`` descending, then ``label``, and append a grand total row.

    Empty input still produces a total row, with a null sum.
    """
    detail_df = sort_with_position(
        df.select(column(label), column(value)), [column(value).desc(), label]
    )
    total_df = detail_df.agg(
        F.lit(total_label).alias(label),
        F.sum(column(value)).alias(value),
        (F.count("*") + 1).cast("int").alias("position"),
    )
    return detail_df.unionByName(total_df)
