"""Sorting, top-k selection and row numbering without moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.operators.joins import attach
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize


def sort_keys(keys: Sequence[ColumnOrName]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort keys. Expressions such as ``F.desc("n")`` are unchanged."""
    return [
        column(key).asc_nulls_last() if isinstance(key, str) else key for key in keys
    ]


def sort_rows(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Sort by one or more keys. Strings are ordered by code point."""
    return df.orderBy(*sort_keys(keys))


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[ColumnOrName] | None = None
) -> DataFrame:
    """Return up to ``n`` rows. The result is deterministic only if ``order_by`` is given."""
    return (sort_rows(df, order_by) if order_by else df).limit(n)


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int = 3) -> DataFrame:
    """Return the first ``k`` rows sorted by ``order_by``, with a 1-based ``position`` as the first column."""
    top_df = (
        sort_rows(df, order_by)
        .limit(k)
        .coalesce(1)
        .sortWithinPartitions(*sort_keys(order_by))
    )
    # The generated ids are consecutive within a single partition.
    return top_df.select(
        (F.monotonically_increasing_id() + 1).cast("int").alias("position"), "*"
    )


def add_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "position"
) -> DataFrame:
    """Sort by ``order_by`` and add a global 1-based row number.

    The table is range-partitioned and sorted in parallel. Each row number is the row's position in its partition
    plus the row count of all preceding partitions. Partition boundaries are sampled, so the sort is materialized.
    """
    position_cols = {
        "_slice": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(sort_rows(df, order_by).withColumns(position_cols))
    # Safe to collect: one row per partition, regardless of table size.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.count("*"), F.max("_place")).collect()
    )
    offsets, cumulative_count = {}, 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    row_number = F.col("_place") + F.expr(f"array({offsets_sql})[_slice]")
    return sorted_df.withColumn(output_col, row_number).drop("_slice", "_place")


def add_row_number_by_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, sorted by ``order_by``. Skewed groups are split across tasks."""

    def add_window_row_number(input_df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*map(column, by)).orderBy(*sort_keys(order_by))
        return input_df.withColumn(output_col, F.row_number().over(window).cast("long"))

    hot = HotKeys.find(df, by) if hot is None else hot
    if not hot:
        return add_window_row_number(df)
    non_skewed_df, skewed_df = hot.split(df)
    numbered_df = add_row_number(skewed_df, [*by, *order_by], output_col)
    group_starts = materialize(
        numbered_df.groupBy(*map(column, by)).agg(
            F.min(column(output_col)).alias("_first")
        )
    )
    renumbered_df = attach(numbered_df, group_starts, by).withColumn(
        output_col, column(output_col) - F.col("_first") + 1
    )
    return add_window_row_number(non_skewed_df).unionByName(
        renumbered_df.drop("_first")
    )


def sort_with_position(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort report rows and add a 1-based integer ``position`` column."""
    return add_row_number(df, order_by).withColumn(
        "position", F.col("position").cast("int")
    )
