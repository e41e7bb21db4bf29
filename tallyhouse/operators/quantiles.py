"""Exact quantiles for groups of any size.

Spark's ``percentile`` buffers a group's values in a single task's memory, so it is used only for groups
that are known to be small. Large groups use iterative histogram refinement: values are counted in narrow
buckets, and only the buckets containing a target rank are kept and split further. Each iteration is a scan
with map-side aggregation that neither sorts nor shuffles the input rows. Two iterations usually suffice.

Each scan must see the same values. Floating-point sums can be nondeterministic, so materialize them first.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column, nan_to_null
from tallyhouse.operators.joins import attach
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize
from tallyhouse.session import get_skew_threshold_rows

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# The initial buckets are about 0.1% wide at every magnitude, so the value range need not be known up front.
_BUCKETS_PER_LOG_UNIT = 1024
_BUCKET_LIMIT = 1_000_000
_NULL_BUCKET = 3 * _BUCKET_LIMIT
_SPLITS_PER_BUCKET = 4096
_UNSTABLE_INPUT_MESSAGE = "the values changed between two scans for their quantiles; materialize the input first"


def summarise(
    df: DataFrame,
    by: Sequence[str],
    col: ColumnOrName,
    quantiles: Mapping[str, float],
    aggs: Mapping[str, Column] | None = None,
    *,
    weight: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group with the aggregates ``aggs`` and the named exact quantiles of ``col``.

    Quantile ``p`` is interpolated linearly at zero-based position ``p * (n - 1)`` of the sorted values.
    Null and NaN are ignored. ``weight`` names a column of positive row frequencies. Pass ``hot`` if the
    hot keys are already known; it may be keyed by a subset of the columns in ``by``.
    """
    aggs = aggs or {}
    frequency = column(weight) if weight else F.lit(1)

    def summarise_small_groups(input_df: DataFrame) -> DataFrame:
        percentiles = F.percentile(_as_number(col), list(quantiles.values()), frequency)
        return _expand_quantile_columns(
            _aggregate(input_df, by, {**aggs, "_quantiles": percentiles}), quantiles
        )

    hot = HotKeys.find(df, by) if hot is None else hot
    if not hot:
        return summarise_small_groups(df)
    small_groups, large_groups = hot.split(df)
    large_summary = _summarise_large_groups(
        large_groups, by, col, quantiles, aggs, frequency
    )
    return (
        summarise_small_groups(small_groups).unionByName(large_summary)
        if by
        else large_summary
    )


def with_group_stats(
    df: DataFrame,
    by: Sequence[str],
    aggs: Mapping[str, Column] | None = None,
    *,
    col: ColumnOrName | None = None,
    quantiles: Mapping[str, float] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the group's aggregates ``aggs`` and, optionally, exact ``quantiles`` of ``col`` to every row.

    Equivalent to a window over the whole group, but large groups are aggregated in parallel and the
    results joined back. Each of ``aggs`` must be a single aggregate function.
    """
    aggs = aggs or {}
    if not by:
        global_stats = (
            summarise(df, by, col, quantiles, aggs, hot=hot)
            if quantiles
            else _aggregate(df, by, aggs)
        )
        return attach(df, materialize(global_stats), by)
    group_window = Window.partitionBy(*map(column, by))

    def with_window_stats(input_df: DataFrame) -> DataFrame:
        stats = {name: agg.over(group_window) for name, agg in aggs.items()}
        if not quantiles:
            return input_df.withColumns(stats)
        stats["_quantiles"] = F.percentile(
            _as_number(col), list(quantiles.values())
        ).over(group_window)
        return _expand_quantile_columns(input_df.withColumns(stats), quantiles)

    hot = HotKeys.find(df, by) if hot is None else hot
    if not hot:
        return with_window_stats(df)
    small_groups, large_groups = hot.split(df)
    if quantiles:
        summary = _summarise_large_groups(
            large_groups, by, col, quantiles, aggs, F.lit(1)
        )
    else:
        summary = _aggregate(large_groups, by, aggs)
    return with_window_stats(small_groups).unionByName(
        attach(large_groups, materialize(summary), by)
    )


def _as_number(col: ColumnOrName) -> Column:
    return nan_to_null(column(col).cast("double"))


def _expand_quantile_columns(
    df: DataFrame, quantiles: Mapping[str, float]
) -> DataFrame:
    quantile_cols = {
        name: F.get("_quantiles", index) for index, name in enumerate(quantiles)
    }
    return df.withColumns(quantile_cols).drop("_quantiles")


def _aggregate(
    df: DataFrame, by: Sequence[str], aggs: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*map(column, by)).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )


def _summarise_large_groups(
    df: DataFrame,
    by: Sequence[str],
    col: ColumnOrName,
    quantiles: Mapping[str, float],
    aggs: Mapping[str, Column],
    weight: Column,
) -> DataFrame:
    values = df.select(
        *map(column, by), _as_number(col).alias("_value"), weight.alias("_weight")
    )
    quantiles_df = _search_quantiles(values, by, quantiles)
    if not aggs:
        return quantiles_df
    # Merge each group's two partial rows with a union and an aggregation, which works even without a join key.
    partials = union_all([_aggregate(df, by, aggs), quantiles_df])
    return _aggregate(
        partials,
        by,
        {name: F.first(column(name), True) for name in (*aggs, *quantiles)},
    )


def _search_quantiles(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Narrow each target rank down to a bucket with one distinct value, then interpolate between buckets.

    A bucket holds ``_n`` values from ``_low`` to ``_high``. ``_before`` of its group's ``_total`` values
    are smaller. Nulls go into a zero-count bucket so that all-null groups are preserved.
    """
    keys = [column(key) for key in by]
    positions = [(F.col("_total") - 1) * float(p) for p in quantiles.values()]
    has_target_rank = reduce(
        or_, (_contains_rank(fn(pos)) for pos in positions for fn in (F.floor, F.ceil))
    )

    values = values.withColumn("_band", _log_bucket(F.col("_value")))
    # The range of doubles bounds the number of log buckets per group, regardless of its row count.
    window = Window.partitionBy(*keys)
    buckets = _aggregate_buckets(values, [*keys, "_band"]).withColumns(
        {
            "_total": F.sum("_n").over(window),
            "_before": F.sum("_n").over(window.orderBy("_low")) - F.col("_n"),
        }
    )
    resolved = []
    while True:
        buckets = materialize(buckets.filter(has_target_rank | (F.col("_total") == 0)))
        resolved.append(buckets.filter(F.col("_low").eqNullSafe(F.col("_high"))))
        unresolved = buckets.filter(F.col("_low") < F.col("_high"))
        if unresolved.isEmpty():
            break
        buckets = _split_buckets(values, unresolved, by)
    quantile_cols = [
        _interpolate(pos).alias(name) for name, pos in zip(quantiles, positions)
    ]
    return union_all(resolved).groupBy(*keys).agg(*quantile_cols)


def _log_bucket(value: Column) -> Column:
    magnitude = F.least(
        F.rint(F.log(F.abs(value)) * _BUCKETS_PER_LOG_UNIT), F.lit(_BUCKET_LIMIT)
    )
    return F.coalesce(
        (F.signum(value) * (magnitude + _BUCKET_LIMIT)).cast("int"), F.lit(_NULL_BUCKET)
    )


def _aggregate_buckets(values: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    n = F.sum(F.when(F.col("_value").isNull(), 0).otherwise(F.col("_weight")))
    return values.groupBy(*keys).agg(
        n.alias("_n"), F.min("_value").alias("_low"), F.max("_value").alias("_high")
    )


def _split_buckets(
    values: DataFrame, buckets: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Split each bucket by distinct value if it fits in one task, otherwise into equal-width sub-buckets."""
    keys = [column(key) for key in by]
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    bucket_values = attach(values, buckets, [*by, "_band"]).filter(
        value.between(low, high)
    )
    child_key = F.when(
        F.col("_n") <= get_skew_threshold_rows(values.sparkSession), value
    ).otherwise(F.rint((value - low) / (high - low) * _SPLITS_PER_BUCKET))
    parent_cols = [*keys, "_band", "_total", "_before", F.col("_n").alias("_whole")]
    sub_buckets = _aggregate_buckets(
        bucket_values, [*parent_cols, child_key.alias("_part")]
    ).drop("_part")
    parent_window = Window.partitionBy(*keys, "_before")
    rank_offset = (
        F.col("_before") + F.sum("_n").over(parent_window.orderBy("_low")) - F.col("_n")
    )
    counts_match = F.sum("_n").over(parent_window) == F.col("_whole")
    return sub_buckets.withColumn(
        "_before",
        F.when(counts_match, rank_offset).otherwise(
            F.raise_error(_UNSTABLE_INPUT_MESSAGE)
        ),
    ).drop("_whole")


def _contains_rank(rank: Column) -> Column:
    return (F.col("_before") <= rank) & (rank < F.col("_before") + F.col("_n"))


def _interpolate(position: Column) -> Column:
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("_low")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("_low")))
    pos = F.max(position)
    interpolated = (F.ceil(pos) - pos) * lower + (pos - F.floor(pos)) * upper
    return F.when(lower == upper, lower).otherwise(interpolated)
