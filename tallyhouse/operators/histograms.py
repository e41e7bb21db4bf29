"""Histogram bin edges and counts.

Bins have equal width and are numbered from 1. Each includes its lower edge, and the last also includes the
maximum. Empty bins are returned with a count ``n`` of 0. Only finite values are binned, and the range of a
constant column is padded by 0.5 on each side.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.functions.columns import column, is_finite
from tallyhouse.operators.joins import attach, shuffle_join
from tallyhouse.operators.quantiles import with_group_stats
from tallyhouse.operators.reshape import explode_records, fill_index_gaps
from tallyhouse.operators.skew import HotKeys
from tallyhouse.scratch import materialize


def histogram_fixed(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Compute a histogram with ``bins`` bins over each column's own range. ``variable`` holds the column name."""
    if bins < 1:
        raise ValueError(f"a histogram needs at least one bin, not {bins}")
    values = [F.when(is_finite(name), column(name).cast("double")) for name in cols]
    # One row per column, so this is safe to broadcast.
    ranges = df.agg(
        explode_records(
            {"_index": i, "_min": F.min(value), "_max": F.max(value)}
            for i, value in enumerate(values)
        )
    )
    unpivoted_df = df.select(
        F.posexplode(F.array(*values)).alias("_index", "_value")
    ).dropna()
    counts = _count_bins(
        unpivoted_df.join(F.broadcast(ranges), "_index"), ["_index"], F.lit(bins)
    )
    return counts.select(
        F.lit(list(cols))[F.col("_index")].alias("variable"), "*"
    ).drop("_index")


def histogram_auto(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    *,
    hue: str | None = None,
    detect_whole: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute a histogram per group, choosing the number of bins from the group's data as NumPy does.

    The number of bins is the larger of Sturges' rule and the Freedman-Diaconis rule, with the latter capped
    at ``2 * sqrt(n)``. Integer columns have a minimum bin width of 1; ``detect_whole`` also applies this to
    groups that contain only whole numbers. Classes of ``hue`` share bin edges but are counted separately.
    """
    hue_cols = [] if hue is None else [hue]
    value = F.col("_value")
    values = df.select(
        *map(column, [*by, *hue_cols]), column(col).cast("double").alias("_value")
    )
    is_integer = (
        value == F.rint(value)
        if detect_whole
        else F.lit(isinstance(df.schema[col].dataType, IntegralType))
    )
    aggregates = {
        "_n": F.count(value),
        "_min": F.min(value),
        "_max": F.max(value),
        "_whole": F.min(is_integer),
    }
    quartiles = {"_q1": 0.25, "_q3": 0.75}
    values_with_stats = with_group_stats(
        values.filter(is_finite(value)),
        by,
        aggregates,
        col=value,
        quantiles=quartiles,
        hot=hot,
    )
    return _count_bins(values_with_stats, [*by, *hue_cols], _auto_bin_count())


def histogram_stacked(
    df: DataFrame, col: str, hue: str, discrete: bool = False
) -> DataFrame:
    """Compute a histogram for each class of ``hue`` using shared bins.

    Bins are chosen by :func:`histogram_auto` by default. If ``discrete`` is set, the column must hold integers,
    and each integer from the minimum to the maximum gets its own bin. The result then contains ``col``, ``hue``,
    ``n`` and the ``bin_total`` across all classes.
    """
    if not discrete:
        return histogram_auto(df, col, hue=hue)
    non_null_df = df.filter(column(col).isNotNull())
    counts = materialize(
        non_null_df.groupBy(column(col).alias("_bin"), column(hue)).agg(
            F.count("*").alias("n")
        )
    )
    counts_with_range = attach(
        counts, counts.agg(F.min("_bin").alias("_min"), F.max("_bin").alias("_max")), []
    )
    dense_counts = fill_index_gaps(
        counts_with_range,
        [hue],
        "_bin",
        {"n": 0},
        (F.col("_min"), F.col("_max")),
        spread=True,
    )
    totals = counts.groupBy("_bin").agg(F.sum("n").alias("bin_total"))
    return shuffle_join(dense_counts, totals, ["_bin"], "left").select(
        F.col("_bin").cast(df.schema[col].dataType).alias(col),
        column(hue),
        "n",
        F.zeroifnull("bin_total").alias("bin_total"),
    )


def _auto_bin_count() -> Column:
    n = F.col("_n")
    span = F.col("_max") - F.col("_min")
    # The bit length of n - 1 equals ceil(log2(n)) and avoids rounding error at powers of two.
    sturges = F.length(F.bin(n - 1)) + 1
    freedman_diaconis = F.try_divide(
        span * F.pow(n, 1 / 3), 2 * (F.col("_q3") - F.col("_q1"))
    )
    bins = F.greatest(sturges, F.ceil(F.least(2 * F.sqrt(n), freedman_diaconis)))
    return (
        F.when(span == 0, 1)
        .when(F.col("_whole"), F.least(bins, span))
        .otherwise(bins)
        .cast("int")
    )


def _count_bins(df: DataFrame, by: Sequence[str], bins: Column) -> DataFrame:
    """Count ``_value`` per group in ``bins`` equal-width bins between each row's ``_min`` and ``_max``."""
    padding = F.when(F.col("_min") == F.col("_max"), 0.5).otherwise(0.0)
    start = F.col("_min") - padding
    values_with_range = df.withColumns(
        {"_low": start, "_span": F.col("_max") + padding - start, "_bins": bins}
    )

    low = F.col("_low")
    span = F.col("_span")
    num_bins = F.col("_bins")
    bin_number = F.col("bin")
    assigned_bin = (
        F.least(
            F.floor(F.try_divide((F.col("_value") - low) * num_bins, span)),
            num_bins - 1,
        )
        + 1
    )
    counts = values_with_range.groupBy(
        *map(column, by), low, span, num_bins, assigned_bin.alias("bin")
    ).agg(F.count("*").alias("n"))
    return fill_index_gaps(counts, by, "bin", {"n": 0}, (F.lit(1), num_bins)).select(
        *map(column, by),
        bin_number.cast("int"),
        (low + (bin_number - 1) * span / num_bins).alias("lower_edge"),
        (low + bin_number * span / num_bins).alias("upper_edge"),
        "n",
    )
