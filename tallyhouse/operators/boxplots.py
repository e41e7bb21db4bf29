"""Exact box plot statistics for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.operators.cleaning import drop_missing
from tallyhouse.operators.quantiles import QUARTILES, with_group_stats

WHISKER_IQR_MULTIPLIER = 1.5


def mark_outliers(
    df: DataFrame, col: str, by: Sequence[str] = (), tolerance: float = 0.0
) -> DataFrame:
    """Add group quartiles and an ``is_outlier`` flag, dropping rows where ``col`` is missing.

    A value is an outlier if it is more than ``1.5 * IQR + tolerance`` below Q1 or above Q3.
    """
    quartiles_df = with_group_stats(
        drop_missing(df, [col]), by, col=col, quantiles=QUARTILES
    )
    q1, q3 = F.col("q1"), F.col("q3")
    iqr_margin = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    is_inlier = (
        column(col)
        .cast("double")
        .between(q1 - iqr_margin - tolerance, q3 + iqr_margin + tolerance)
    )
    return quartiles_df.withColumn("is_outlier", ~is_inlier)


def box_stats(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    tolerance: float = 0.0,
    outlier_counts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the count, quartiles, whiskers and outlier count for each group with non-missing values.

    Whiskers extend to the most extreme non-outlier values. ``outlier_counts`` maps additional output column
    names to conditions; each column counts the outliers that match its condition.
    """
    is_outlier = F.col("is_outlier")
    inlier_value = F.when(~is_outlier, column(col).cast("double"))
    extra_conditions = {
        name: is_outlier & condition
        for name, condition in (outlier_counts or {}).items()
    }
    stats_df = (
        mark_outliers(df, col, by, tolerance)
        .groupBy(*map(column, by))
        .agg(
            F.count("*").alias("n"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in {
                    "n_outliers": is_outlier,
                    **extra_conditions,
                }.items()
            ),
        )
    )
    return stats_df.filter(F.col("n") > 0)
