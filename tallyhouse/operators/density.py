"""Gaussian kernel density estimation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, is_finite
from tallyhouse.operators.joins import attach
from tallyhouse.operators.reshape import explode_range
from tallyhouse.scratch import materialize

# Number of bandwidths by which the evaluation grid extends past the minimum and maximum.
_GRID_PADDING_BANDWIDTHS = 3
# Binning at this resolution changes a kernel by under 0.2%, even eight bandwidths from its centre.
_CELLS_PER_BANDWIDTH = 64


def kde(
    df: DataFrame,
    col: str,
    by: Sequence[str] = (),
    num_points: int = 200,
    approximate: bool = False,
) -> DataFrame:
    """Estimate each group's ``density`` on an evenly spaced grid ``x``, indexed by ``point``.

    The bandwidth follows Scott's rule, and each group is normalised independently. Non-finite values are
    ignored, and groups with fewer than two distinct values are omitted. Equal values are aggregated before
    the kernels are evaluated. For continuous columns, set ``approximate`` to also bin nearby values, which
    makes the cost beyond two scans nearly independent of table size.
    """
    if num_points < 2:
        raise ValueError(f"a curve needs at least two points, not {num_points}")
    keys = [column(key) for key in by]
    value = F.col("_value")
    bandwidth = F.col("_bandwidth")
    low = F.col("_low")
    high = F.col("_high")
    values = df.select(*keys, column(col).cast("double").alias("_value")).filter(
        is_finite(value)
    )

    scott_bandwidth = F.stddev_samp(value) * F.pow(F.count(value), -0.2)
    group_stats = values.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.when(F.min(value) < F.max(value), scott_bandwidth).alias("_bandwidth"),
        (F.min(value) - _GRID_PADDING_BANDWIDTHS * scott_bandwidth).alias("_low"),
        (F.max(value) + _GRID_PADDING_BANDWIDTHS * scott_bandwidth).alias("_high"),
    )
    bin_key = (
        F.floor((value - low) / bandwidth * _CELLS_PER_BANDWIDTH)
        if approximate
        else value
    )
    centre = F.avg(value) if approximate else F.min(value)
    kernels = (
        attach(values, materialize(group_stats), by)
        .filter(bandwidth > 0)
        .groupBy(*keys, "_n", bandwidth, low, high, bin_key.alias("_cell"))
        .agg(F.count("*").alias("_weight"), centre.alias("_centre"))
    )

    x = low + (F.col("point") - 1) * (high - low) / (num_points - 1)
    scaled_distance = (x - F.col("_centre")) / bandwidth
    kernel_density = F.exp(-scaled_distance * scaled_distance / 2) / (
        bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        explode_range(kernels, "point", F.lit(1), F.lit(num_points))
        .withColumn("point", F.col("point").cast("int"))
        .groupBy(*keys, "point")
        .agg(
            F.min(x).alias("x"),
            F.sum(kernel_density * F.col("_weight") / F.col("_n")).alias("density"),
        )
    )
