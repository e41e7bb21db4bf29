"""Daily aggregation of hourly readings, shared by the batch and streaming jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column, nan_to_null
from tallyhouse.functions.labels import flag
from tallyhouse.operators.dedup import dedup_keep_first

DAY_KEY = ("city", "date")
HOURLY_MEASURES = ("temperature", "precipitation", "wind_speed")
MEASURES = ("avg_temp", "total_precip", "avg_wind")
DAY_COLUMNS = (*DAY_KEY, *MEASURES, "is_rainy", "comfort_index")
PARTS = ("all", "history", "forecast")

RAIN_THRESHOLD_MM = 1.0
# Comfort index penalties per mm of rain, per m/s of wind and per degree of deviation from the ideal temperature.
RAIN_PENALTY = 3.0
WIND_PENALTY = 0.7
TEMPERATURE_PENALTY = 0.6
IDEAL_TEMPERATURE = 20.0


def comfort_index(
    temp: ColumnOrName, precip: ColumnOrName, wind: ColumnOrName
) -> Column:
    """Compute the comfort index: 0 for an ideal day, with penalties for rain, wind and temperature deviation."""
    return (
        -RAIN_PENALTY * nan_to_null(precip)
        - WIND_PENALTY * nan_to_null(wind)
        - TEMPERATURE_PENALTY * F.abs(nan_to_null(temp) - IDEAL_TEMPERATURE)
    )


def daily_rollup(
    hourly: DataFrame, group_cols: Sequence[ColumnOrName] = ("city",)
) -> DataFrame:
    """Aggregate by group and date of ``ts`` into the daily measures, rainy flag, comfort index and ``n_readings``.

    Rows are not deduplicated. Null and NaN values are ignored, so a day with only missing values has null means
    and zero precipitation.
    """
    days = hourly.groupBy(*group_cols, F.col("ts").cast("date").alias("date")).agg(
        F.avg(nan_to_null("temperature")).alias("avg_temp"),
        F.zeroifnull(F.sum(nan_to_null("precipitation"))).alias("total_precip"),
        F.avg(nan_to_null("wind_speed")).alias("avg_wind"),
        F.count("*").alias("n_readings"),
    )
    return score_days(days)


def score_days(days: DataFrame) -> DataFrame:
    """Derive ``is_rainy`` and ``comfort_index`` from the daily measures."""
    # Round so that a total of exactly 1 mm counts as dry regardless of floating-point summation order.
    is_rainy = flag(F.round("total_precip", 6) > RAIN_THRESHOLD_MM)
    return days.withColumns(
        {"is_rainy": is_rainy, "comfort_index": comfort_index(*MEASURES)}
    )


def rollup_complete_days(hourly: DataFrame, min_readings: int = 24) -> DataFrame:
    """Roll up the latest record for each city and hour, keeping days with at least ``min_readings`` readings."""
    readings = hourly.withColumns({name: nan_to_null(name) for name in HOURLY_MEASURES})
    latest = dedup_keep_first(
        readings, ["ts", "city"], ["received_at", *HOURLY_MEASURES], keep="last"
    )
    return (
        daily_rollup(latest)
        .filter(F.col("n_readings") >= min_readings)
        .select(*DAY_COLUMNS)
    )


def split_history_forecast(
    days: DataFrame, as_of: ColumnOrName, part: str
) -> DataFrame:
    """Filter to ``"history"`` (before ``as_of``), ``"forecast"`` (on or after ``as_of``) or ``"all"``."""
    if part not in PARTS:
        raise ValueError(f"part must be one of {PARTS}, not {part!r}")
    is_past = F.col("date") < column(as_of)
    return (
        days
        if part == "all"
        else days.filter(is_past if part == "history" else ~is_past)
    )
