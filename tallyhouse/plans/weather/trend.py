"""Moving-average forecasts and backtesting of their window sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.cleaning import drop_missing, fill_median
from tallyhouse.operators.reshape import explode_records
from tallyhouse.operators.timeseries import moving_average
from tallyhouse.plans.weather.daily import DAY_COLUMNS, DAY_KEY, daily_rollup
from tallyhouse.plans.weather.ingest import first_writes
from tallyhouse.scratch import materialize

WINDOWS = range(3, 31)
DEFAULT_WINDOW = 7


def compute_comfort_trend(hourly: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return each city-day with its comfort index and the moving average temperature ``ma_temp``.

    Missing daily means are imputed with the median of all days; the comfort index stays null for those days.
    """
    daily = materialize(daily_rollup(hourly).select(*DAY_COLUMNS))
    imputed = fill_median(daily, ["avg_temp", "avg_wind"])
    return moving_average(imputed, "city", ["date"], {"ma_temp": "avg_temp"}, window)


def backtest_windows(
    weather: DataFrame, measure: str = "avg_temp", windows: Sequence[int] = WINDOWS
) -> DataFrame:
    """Return the MAE and RMSE of one-step-ahead moving-average forecasts per city and window size in rows.

    Missing values are dropped, not imputed. Days are deduplicated, so the date range bounds each city's partition size.
    """
    daily = drop_missing(
        first_writes(weather.select("row_id", *DAY_KEY, measure)), [measure]
    )
    city_window = Window.partitionBy("city").orderBy("date")
    offsets = range(1, max(windows) + 1)
    lags = [
        F.lag(measure, offset).over(city_window).alias(f"lag_{offset}")
        for offset in offsets
    ]
    n_earlier = (F.row_number().over(city_window) - 1).alias("n_earlier")
    history = daily.select(
        "city", measure, n_earlier, *lags, F.lit(0.0).alias("sum_0")
    ).filter("n_earlier > 0")
    # Build each sum from the previous one; fully expanded expressions would exceed the JVM's code size limit.
    for offset in offsets:
        history = history.withColumn(
            f"sum_{offset}", F.col(f"sum_{offset - 1}") + F.zeroifnull(f"lag_{offset}")
        )

    window_sums = explode_records(
        {"window_rows": window, "total": F.col(f"sum_{window}")} for window in windows
    )
    forecast = F.col("total") / F.least("n_earlier", "window_rows")
    errors = history.select("city", measure, "n_earlier", window_sums).withColumn(
        "error", forecast - F.col(measure)
    )
    return errors.groupBy("city", "window_rows").agg(
        F.count("*").alias("n_forecasts"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
    )
