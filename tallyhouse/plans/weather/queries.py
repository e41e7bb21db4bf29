"""Weather jobs and reports over the tables in a data directory.

Jobs that modify the daily table work on a copy in shared scratch storage.
"""

import datetime as dt
import uuid
from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import nan_to_null
from tallyhouse.functions.labels import flag
from tallyhouse.operators.aggregates import group_means
from tallyhouse.operators.boxplots import mark_outliers
from tallyhouse.operators.cleaning import fill_median
from tallyhouse.operators.histograms import histogram_fixed
from tallyhouse.operators.timeseries import moving_average
from tallyhouse.plans.weather import dashboard, fetching, payloads, trend
from tallyhouse.plans.weather.daily import DAY_COLUMNS, DAY_KEY, MEASURES, daily_rollup
from tallyhouse.plans.weather.forecasts import forecast_errors
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.database import (
    Database,
    configured_database,
    embedded_database,
    scan_db_table,
)
from tallyhouse.sources.files import sink_append
from tallyhouse.sources.monthly_table import MonthlyTable
from tallyhouse.sources.tables import load, table_path


def weather_request_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive and forecast date ranges to request for each location and fetch date."""
    fetches = (
        load(spark, data_dir, "weather_payloads")
        .select("city", "lat", "lon", "as_of")
        .distinct()
    )
    return fetching.ingest_windows(fetches)


def weather_payload_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each fetch so that failures can be retried."""
    return payloads.validate_runs(load(spark, data_dir, "weather_payloads"))


def weather_payload_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed hourly readings of every valid fetch."""
    return payloads.scan_hourly_json(load(spark, data_dir, "weather_payloads"))


def weather_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly readings by city and date, adding the rainy flag and comfort index."""
    return daily_rollup(load(spark, data_dir, "weather_hourly")).select(
        *DAY_COLUMNS, "n_readings"
    )


def weather_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast error metrics against later observations, by city, lead time and measure."""
    return forecast_errors(load(spark, data_dir, "weather_payloads"))


def weather_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date gaps per city and how many days of each a fetch on 1 April 2024 would backfill."""
    return fetching.missing_days(load(spark, data_dir, "weather"), dt.date(2024, 4, 1))


def weather_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every dashboard panel and return the headline KPIs for all cities and dates."""
    return dashboard.run_dashboard(
        load(spark, data_dir, "weather"), new_scratch_path(spark, "weather-dashboard")
    )


def weather_prepared_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed daily rows with temperature, precipitation and comfort labels."""
    return dashboard.label_days(_load_imputed_days(spark, data_dir))


def weather_fill_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing measures in each daily row and impute them with single-pass approximate medians."""
    n_missing = sum(flag(nan_to_null(name).isNull()) for name in MEASURES)
    days = dashboard.impute_missing_values(
        load(spark, data_dir, "weather").withColumn("n_gaps", n_missing),
        rank_error=0.001,
    )
    return days.select("row_id", *DAY_KEY, *MEASURES, "is_rainy", "n_gaps")


def weather_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities and date range available in the dashboard filters."""
    return dashboard.get_filter_options(load(spark, data_dir, "weather"))


def weather_city_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default city's imputed daily rows for January and February 2024."""
    weather = load(spark, data_dir, "weather")
    return dashboard.select_days(
        weather, start=dt.date(2024, 1, 1), end=dt.date(2024, 2, 29)
    )


def weather_city_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean temperature, precipitation and wind in long format."""
    return group_means(_load_imputed_days(spark, data_dir), ["city"], MEASURES)


def weather_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing seven-row moving averages of the three measures for each city."""
    moving_avg_cols = {
        "ma_temp": "avg_temp",
        "ma_precip": "total_precip",
        "ma_wind": "avg_wind",
    }
    days = moving_average(
        _load_imputed_days(spark, data_dir), "city", ["date", "row_id"], moving_avg_cols
    )
    return days.select("row_id", *DAY_KEY, *moving_avg_cols)


def weather_moving_average_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each supported moving average window as a one-step-ahead forecast of a city's temperature."""
    return trend.backtest_windows(load(spark, data_dir, "weather"))


def weather_comfort_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily comfort index and moving average temperature from the hourly readings."""
    return trend.compute_comfort_trend(load(spark, data_dir, "weather_hourly"))


def weather_resample_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's weather by week, including weeks without data."""
    return dashboard.period_rollup(_load_imputed_days(spark, data_dir), "week")


def weather_resample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's weather by month, including months without data."""
    return dashboard.period_rollup(_load_imputed_days(spark, data_dir), "month")


def weather_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 30-bin histograms of daily temperature, precipitation and wind."""
    return histogram_fixed(
        _load_imputed_days(spark, data_dir), MEASURES
    ).withColumnRenamed("n", "n_rows")


def weather_temperature_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of daily temperature, overall and per city."""
    return dashboard.temperature_box(
        fill_median(load(spark, data_dir, "weather"), ["avg_temp"])
    )


def weather_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose temperature is outside the whiskers of their city's box plot."""
    days = fill_median(
        load(spark, data_dir, "weather").select("row_id", *DAY_KEY, "avg_temp"),
        ["avg_temp"],
    )
    flagged = mark_outliers(days, "avg_temp", ["city"], dashboard.BOX_TOLERANCE)
    return flagged.filter("is_outlier").select(*days.columns, "q1", "q3")


def _load_imputed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.impute_missing_values(load(spark, data_dir, "weather"))


def _database(spark: SparkSession) -> AbstractContextManager[Database]:
    configured_db = configured_database(spark)
    return nullcontext(configured_db) if configured_db else embedded_database(spark)
