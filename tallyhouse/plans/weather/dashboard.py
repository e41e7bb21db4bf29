"""Weather dashboard: impute, label and filter the daily table, then compute each panel."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column, null_to_false
from tallyhouse.functions.formatting import percent_text, format_quantity
from tallyhouse.functions.labels import bin_labels, map_values
from tallyhouse.operators.aggregates import group_means
from tallyhouse.operators.boxplots import box_stats
from tallyhouse.operators.cleaning import fill_flag, fill_median
from tallyhouse.operators.histograms import histogram_fixed
from tallyhouse.operators.joins import attach
from tallyhouse.operators.profiling import distinct_values, value_bounds
from tallyhouse.operators.selection import filter_keys_dates, project_columns
from tallyhouse.operators.timeseries import PERIODS, moving_average, resample
from tallyhouse.plans.weather.daily import MEASURES, comfort_index
from tallyhouse.plans.weather.trend import DEFAULT_WINDOW, WINDOWS
from tallyhouse.sources.files import sink_parquet, sink_tables

# Bin edges in °C and mm; each bin includes its upper edge.
TEMPERATURE_EDGES = (-100, 5, 20, 50)
TEMPERATURE_LABELS = ("cold", "mild", "hot")
PRECIPITATION_EDGES = (-0.1, 0.1, 5, 100)
PRECIPITATION_LABELS = ("none", "light", "heavy")
COMFORT_LABELS = {True: "comfortable", False: "uncomfortable"}
DISPLAY_COLUMNS = ("row_id", "date", "city", *MEASURES, "is_rainy", "comfort_index")

# Stored measures have few decimal places and often fall exactly on a whisker boundary.
BOX_TOLERANCE = 1e-9


@dataclass(frozen=True)
class DashboardView:
    """User-selected filters and display options. ``None`` disables the city filter or a date bound."""

    cities: Sequence[str] | None = None
    start: dt.date | None = None
    end: dt.date | None = None
    measure: str = "avg_temp"
    window: int = DEFAULT_WINDOW
    period: str = "week"

    def __post_init__(self) -> None:
        for name, choices in {
            "measure": MEASURES,
            "window": WINDOWS,
            "period": PERIODS,
        }.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be in {choices}, not {getattr(self, name)!r}"
                )


def run_dashboard(
    weather: DataFrame, output_dir: str, view: DashboardView = DashboardView()
) -> DataFrame:
    """Write each panel as Parquet to ``<output_dir>/<panel name>`` and return the headline KPIs."""
    if "comfort_index" not in weather.columns:
        weather = weather.withColumn("comfort_index", F.lit(None))
    # Compute the comfort index before imputation so that it uses only observed values.
    scored = weather.withColumn(
        "comfort_index", F.coalesce("comfort_index", comfort_index(*MEASURES))
    )
    filtered = filter_keys_dates(
        label_days(impute_missing_values(scored)),
        "city",
        view.cities,
        view.start,
        view.end,
    )
    # The other panels read this output to avoid rescanning the full table.
    days = sink_parquet(filtered, f"{output_dir}/days")

    order_by = [name for name in ("date", "row_id") if name in days.columns]
    series = days.select("city", *order_by, view.measure)
    panels = {
        "histograms": lambda: histogram_fixed(days, MEASURES),
        "temperature_box": lambda: temperature_box(days),
        "city_means": lambda: group_means(days, ["city"], MEASURES),
        "moving_average": lambda: moving_average(
            series, "city", order_by, {"moving_average": view.measure}, view.window
        ),
        "periods": lambda: period_rollup(days, view.period),
        "headline": lambda: add_headline(weather_kpis(days)),
    }
    return sink_tables(weather.sparkSession, output_dir, panels)["headline"]


def impute_missing_values(
    weather: DataFrame, rank_error: float | None = None
) -> DataFrame:
    """Impute each measure with its global median, and default a missing rainy flag to dry.

    Call this before filtering so that imputed values do not depend on the filter.
    """
    return fill_flag(fill_median(weather, MEASURES, rank_error), "is_rainy")


def comfort_flag(temp: ColumnOrName, wind: ColumnOrName, rainy: ColumnOrName) -> Column:
    """Return whether a day is strictly between 15 and 25 °C, dry and has wind under 5 m/s. Nulls give false."""
    return null_to_false(
        (column(temp) > 15)
        & (column(temp) < 25)
        & (column(wind) < 5)
        & (column(rainy) == 0)
    )


def label_days(days: DataFrame) -> DataFrame:
    """Add temperature and precipitation bin labels and, if ``is_rainy`` is present, the comfort flag and label."""
    binned = days.withColumns(
        {
            "temp_category": bin_labels(
                "avg_temp", TEMPERATURE_EDGES, TEMPERATURE_LABELS
            ),
            "precip_level": bin_labels(
                "total_precip", PRECIPITATION_EDGES, PRECIPITATION_LABELS
            ),
        }
    )
    if "is_rainy" not in days.columns:
        return binned
    flagged = binned.withColumn(
        "comfort", comfort_flag("avg_temp", "avg_wind", "is_rainy")
    )
    return flagged.withColumn("comfort_label", map_values("comfort", COMFORT_LABELS))


def get_filter_options(weather: DataFrame) -> DataFrame:
    """Return the distinct cities with the table's date range, marking the first city as the default."""
    cities = distinct_values(weather, "city").select(
        F.col("value").alias("city"),
        "position",
        (F.col("position") == 1).alias("is_default"),
        F.col("n_distinct").alias("n_cities"),
    )
    return attach(
        cities, value_bounds(weather, "date").toDF("min_date", "max_date"), []
    )


def select_days(
    weather: DataFrame,
    cities: Sequence[str] | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    columns: Sequence[str] = DISPLAY_COLUMNS,
) -> DataFrame:
    """Return imputed rows filtered by date and city (the first city by default), ignoring missing ``columns``."""
    if cities is None:
        cities = [weather.agg(F.min("city")).first()[0]]
    days = filter_keys_dates(impute_missing_values(weather), "city", cities, start, end)
    return project_columns(days, columns, if_present=True)


def temperature_box(days: DataFrame) -> DataFrame:
    """Return temperature box plot statistics per city, plus an overall row with a null city."""
    exploded = days.select(
        F.explode(F.array("city", F.lit(None))).alias("city"), "avg_temp"
    )
    return box_stats(exploded, "avg_temp", ["city"], BOX_TOLERANCE)


def period_rollup(days: DataFrame, period: str) -> DataFrame:
    """Resample each city by ``"week"`` or ``"month"``, including empty periods; ``"day"`` is a no-op."""
    aggs = {
        "avg_temp": ("avg_temp", "mean"),
        "total_precip": ("total_precip", "sum"),
        "avg_wind": ("avg_wind", "mean"),
        "rainy_share": ("is_rainy", "mean"),
    }
    return resample(days, "city", "date", period, aggs)


def weather_kpis(days: DataFrame) -> DataFrame:
    """Aggregate imputed daily rows into one row of KPIs. Comfort KPIs are null if ``comfort_index`` is absent."""
    comfort = (
        F.col("comfort_index")
        if "comfort_index" in days.columns
        else F.lit(None).cast("double")
    )
    return days.agg(
        F.count("*").alias("n_rows"),
        F.avg("avg_temp").alias("mean_temp"),
        F.zeroifnull(F.sum("total_precip")).alias("total_precip"),
        F.avg("avg_wind").alias("mean_wind"),
        F.avg("is_rainy").alias("rainy_share"),
        F.avg(comfort).alias("mean_comfort"),
        F.max(comfort).alias("max_comfort"),
    )


def add_headline(kpis: DataFrame) -> DataFrame:
    """Add a ``headline`` column with the KPIs formatted as one line of text."""
    formatted_kpis = {
        "Days": F.col("n_rows").cast("string"),
        "mean temperature": format_quantity("mean_temp", " °C"),
        "precipitation": format_quantity("total_precip", " mm"),
        "mean wind": format_quantity("mean_wind", " m/s"),
        "rainy days": percent_text("rainy_share"),
        "mean comfort": format_quantity("mean_comfort"),
        "best comfort": format_quantity("max_comfort"),
    }
    parts = [
        F.concat(F.lit(f"{label}: "), text) for label, text in formatted_kpis.items()
    ]
    return kpis.withColumn("headline", F.concat_ws("; ", *parts))
