"""Sales dashboard aggregations and CSV export. The same origin filter applies to every metric."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordering import sort_keys
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.selection import filter_keys_dates
from tallyhouse.sources.files import scan_csv, sink_csv

DEFAULT_ORIGINS = ("Moscow",)


def sales_by_day(
    sales: DataFrame, origins: Sequence[str] | None = DEFAULT_ORIGINS
) -> DataFrame:
    """Sum sales by date for the given origins (all origins if ``None``). Dates without sales are omitted."""
    return _sum_by(sales, origins, "date")


def sales_by_class(
    sales: DataFrame, origins: Sequence[str] | None = DEFAULT_ORIGINS
) -> DataFrame:
    """Sum sales by travel class for the given origins."""
    return _sum_by(sales, origins, "travel_class")


def sales_total(
    sales: DataFrame, origins: Sequence[str] | None = DEFAULT_ORIGINS
) -> DataFrame:
    """Return one row with total sales for the given origins. The total is null if no sales match."""
    return _sum_by(sales, origins)


def dashboard_panels(
    sales: DataFrame, origins: Sequence[str] | None = DEFAULT_ORIGINS
) -> DataFrame:
    """Union the ``day``, ``class`` and ``total`` panels.

    All three roll up the same pre-aggregation by date and class. Spark reuses that shuffle, so the sales are
    scanned only once.
    """
    subtotals = _sum_by(sales, origins, "date", "travel_class")
    panels = {"day": sales_by_day, "class": sales_by_class, "total": sales_total}
    combined = union_all(
        build(subtotals, None).withColumn("panel", F.lit(name))
        for name, build in panels.items()
    )
    return combined.select("panel", "date", "travel_class", "sales")


def export_daily_sales(
    sales: DataFrame, path: str, origins: Sequence[str] | None = DEFAULT_ORIGINS
) -> DataFrame:
    """Write daily sales to CSV in date order, overwriting the previous export, and read the result back."""
    # With one row per date, the output is small enough for a single file.
    sink_csv(
        sales_by_day(sales, origins)
        .repartition(1)
        .sortWithinPartitions(*sort_keys(["date"])),
        path,
    )
    return scan_csv(sales.sparkSession, path, schema="date date, sales bigint")


def _sum_by(sales: DataFrame, origins: Sequence[str] | None, *keys: str) -> DataFrame:
    return (
        filter_keys_dates(sales, "origin", origins)
        .groupBy(*keys)
        .agg(F.sum("sales").alias("sales"))
    )
