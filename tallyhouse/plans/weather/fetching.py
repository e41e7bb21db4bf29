"""Ingestion planning: request date ranges and the gaps that can still be backfilled."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.operators.reshape import explode_records
from tallyhouse.operators.timeseries import date_gaps

ARCHIVE_DAYS_BACK = 90
FORECAST_DAYS = 7


def ingest_windows(
    locations: DataFrame,
    as_of: ColumnOrName = "as_of",
    lookback: int = ARCHIVE_DAYS_BACK,
    horizon: int = FORECAST_DAYS,
) -> DataFrame:
    """Return archive and forecast date ranges for each location; both include the fetch date ``as_of``."""
    fetch_date = column(as_of)
    ranges = [
        {
            "source": "archive",
            "start_date": F.date_sub(fetch_date, lookback),
            "end_date": fetch_date,
        },
        {
            "source": "forecast",
            "start_date": fetch_date,
            "end_date": F.date_add(fetch_date, horizon - 1),
        },
    ]
    n_hours = (F.datediff("end_date", "start_date") + 1) * 24
    return locations.select("*", explode_records(ranges)).withColumn("n_hours", n_hours)


def missing_days(
    weather: DataFrame, as_of: dt.date, lookback: int = ARCHIVE_DAYS_BACK
) -> DataFrame:
    """Return the date gaps for each city; ``n_refetchable`` counts a gap's days within the archive range."""
    backfill_start = F.greatest("gap_start", F.lit(as_of - dt.timedelta(days=lookback)))
    backfill_end = F.least("gap_end", F.lit(as_of))
    n_refetchable = F.greatest(F.datediff(backfill_end, backfill_start) + 1, F.lit(0))
    return date_gaps(weather, "city", "date").withColumn("n_refetchable", n_refetchable)
