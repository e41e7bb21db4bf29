"""Evaluate forecast accuracy against observations from later fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.reshape import explode_records
from tallyhouse.plans.weather.daily import DAY_KEY, HOURLY_MEASURES, MEASURES
from tallyhouse.plans.weather.payloads import (
    RUN_COLUMNS,
    parse_readings_with_errors,
    normalise_by_duplicate_count,
)
from tallyhouse.scratch import materialize

_MEASURE_AGGS = (F.avg, F.sum, F.avg)


def forecast_errors(payloads: DataFrame, min_readings: int = 24) -> DataFrame:
    """Return ``n_pairs``, ``bias``, ``mae`` and ``rmse`` of the forecasts per city, ``lead_days`` and ``measure``.

    Only valid runs are used, and a daily measure needs at least ``min_readings`` readings in one response body.
    Each forecast value is compared with the latest archive value fetched after the date it applies to.
    """
    hourly = parse_readings_with_errors(payloads).filter(F.col("fault").isNull())
    days = hourly.groupBy(
        *RUN_COLUMNS, "source", F.col("ts").cast("date").alias("date")
    ).agg(
        *(
            agg(hourly_col).alias(name)
            for name, agg, hourly_col in zip(MEASURES, _MEASURE_AGGS, HOURLY_MEASURES)
        ),
        *(
            F.count(hourly_col).alias(f"n_{name}")
            for name, hourly_col in zip(MEASURES, HOURLY_MEASURES)
        ),
    )
    days = normalise_by_duplicate_count(
        days, payloads, ["total_precip", *(f"n_{name}" for name in MEASURES)]
    )
    measures = explode_records(
        {"measure": name, "value": F.col(name), "readings": F.col(f"n_{name}")}
        for name in MEASURES
    )
    values = materialize(
        days.select(*RUN_COLUMNS, "source", "date", measures).filter(
            F.col("readings") >= min_readings
        )
    )

    history = values.filter(
        (F.col("source") == "archive") & (F.col("date") < F.col("as_of"))
    )
    observed = history.groupBy(*DAY_KEY, "measure").agg(
        F.max_by("value", "run_id").alias("observed")
    )
    pairs = salted_join(
        values.filter(F.col("source") == "forecast"), observed, [*DAY_KEY, "measure"]
    )
    error = F.col("value") - F.col("observed")
    return pairs.groupBy(
        "city", F.datediff("date", "as_of").alias("lead_days"), "measure"
    ).agg(
        F.count("*").alias("n_pairs"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
