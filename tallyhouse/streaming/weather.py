"""Streaming jobs that ingest weather responses into the daily table and roll up hourly readings by day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.columns import nan_to_null
from tallyhouse.plans.weather.daily import (
    DAY_COLUMNS,
    DAY_KEY,
    HOURLY_MEASURES,
    score_days,
)
from tallyhouse.plans.weather.ingest import (
    daily_table,
    merge_earliest_runs,
    roll_up_runs,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.commit_log import CommitLog
from tallyhouse.sources.files import scan_parquet, sink_new_rows
from tallyhouse.streaming.control import start

LATENESS_HOURS = 24

_MIN_EPOCH_DAY = -(2**31)
_FINALIZED_DAY_SCHEMA = (
    "city string, date date, avg_temp double, total_precip double, avg_wind double, is_rainy int, "
    "comfort_index double, n_readings bigint"
)


def start_weather_ingest(
    payloads: DataFrame,
    target: str,
    checkpoint: str,
    part: str = "all",
    every: str | None = None,
) -> StreamingQuery:
    """Upsert one row per city-day into the daily table at ``target``, keeping the row from the earliest run.

    The target table is the only state. The merge is idempotent and handles runs that arrive out of order,
    so neither replays nor batch boundaries affect the result.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = daily_table(batch_df.sparkSession, target)
        merge_earliest_runs(table, roll_up_runs(batch_df, table, part))

    return start(payloads.writeStream.foreachBatch(merge_batch), checkpoint, every)


def start_daily_rollup(
    readings: DataFrame,
    output: str,
    checkpoint: str,
    lateness_hours: int = LATENESS_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Append each city-day to the Parquet table ``output`` once, at its cutoff ``lateness_hours`` after the day ends.

    Lateness is determined by a reading's own ``received_at``, not by the batch it arrives in. A day is finalized
    once both the maximum on-time ``ts`` and the maximum ``received_at`` have reached its cutoff, so a single skewed
    clock cannot finalize it early. Readings must arrive in ``received_at`` order.

    Spark's built-in watermark cannot express this: it tracks a single column and starts at the Unix epoch. Instead,
    each batch commits the partial aggregates of the open days and two custom watermarks to the checkpoint directory.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log = CommitLog(batch_df.sparkSession, f"{checkpoint}/open-days")
        previous = log.latest()
        if previous.state.get("batch", -1) < batch_id:
            log.commit(
                previous,
                {
                    **_process_rollup_batch(
                        batch_df, log, previous.state, output, lateness_hours
                    ),
                    "batch": batch_id,
                },
            )

    return start(readings.writeStream.foreachBatch(process_batch), checkpoint, every)


def read_finalized_days(spark: SparkSession, output: str) -> DataFrame:
    """Return the days finalized so far."""
    return scan_parquet(spark, output, _FINALIZED_DAY_SCHEMA).select(
        *DAY_COLUMNS, "n_readings"
    )


def _process_rollup_batch(
    batch_df: DataFrame, log: CommitLog, state: dict, output: str, lateness_hours: int
) -> dict:
    """Merge a batch into the open days' aggregates, write the newly finalized days, and return the new state.

    Each watermark in ``state["clocks"]`` is stored as the first epoch day whose cutoff it has not reached.
    """

    def get_first_open_day(time_col: str) -> Column:
        return F.unix_date(
            (F.col(time_col) - F.make_dt_interval(hours=F.lit(lateness_hours))).cast(
                "date"
            )
        )

    date = F.col("ts").cast("date")
    is_on_time = F.unix_date(date) >= get_first_open_day("received_at")
    sums = {"n_readings": F.count("*")}
    for name in HOURLY_MEASURES:
        sums |= {
            name: F.sum(nan_to_null(name)),
            f"n_{name}": F.count(nan_to_null(name)),
        }
    agg_exprs = sums | {
        time_col: F.max(get_first_open_day(time_col))
        for time_col in ("ts", "received_at")
    }
    batch_aggs = batch_df.groupBy(
        "city", date.alias("date"), is_on_time.alias("timely")
    )
    batch_aggs = materialize(
        batch_aggs.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )

    prev_watermarks = state.get("clocks", [_MIN_EPOCH_DAY] * 2)
    batch_watermarks = batch_aggs.agg(
        F.max(F.when(F.col("timely"), F.col("ts"))), F.max("received_at")
    ).first()
    watermarks = [
        old if new is None else max(old, new)
        for old, new in zip(prev_watermarks, batch_watermarks)
    ]
    updates = batch_aggs.filter(
        F.col("timely") & (F.unix_date("date") >= min(prev_watermarks))
    ).select(*DAY_KEY, *sums)
    daily_aggs = (
        log.read(state.get("open_days", []), updates.schema)
        .union(updates)
        .groupBy(*DAY_KEY)
    )
    daily_aggs = materialize(
        daily_aggs.agg(*(F.sum(name).alias(name) for name in sums))
    )

    is_open = F.unix_date("date") >= min(watermarks)
    measures = {
        "avg_temp": F.try_divide("temperature", "n_temperature"),
        "total_precip": F.zeroifnull("precipitation"),
        "avg_wind": F.try_divide("wind_speed", "n_wind_speed"),
    }
    finalized_df = score_days(daily_aggs.filter(~is_open).withColumns(measures)).select(
        *DAY_COLUMNS, "n_readings"
    )
    finalized_df = finalized_df.withColumn("month", F.trunc("date", "month"))
    months = [row.month for row in finalized_df.select("month").distinct().collect()]
    sink_new_rows(finalized_df, output, DAY_KEY, "month", months)
    return {"clocks": watermarks, "open_days": [log.write(daily_aggs.filter(is_open))]}
