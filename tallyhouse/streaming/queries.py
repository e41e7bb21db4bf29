"""Queries that run each streaming job once over a table in a data directory, writing to shared scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.weather.daily import DAY_COLUMNS
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import stream_table, table_path
from tallyhouse.streaming import currency, flows, weather
from tallyhouse.streaming.control import await_queries


def stream_weather_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the finalized daily aggregates of the hourly readings stream, excluding late readings."""
    output, checkpoint = _new_stream_paths(spark)
    await_queries(
        weather.start_daily_rollup(
            _read_stream(spark, data_dir, "weather_hourly"), output, checkpoint
        )
    )
    return weather.read_finalized_days(spark, output)


def stream_fx_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one reply per request in the message stream."""
    output, checkpoint = _new_stream_paths(spark)
    messages = _read_stream(spark, data_dir, "fx_requests")
    await_queries(
        currency.start_replies(
            messages, table_path(data_dir, "landed_files"), output, checkpoint
        )
    )
    return currency.read_replies(spark, output)


def stream_flow_rule_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detection rule's running scores per destination host at the end of the flow stream."""
    output, checkpoint = _new_stream_paths(spark)
    await_queries(
        *flows.start_rule_monitor(
            _read_stream(spark, data_dir, "flows"), output, checkpoint
        )
    )
    return flows.read_scores(spark, output)


def _read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return stream_table(spark, table, table_path(data_dir, table))


def _new_stream_paths(spark: SparkSession) -> tuple[str, str]:
    scratch_dir = new_scratch_path(spark, "stream")
    return f"{scratch_dir}/output", f"{scratch_dir}/progress"
