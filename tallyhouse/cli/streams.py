"""CLI commands for streaming jobs that read from a Parquet directory until stopped."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tallyhouse.cli import options
from tallyhouse.cli.command import CommandRegistry, Option, option, path
from tallyhouse.plans.currency.conversion import CURRENCY_NAMES
from tallyhouse.plans.flows.rule import DetectionRule
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.control import await_queries
from tallyhouse.streaming.currency import start_replies
from tallyhouse.streaming.flows import start_rule_monitor
from tallyhouse.streaming.weather import (
    LATENESS_HOURS,
    start_daily_rollup,
    start_weather_ingest,
)

COMMANDS = CommandRegistry()


def _streaming_options(trigger_interval: str) -> tuple[Option, ...]:
    return (
        path(
            "--checkpoint",
            "shared folder for the job's progress; give the same one to resume",
        ),
        option("--every", "time between batches", default=trigger_interval),
        option(
            "--once",
            "work through what has landed, then end",
            dest="every",
            action="store_const",
            const=None,
        ),
        option(
            "--files-per-batch",
            "most files to take into one batch",
            type=int,
            metavar="N",
        ),
    )


@COMMANDS.add(
    options.PAYLOADS, options.TARGET, options.MODE, *_streaming_options("1 hour")
)
def stream_weather_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest weather responses into the daily table as they arrive."""
    payloads = stream_table(
        spark, "weather_payloads", args.payloads, args.files_per_batch
    )
    await_queries(
        start_weather_ingest(
            payloads, args.target, args.checkpoint, args.mode, args.every
        )
    )


@COMMANDS.add(
    options.READINGS,
    options.OUTPUT,
    option(
        "--lateness-hours",
        "how long a day stays open after its end",
        type=int,
        default=LATENESS_HOURS,
    ),
    *_streaming_options("1 hour"),
)
def stream_weather_rollup(spark: SparkSession, args: Namespace) -> None:
    """Aggregate hourly readings by day and append each day once its window closes."""
    readings = stream_table(
        spark, "weather_hourly", args.readings, args.files_per_batch
    )
    await_queries(
        start_daily_rollup(
            readings, args.output, args.checkpoint, args.lateness_hours, args.every
        )
    )


@COMMANDS.add(
    options.MESSAGES,
    options.RATES,
    options.OUTPUT,
    options.CURRENCIES,
    *_streaming_options("10 seconds"),
)
def stream_fx_replies(spark: SparkSession, args: Namespace) -> None:
    """Reply to each currency conversion request once, using the latest exchange rates."""
    messages = stream_table(spark, "fx_requests", args.messages, args.files_per_batch)
    currency_names = dict(args.currencies or CURRENCY_NAMES)
    await_queries(
        start_replies(
            messages,
            args.rates,
            args.output,
            args.checkpoint,
            currency_names,
            args.every,
        )
    )


@COMMANDS.add(
    options.FLOWS,
    options.OUTPUT,
    option(
        "--min-ratio",
        "ratio of inbound to outbound bytes to exceed",
        type=float,
        default=DetectionRule.min_ratio,
    ),
    option(
        "--max-ms", "duration to stay under", type=float, default=DetectionRule.max_ms
    ),
    option(
        "--min-pkts",
        "inbound packets to exceed",
        type=float,
        default=DetectionRule.min_pkts,
    ),
    *_streaming_options("1 minute"),
)
def stream_flow_monitor(spark: SparkSession, args: Namespace) -> None:
    """Write alerts for suspicious flows and maintain running scores per host."""
    flows = stream_table(spark, "flows", args.flows, args.files_per_batch)
    rule = DetectionRule(args.min_ratio, args.max_ms, args.min_pkts)
    await_queries(
        *start_rule_monitor(flows, args.output, args.checkpoint, rule, args.every)
    )
