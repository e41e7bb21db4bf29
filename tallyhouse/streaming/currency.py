"""Streaming job that replies to currency conversion requests."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.currency.conversion import CURRENCY_NAMES, convert_currency
from tallyhouse.plans.currency.rates import (
    latest_rate_sheets,
    rate_sheets,
    read_rate_files,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import scan_parquet, sink_new_rows
from tallyhouse.streaming.control import start

_REPLY_SCHEMA = "request_id bigint, chat_id bigint, result double, error string, reply string, sent_on date"


def start_replies(
    messages: DataFrame,
    landed_files_path: str,
    output: str,
    checkpoint: str,
    currency_names: Mapping[str, str] = CURRENCY_NAMES,
    every: str | None = None,
) -> StreamingQuery:
    """Append one reply per request to ``output``, using the latest rates, which are reloaded for each batch.

    A message may be redelivered arbitrarily late, so a watermark cannot safely expire its ID. Instead, requests
    are deduplicated against the existing replies, which are partitioned by send date so that a batch only
    scans the partitions for its own dates. This also makes batch replays idempotent.
    """
    rate_feed = _RateFeed(landed_files_path, set(currency_names.values()))

    def write_replies(batch_df: DataFrame, _batch_id: int) -> None:
        sent_on = F.col("sent_at").cast("date").alias("sent_on")
        sent_dates = [
            row.sent_on for row in batch_df.select(sent_on).distinct().collect()
        ]
        converted = convert_currency(
            batch_df, rate_feed.latest(batch_df.sparkSession), currency_names
        )
        replies = converted.select(
            "request_id", "chat_id", "result", "error", "reply", sent_on
        )
        sink_new_rows(replies, output, ["request_id"], "sent_on", sent_dates)

    return start(messages.writeStream.foreachBatch(write_replies), checkpoint, every)


def read_replies(spark: SparkSession, output: str) -> DataFrame:
    """Return all replies written so far."""
    return scan_parquet(spark, output, _REPLY_SCHEMA).drop("sent_on")


@dataclass
class _RateFeed:
    """Loads the latest rate sheets from landed responses, skipping files older than the oldest sheet in use."""

    path: str
    codes: set[str]
    oldest_in_use: str | None = None

    def latest(self, spark: SparkSession) -> DataFrame:
        files = read_rate_files(spark, self.path)
        if self.oldest_in_use is not None:
            files = files.filter(
                F.col("landed_at") >= F.lit(self.oldest_in_use).cast("timestamp_ntz")
            )
        sheets = materialize(latest_rate_sheets(rate_sheets(files, self.codes)))
        landed_timestamps = [
            row[0] for row in sheets.select(F.col("landed_at").cast("string")).collect()
        ]
        self.oldest_in_use = (
            min(landed_timestamps)
            if len(landed_timestamps) == len(self.codes)
            else None
        )
        return sheets
