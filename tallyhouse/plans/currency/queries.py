"""Currency queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.currency.conversion import convert_as_of_sent_time
from tallyhouse.plans.currency.messages import parse_requests
from tallyhouse.plans.currency.rates import read_rate_files, scan_rates_json
from tallyhouse.sources.tables import load, table_path


def fx_parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into base currency, quote currency and amount, or an error code."""
    return parse_requests(
        load(spark, data_dir, "fx_requests").select("request_id", "text")
    )


def fx_rates_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the currency pairs from all landed rate responses, flagging invalid responses."""
    return scan_rates_json(read_rate_files(spark, table_path(data_dir, "landed_files")))


def fx_convert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each request at the rate in effect when it was sent, or report an error code."""
    rate_files = read_rate_files(spark, table_path(data_dir, "landed_files"))
    return convert_as_of_sent_time(load(spark, data_dir, "fx_requests"), rate_files)
