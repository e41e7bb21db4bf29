"""Parsing of landed exchange-rate responses. Each file is named after its base currency, e.g. ``USD.json``."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructType

from tallyhouse.functions.columns import is_finite, evaluate_once
from tallyhouse.functions.strict_json import from_json_strict
from tallyhouse.functions.text import parse_decimal
from tallyhouse.operators.dedup import dedup_keep_first
from tallyhouse.operators.reshape import with_columns_no_pushdown
from tallyhouse.sources.tables import read_table

# Parse entries as StringType, which accepts any JSON value, so one bad entry does not invalidate the rest.
# All JSON strings, including keys, are first prefixed with a tag to distinguish the string "1" from the number 1.
_TAG = "s"
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
RESPONSE_SCHEMA = StructType().add(f"{_TAG}rates", MapType(StringType(), StringType()))


def read_rate_files(spark: SparkSession, landed_files_path: str) -> DataFrame:
    """Read the rate responses from the ``landed_files`` table."""
    return read_table(spark, "landed_files", landed_files_path).filter(
        F.col("folder") == "rates"
    )


def rate_sheets(
    files: DataFrame, currency_codes: Collection[str] | None = None
) -> DataFrame:
    """Parse each response into ``base`` and a quote-to-rate map ``rates``, which is null if parsing fails.

    If ``currency_codes`` is given, both base and quote currencies are filtered to those codes.
    """
    responses = files.withColumn("base", F.regexp_replace("file_name", r"\.json\z", ""))
    tagged_json = F.regexp_replace(
        F.try_validate_utf8(F.col("content").cast("string")), _JSON_STRING, f'"{_TAG}$1'
    )
    entries = F.map_entries(
        from_json_strict(tagged_json, RESPONSE_SCHEMA)[f"{_TAG}rates"]
    )
    if currency_codes is not None:
        responses = responses.filter(F.col("base").isin(list(currency_codes)))
        entries = F.filter(
            entries,
            lambda entry: entry["key"].isin([_TAG + code for code in currency_codes]),
        )
    sheets = with_columns_no_pushdown(responses, {"rates": _as_rate_map(entries)})
    return sheets.select("file_id", "base", "landed_at", "rates")


def latest_rate_sheets(sheets: DataFrame) -> DataFrame:
    """Return the latest successfully parsed rate sheet for each base currency."""
    return dedup_keep_first(
        sheets.filter(F.col("rates").isNotNull()),
        ["base"],
        ["landed_at", "file_id"],
        keep="last",
    )


def scan_rates_json(files: DataFrame) -> DataFrame:
    """Return one row per response and ``quote`` with its ``rate``, and at least one row for every file.

    ``error`` is ``bad_payload`` for an unparseable response and ``no_rate`` for a missing or invalid rate.
    """
    pairs = rate_sheets(files).select(
        "*", F.explode_outer("rates").alias("quote", "rate")
    )
    error = F.when(F.col("rates").isNull(), "bad_payload").when(
        F.col("rate").isNull(), "no_rate"
    )
    return pairs.select(
        "file_id", "quote", "base", "landed_at", "rate", error.alias("error")
    )


def _as_rate_map(entries: Column) -> Column:
    """Convert JSON object entries to a map of numeric rates, keeping the last value for duplicate keys."""

    def build_map(reversed_entries: Column) -> Column:
        quotes = reversed_entries["key"]
        values = reversed_entries["value"]
        distinct_quotes = F.array_distinct(quotes)
        deduped_values = F.when(
            F.size(distinct_quotes) == F.size(quotes), values
        ).otherwise(
            F.transform(
                distinct_quotes,
                lambda quote: values[F.array_position(quotes, quote) - 1],
            )
        )
        untagged_quotes = F.transform(
            distinct_quotes, lambda quote: F.substr(quote, F.lit(len(_TAG) + 1))
        )
        return F.map_from_arrays(
            untagged_quotes, F.transform(deduped_values, _as_number)
        )

    return evaluate_once(F.reverse(entries), build_map)


def _as_number(value: Column) -> Column:
    return evaluate_once(
        parse_decimal(value), lambda number: F.when(is_finite(number), number)
    )
