"""Currency conversion using direct exchange rates. Inverse and cross rates are not derived."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import map_values
from tallyhouse.functions.rounding import to_cents
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.timeseries import as_of_join
from tallyhouse.plans.currency.messages import parse_requests
from tallyhouse.plans.currency.rates import latest_rate_sheets, rate_sheets
from tallyhouse.scratch import materialize

# Maps user-entered currency names to ISO codes.
CURRENCY_NAMES = {"доллар": "USD", "евро": "EUR", "рубль": "RUB"}

ERROR_MESSAGES = {
    "format": "write a currency, a second currency and an amount",
    "not_a_number": "the amount is not a number",
    "not_positive": "the amount must be above zero",
    "unknown_base": "the first currency is unknown",
    "unknown_quote": "the second currency is unknown",
    "bad_payload": "no rates are available for the first currency",
    "no_rate": "there is no rate for this pair",
}


def convert_as_of_sent_time(
    messages: DataFrame,
    rate_files: DataFrame,
    currency_names: Mapping[str, str] = CURRENCY_NAMES,
) -> DataFrame:
    """Convert each request using the latest rate response for its base currency as of ``sent_at``.

    If that response is invalid, the request fails instead of falling back to a stale rate.
    """
    sheets = rate_sheets(rate_files, set(currency_names.values()))
    requests = _parse_requests_with_codes(
        messages.select("request_id", "sent_at", "text"), currency_names
    ).drop("base_name", "quote_name")
    requests = materialize(requests)
    needs_rate = F.col("base").isNotNull() & F.col("quote").isNotNull()
    with_rates = as_of_join(
        requests.filter(needs_rate), sheets, "base", "sent_at", "landed_at", "file_id"
    )
    converted = _apply_rates(union_all([with_rates, requests.filter(~needs_rate)]))
    succeeded = F.col("error").isNull()
    detail_columns = [
        F.when(succeeded, F.col(name)).alias(name)
        for name in ("base", "quote", "amount", "rate")
    ]
    return converted.select("request_id", *detail_columns, "result", "error")


def convert_currency(
    messages: DataFrame,
    sheets: DataFrame,
    currency_names: Mapping[str, str] = CURRENCY_NAMES,
) -> DataFrame:
    """Convert each request using the latest valid rate sheet, adding ``result``, ``error`` and ``reply``."""
    # Small enough to broadcast: at most one row per configured currency.
    latest_rates = latest_rate_sheets(
        sheets.filter(F.col("base").isin(*currency_names.values()))
    ).select("base", "rates")
    converted = _apply_rates(
        _parse_requests_with_codes(messages, currency_names).join(
            F.broadcast(latest_rates), "base", "left"
        )
    )
    return converted.withColumn("reply", _format_reply()).drop("rates")


def _parse_requests_with_codes(
    messages: DataFrame, currency_names: Mapping[str, str]
) -> DataFrame:
    codes_by_name = {name.lower(): code for name, code in currency_names.items()}
    code_columns = {
        side: map_values(F.lower(f"{side}_name"), codes_by_name)
        for side in ("base", "quote")
    }
    return parse_requests(messages).withColumns(code_columns)


def _apply_rates(requests: DataFrame) -> DataFrame:
    null_error_codes = {
        "base": "unknown_base",
        "quote": "unknown_quote",
        "rates": "bad_payload",
        "rate": "no_rate",
    }
    error = F.coalesce(
        "error",
        *(
            F.when(F.col(name).isNull(), code)
            for name, code in null_error_codes.items()
        ),
    )
    with_rate = requests.withColumn("rate", F.try_element_at("rates", F.col("quote")))
    return with_rate.withColumns(
        {"result": to_cents(F.col("rate") * F.col("amount")), "error": error}
    )


def _format_reply() -> Column:
    result = F.expr("format_number(result, '0.00')")
    reply_parts = [
        F.col("amount").cast("string"),
        "base_name",
        F.lit("="),
        result,
        "quote_name",
    ]
    error_message = F.concat(
        F.lit("Error ("), "error", F.lit("): "), map_values("error", ERROR_MESSAGES)
    )
    return F.coalesce(error_message, F.concat_ws(" ", *reply_parts))
