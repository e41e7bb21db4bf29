"""Parsing of ``base quote amount`` requests from chat messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_false, is_finite
from tallyhouse.functions.text import parse_decimal, words
from tallyhouse.operators.reshape import with_columns_no_pushdown

# Commands handled by the chat front end.
COMMANDS = ("/start", "/help", "/values")


def parse_requests(messages: DataFrame, text_column: str = "text") -> DataFrame:
    """Replace the text column with ``base_name``, ``quote_name`` and a positive ``amount``, or an ``error``.

    ``error`` is the first failed check: ``format``, ``not_a_number`` or ``not_positive``. Redelivered
    messages are deduplicated; commands and messages with null text are dropped.
    """
    tokens = F.col("_tokens")
    amount = F.col("_amount")
    tokenised = with_columns_no_pushdown(
        messages.filter(F.col(text_column).isNotNull()).distinct(),
        {"_tokens": words(text_column)},
    )
    requests = tokenised.filter(~null_to_false(F.get(tokens, 0).isin(*COMMANDS)))
    error = (
        F.when(F.size(tokens) != 3, "format")
        .when(~null_to_false(is_finite(amount)), "not_a_number")
        .when(amount <= 0, "not_positive")
    )
    fields = {
        "base_name": F.get(tokens, 0),
        "quote_name": F.get(tokens, 1),
        "amount": amount,
    }
    return requests.withColumn("_amount", parse_decimal(F.get(tokens, 2))).select(
        *(name for name in messages.columns if name != text_column),
        *(F.when(error.isNull(), field).alias(name) for name, field in fields.items()),
        error.alias("error"),
    )
