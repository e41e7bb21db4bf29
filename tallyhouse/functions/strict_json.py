"""Strict JSON parsing that rejects malformed documents instead of returning partial results."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tallyhouse.functions.columns import ColumnOrName, column, evaluate_once

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def from_json_strict(col: ColumnOrName, schema: StructType) -> Column:
    """Parse a string that is exactly one JSON object matching ``schema``; otherwise return null.

    Missing keys become null and extra keys are ignored. Plain ``from_json`` returns partial results for
    malformed documents and ignores trailing content. To detect both, the input is wrapped in an array between
    two sentinel objects, which end up at the expected positions only if the input is one complete value. The
    sentinels contain a hash of the input, so the input cannot spoof them.
    """
    item_schema = StructType(
        [*schema.fields, StructField("_text_digest", StringType())]
    )
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(item_schema)),
            StructField("corrupt", StringType()),
        ]
    )

    def parse(text: Column, digest: Column) -> Column:
        def unwrap(parsed: Column) -> Column:
            start_sentinel, document, end_sentinel = (
                F.get(parsed["items"], index) for index in range(3)
            )
            sentinels_match = (start_sentinel["_text_digest"] == digest) & (
                end_sentinel["_text_digest"] == digest
            )
            is_valid = (
                parsed["corrupt"].isNull()
                & (F.size(parsed["items"]) == 3)
                & sentinels_match
            )
            return F.when(is_valid, document.dropFields("_text_digest"))

        sentinel = [F.lit('{"_text_digest":"'), digest, F.lit('"}')]
        wrapped = F.concat(
            F.lit('{"items":['),
            *sentinel,
            F.lit(","),
            text,
            F.lit(","),
            *sentinel,
            F.lit("]}")
        )
        return evaluate_once(F.from_json(wrapped, envelope_schema, _OPTIONS), unwrap)

    return evaluate_once(
        column(col),
        lambda text: evaluate_once(F.sha1(text), lambda digest: parse(text, digest)),
    )
