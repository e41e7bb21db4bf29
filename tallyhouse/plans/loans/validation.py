"""Loan input validation: ``amount``, annual ``rate`` in percent, ``term`` in months, payment type and first date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_false, is_finite
from tallyhouse.functions.labels import map_values

ANNUITY = "annuity"
DIFFERENTIATED = "differentiated"
# Maps the payment type labels on the loan form to their canonical values.
PAYMENT_TYPES = {"Аннуитетный": ANNUITY, "Дифференцированный": DIFFERENTIATED}


def validate_loans(
    loans: DataFrame, payment_types: Mapping[str, str] = PAYMENT_TYPES
) -> DataFrame:
    """Add ``kind``, ``is_valid`` and ``error`` columns, where ``error`` is the code of the first failed check."""
    checks = {
        "bad_amount": is_finite("amount") & (F.col("amount") > 0),
        "bad_rate": is_finite("rate") & (F.col("rate") > 0),
        "bad_term": F.col("term") >= 1,
        "bad_payment_type": F.col("kind").isNotNull(),
        "bad_first_date": F.col("first_date").isNotNull(),
    }
    error = F.coalesce(
        *(
            F.when(~null_to_false(condition), error_code)
            for error_code, condition in checks.items()
        )
    )
    loans_with_kind = loans.withColumn(
        "kind", map_values("payment_type", payment_types)
    )
    return loans_with_kind.withColumns({"is_valid": error.isNull(), "error": error})


def valid_loans(
    loans: DataFrame, payment_types: Mapping[str, str] = PAYMENT_TYPES
) -> DataFrame:
    """Return the loans that pass validation, with a ``kind`` column added."""
    return (
        validate_loans(loans, payment_types)
        .filter("is_valid")
        .drop("is_valid", "error")
    )
