"""Repayment schedules for valid loans.

Monthly balances use a closed-form expression, so rows are independent and can be computed in parallel.
Annuity loans have equal monthly payments; differentiated loans have equal monthly principal repayments.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rounding import to_cents
from tallyhouse.operators.reshape import explode_range
from tallyhouse.plans.loans.validation import ANNUITY, DIFFERENTIATED

AMOUNTS = ("opening", "payment", "interest", "principal", "closing")


def repayment_schedule(loans: DataFrame) -> DataFrame:
    """Return one row per loan and 1-based ``period``, with its date and amounts.

    Balances carry over unrounded and amounts are rounded independently, so a row may be off by one cent.
    """
    return explode_instalments(loans, ["loan_id"]).select(
        "loan_id",
        (F.col("paid") + 1).alias("period"),
        F.add_months("first_date", "paid").alias("date"),
        *(to_cents(name).alias(name) for name in AMOUNTS),
    )


def annuity_schedule(loans: DataFrame) -> DataFrame:
    """Return the schedules of the equal-payment loans."""
    return repayment_schedule(loans.filter(F.col("kind") == ANNUITY))


def differentiated_schedule(loans: DataFrame) -> DataFrame:
    """Return the schedules of the equal-principal loans."""
    return repayment_schedule(loans.filter(F.col("kind") == DIFFERENTIATED))


def explode_instalments(loans: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
    """Explode each loan into monthly rows with unrounded ``AMOUNTS``; ``paid`` counts the prior instalments."""
    amount = F.col("amount")
    term = F.col("term")
    paid = F.col("paid")
    rate = F.col("monthly_rate")
    is_annuity, opening, interest, principal = map(
        F.col, ("is_annuity", "opening", "interest", "principal")
    )

    log_growth = F.log1p(rate)
    discount = F.expm1(-term * log_growth)
    loan_constants = {
        "is_annuity": F.col("kind") == ANNUITY,
        "annuity_payment": F.coalesce(
            amount * F.try_divide(rate, -discount), amount / term
        ),
        "growth": log_growth,
        "discount": discount,
    }
    prepared = loans.withColumn("monthly_rate", F.col("rate") / 100 / 12).withColumns(
        loan_constants
    )
    instalments = explode_range(
        prepared, "paid", F.lit(0), term - 1, spread_by=partition_keys
    )

    # Annuities also fall back to straight-line amortisation when the rate is effectively zero.
    straight_line_opening = amount * (term - paid) / term
    annuity_opening = amount * F.try_divide(
        F.expm1((paid - term) * F.col("growth")), "discount"
    )
    annuity_closing = F.when(paid == term - 1, 0.0).otherwise(
        F.greatest(opening - principal, F.lit(0.0))
    )
    return (
        instalments.withColumn("paid", paid.cast("int"))
        .withColumn(
            "opening",
            F.coalesce(F.when(is_annuity, annuity_opening), straight_line_opening),
        )
        .withColumn("interest", opening * rate)
        .withColumn(
            "principal",
            F.when(is_annuity, F.col("annuity_payment") - interest).otherwise(
                amount / term
            ),
        )
        .withColumns(
            {
                "payment": F.when(is_annuity, F.col("annuity_payment")).otherwise(
                    principal + interest
                ),
                "closing": F.when(is_annuity, annuity_closing).otherwise(
                    amount * (term - paid - 1) / term
                ),
            }
        )
    )
