"""Loan book aggregations: total cost per loan and monthly cash flow."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.rounding import to_cents
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.loans.schedule import explode_instalments, repayment_schedule
from tallyhouse.plans.loans.validation import ANNUITY, valid_loans, validate_loans
from tallyhouse.sources.files import sink_tables
from tallyhouse.sources.tables import read_table


def run_loan_book(spark: SparkSession, loans_path: str, output_dir: str) -> DataFrame:
    """Write ``rejected``, ``schedule`` and ``summary`` as Parquet under ``output_dir`` and return the summary."""
    loans = read_table(spark, "loans", loans_path)
    tables = {
        "rejected": lambda: validate_loans(loans)
        .filter("NOT is_valid")
        .drop("is_valid"),
        "schedule": lambda: repayment_schedule(valid_loans(loans)),
        "summary": lambda: loan_summary(valid_loans(loans)),
    }
    return sink_tables(spark, output_dir, tables)["summary"]


def loan_summary(loans: DataFrame) -> DataFrame:
    """Return each valid loan's sum of rounded payments, overpayment and, for annuities, monthly payment.

    Annuities use the standard payment formula, which borrowers can verify, and need no schedule expansion.
    """
    amount = F.col("amount")
    term = F.col("term")
    rate = F.col("rate") / 100 / 12
    # The denominator is 0 only when 1 + rate rounds to 1 in floating point.
    annuity_payment = F.coalesce(
        F.try_divide(amount * rate, 1 - F.pow(1 + rate, -term)), amount / term
    )
    annuities = loans.filter(F.col("kind") == ANNUITY).withColumn(
        "monthly_payment", to_cents(annuity_payment)
    )
    # Compute totals in whole cents to avoid floating-point rounding error.
    annuities = annuities.withColumn(
        "cents", F.rint(F.col("monthly_payment") * 100) * term
    )
    non_annuities = explode_instalments(
        loans.filter(F.col("kind") != ANNUITY), ["loan_id"]
    ).groupBy("loan_id", "kind", "amount")
    totals = union_all(
        [
            annuities,
            non_annuities.agg(F.sum(F.rint(to_cents("payment") * 100)).alias("cents")),
        ]
    )
    total_paid = F.col("cents") / 100
    metrics = [
        total_paid.alias("total_paid"),
        (total_paid - amount).alias("overpayment"),
    ]
    return totals.select("loan_id", "kind", "monthly_payment", *metrics)


def monthly_cash_flow(loans: DataFrame) -> DataFrame:
    """Return the unrounded payments, interest and principal of valid loans per calendar month and kind.

    Schedules scale linearly with the loan amount, so loans with identical terms are aggregated before exploding.
    """
    group_keys = ["kind", "rate", "term", "first_month"]
    loan_pools = (
        loans.withColumn("first_month", F.trunc("first_date", "month"))
        .groupBy(*group_keys)
        .agg(F.sum("amount").alias("amount"), F.count("*").alias("n_loans"))
    )
    return (
        explode_instalments(loan_pools, group_keys)
        .groupBy(F.add_months("first_month", "paid").alias("month_start"), "kind")
        .agg(
            F.sum("n_loans").alias("n_payments"),
            *(F.sum(name).alias(name) for name in ("payment", "interest", "principal")),
        )
    )
