"""Loan queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.formatting import date_text, format_results, money_text
from tallyhouse.plans.loans import book, schedule
from tallyhouse.plans.loans.validation import valid_loans, validate_loans
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.tables import load, table_path


def loan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's validation status and first validation error, if any."""
    return validate_loans(load(spark, data_dir, "loans")).select(
        "loan_id", "kind", "is_valid", "error"
    )


def loan_annuity_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly schedule of every equal-payment loan."""
    return schedule.annuity_schedule(valid_loans(load(spark, data_dir, "loans")))


def loan_differentiated_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly schedule of every equal-principal loan, with date and payment formatted as strings."""
    instalments = schedule.differentiated_schedule(
        valid_loans(load(spark, data_dir, "loans"))
    )
    return format_results(instalments, {"date": date_text, "payment": money_text})


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all schedules and rejected loans, and return each loan's monthly payment, total paid and overpayment."""
    return book.run_loan_book(
        spark, table_path(data_dir, "loans"), new_scratch_path(spark, "loan-book")
    )


def loan_monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan book's expected payments, interest and principal for each calendar month."""
    return book.monthly_cash_flow(valid_loans(load(spark, data_dir, "loans")))
