"""Churn report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_false
from tallyhouse.operators.boxplots import box_stats, mark_outliers
from tallyhouse.operators.density import kde
from tallyhouse.operators.histograms import histogram_stacked
from tallyhouse.operators.selection import filter_compare, xy_series
from tallyhouse.plans.churn import segments
from tallyhouse.plans.churn.model import fit_risk_model, score_customers
from tallyhouse.scratch import new_scratch_path
from tallyhouse.sources.files import sink_csv
from tallyhouse.sources.tables import load

# Accounts at or below this balance are treated as empty; their bin would dominate the histogram.
EMPTY_ACCOUNT_BALANCE = 2500
NUMERIC_ATTRIBUTES = "credit_score age tenure balance num_of_products is_active_member estimated_salary exited".split()


def churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report churn overall and by gender, country, activity and product count from a customer CSV export."""
    customers = load(spark, data_dir, "churn")
    export_path = new_scratch_path(spark, "customer-export")
    sink_csv(customers, export_path)
    multiline_rows = customers.filter(
        F.concat_ws("", "geography", "gender").rlike(r"[\r\n]")
    )
    return segments.run_churn_report(
        spark, export_path, multiline=not multiline_rows.isEmpty()
    )


def churn_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's churn percentage and ISO code."""
    return segments.country_rates(load(spark, data_dir, "churn"))


def churn_credit_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's credit band."""
    return segments.with_credit_band(
        load(spark, data_dir, "churn").select("row_num", "credit_score")
    )


def churn_credit_tenure_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate by credit band and tenure, pivoted for a heat map."""
    return segments.credit_tenure_pivot(load(spark, data_dir, "churn"))


def churn_balance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stacked histogram of balances by churn status, excluding empty accounts."""
    funded = filter_compare(
        _load_labelled_customers(spark, data_dir), "balance", ">", EMPTY_ACCOUNT_BALANCE
    )
    bins = histogram_stacked(funded, "balance", "exited")
    return bins.select(
        "bin", "exited", "lower_edge", "upper_edge", F.col("n").alias("n_customers")
    )


def churn_product_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer counts by number of products and churn status."""
    bins = histogram_stacked(
        _load_labelled_customers(spark, data_dir),
        "num_of_products",
        "exited",
        discrete=True,
    )
    return bins.withColumnRenamed("n", "n_customers")


def churn_balance_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of balance by churn status."""
    return box_stats(
        _load_labelled_customers(spark, data_dir).select("exited", "balance"),
        "balance",
        ["exited"],
    )


def churn_balance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose balance lies outside the box plot whiskers for their churn status."""
    customers = _load_labelled_customers(spark, data_dir).select(
        "row_num", "exited", "balance"
    )
    return (
        mark_outliers(customers, "balance", ["exited"])
        .filter("is_outlier")
        .select(*customers.columns, "q1", "q3")
    )


def churn_age_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of age by churn status."""
    return kde(_load_binary_labelled_customers(spark, data_dir), "age", ["exited"])


def churn_balance_density_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate kernel density estimates of balance by churn status."""
    return kde(
        _load_binary_labelled_customers(spark, data_dir),
        "balance",
        ["exited"],
        approximate=True,
    )


def churn_salary_score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot points of estimated salary against credit score, labelled by churn status."""
    return xy_series(
        load(spark, data_dir, "churn"), "estimated_salary", "credit_score", hue="exited"
    )


def churn_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score churn risk for a 20% holdout set and all unlabelled customers, training on the rest."""
    customers = load(spark, data_dir, "churn")
    in_training = null_to_false(F.col("exited").isin(0, 1)) & (
        F.col("row_num") % 5 != 0
    )
    model = fit_risk_model(customers.filter(in_training))
    return score_customers(customers.filter(~in_training), model).select(
        "row_num", "exited", "risk"
    )


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "churn").filter(F.col("exited").isNotNull())


def _load_binary_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "churn").filter(F.col("exited").isin(0, 1))
