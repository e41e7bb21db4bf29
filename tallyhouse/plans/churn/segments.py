"""Churn rates by segment. ``exited`` is 1 for churned customers and 0 for retained customers."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.functions.labels import bin_labels, map_values
from tallyhouse.functions.rounding import round_as
from tallyhouse.operators.aggregates import rate_by_group, rate_pivot
from tallyhouse.operators.reshape import explode_records, constant_rows, union_all
from tallyhouse.plans.churn.customers import read_customers_csv
from tallyhouse.scratch import materialize

SEGMENTS = ("gender", "geography", "is_active_member", "num_of_products")
# Minimum score of each credit band, ordered from worst to best.
CREDIT_BANDS = {
    "Deep": -math.inf,
    "Very_Poor": 300,
    "Poor": 500,
    "Fair": 601,
    "Good": 661,
    "Excellent": 781,
    "Top": 851,
}
# ISO 3166 alpha-3 codes of the bank's markets.
ISO_CODES = {"France": "FRA", "Germany": "DEU", "Spain": "ESP"}


def run_churn_report(
    spark: SparkSession, csv_path: str, multiline: bool = False
) -> DataFrame:
    """Report churn overall and by segment for the customer export at ``csv_path``."""
    return segment_report(read_customers_csv(spark, csv_path, multiline))


def segment_report(
    customers: DataFrame, segments: Sequence[str] = SEGMENTS
) -> DataFrame:
    """Return customer counts, churn rate and share of customers for ``all`` and for each segment value.

    Customers with a null ``exited`` label are excluded. The table is scanned once for all segments.
    """
    group_counts = (
        customers.dropna(subset="exited").groupBy(*segments, "exited").count()
    )
    overall = {"segment": "all", "segment_value": "all"}
    records = [
        overall,
        *(
            {"segment": name, "segment_value": F.col(name).cast("string")}
            for name in segments
        ),
    ]
    placeholder = constant_rows(customers.sparkSession, [{**overall, "count": 0}])
    segment_counts = union_all(
        [group_counts.select(explode_records(records), "exited", "count"), placeholder]
    )

    count, exited = F.col("count"), F.col("exited")
    report = materialize(
        segment_counts.dropna(subset="segment_value")
        .groupBy("segment", "segment_value")
        .agg(
            F.sum(count).alias("n_customers"),
            F.sum(F.when(exited == 0, count).otherwise(0)).alias("n_stayed"),
            F.sum(F.when(exited != 0, count).otherwise(0)).alias("n_exited"),
            F.try_divide(F.sum(exited * count), F.sum(count)).alias("churn_rate"),
        )
    )
    total = report.filter(F.col("segment") == "all").select("n_customers").scalar()
    return report.withColumn("share", F.try_divide("n_customers", total))


def country_rates(
    customers: DataFrame, iso_codes: Mapping[str, str] = ISO_CODES
) -> DataFrame:
    """Return each country's churn percentage to two decimal places, with its ISO code for map plots."""
    return rate_by_group(
        customers.dropna(subset="geography"), ["geography"], "exited"
    ).select(
        "geography",
        map_values("geography", iso_codes).alias("iso_code"),
        F.col("n").alias("n_customers"),
        round_as(F.col("rate") * 100, 2, "scaled_even").alias("churn_percent"),
    )


def credit_band(score: ColumnOrName) -> Column:
    """Map a credit score to its band label."""
    return bin_labels(
        score, [*CREDIT_BANDS.values(), math.inf], list(CREDIT_BANDS), closed="left"
    )


def with_credit_band(customers: DataFrame) -> DataFrame:
    """Add each customer's ``credit_band`` and its ``band_order``, where 0 is the worst band."""
    band_order = {band: index for index, band in enumerate(CREDIT_BANDS)}
    banded = customers.withColumn("credit_band", credit_band("credit_score"))
    return banded.withColumn("band_order", map_values("credit_band", band_order))


def credit_tenure_pivot(
    customers: DataFrame, tenures: Sequence[int] = range(11)
) -> DataFrame:
    """Pivot the churn rate by credit band and tenure, excluding scores below the standard range."""
    bands = [
        band for band, min_score in CREDIT_BANDS.items() if math.isfinite(min_score)
    ]
    return rate_pivot(
        with_credit_band(customers), "credit_band", "tenure", "exited", bands, tenures
    )
