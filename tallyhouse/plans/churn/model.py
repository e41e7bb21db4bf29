"""Churn risk model.

Churn is not monotonic in age or in the number of products, so each feature is binned into categories and a
logistic regression learns one coefficient per category. Missing values get their own category, and
categories not seen in training have no effect.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import is_finite
from tallyhouse.operators.learning import (
    TARGET,
    WEIGHT,
    aggregate_training_examples,
    with_probability,
)
from tallyhouse.plans.churn.segments import SEGMENTS, credit_band

# Feature hashing needs no vocabulary, so free-text country values cannot increase the model size.
_NUM_HASH_FEATURES = 1 << 14


def fit_risk_model(
    customers: DataFrame, regularization: float = 0.005
) -> PipelineModel:
    """Fit the churn model on all customers whose ``exited`` label is 0 or 1."""
    features = _features()
    examples = aggregate_training_examples(
        customers.filter(F.col("exited").isin(0, 1)), features, F.col("exited")
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        labelCol=TARGET, weightCol=WEIGHT, regParam=regularization
    )
    return Pipeline(stages=[hasher, regression]).fit(examples)


def score_customers(customers: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each customer's predicted churn probability as ``risk``."""
    return with_probability(customers, model, _features(), "risk")


def _features() -> dict[str, Column]:
    def to_log2_bucket(name: str) -> Column:
        thousands = F.col(name) / 1000
        return F.when(
            is_finite(thousands),
            F.signum(thousands) * F.ceil(F.log2(1 + F.abs(thousands))),
        ).cast("int")

    features = {
        **{f"_{name}": F.col(name) for name in SEGMENTS},
        "_age": F.floor(F.col("age") / 5),
        "_tenure": F.floor(F.col("tenure") / 4),
        "_credit": credit_band("credit_score"),
        "_balance": to_log2_bucket("balance"),
        "_salary": to_log2_bucket("estimated_salary"),
    }
    return {
        name: F.coalesce(feature.cast("string"), F.lit("unknown"))
        for name, feature in features.items()
    }
