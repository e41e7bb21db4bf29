"""Salary regression model.

Title tokens, skills, experience, employment, area and employer have multiplicative effects, so the model is a
ridge regression on log salary. Feature hashing keeps the model size fixed and handles unseen terms.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column
from tallyhouse.operators.reshape import constant_rows, union_all
from tallyhouse.plans.vacancies.salaries import salary_midpoint
from tallyhouse.plans.vacancies.skills import distinct_skills

_NUM_HASH_FEATURES = 1 << 16
# Salaries outside these quantiles are mostly data entry errors, so they are clipped to the quantile values.
_OUTLIER_QUANTILES = [0.005, 0.995]


def fit_salary_model(
    vacancies: DataFrame, prior_weight: float = 3.0, max_iter: int = 40
) -> PipelineModel:
    """Fit the model on all vacancies with a positive salary.

    Regularisation shrinks each coefficient as if its term had ``prior_weight`` extra examples with no effect.
    One row without terms is added at the median salary so that fitting also works on an empty table.
    """
    labelled = vacancies.withColumn("_pay", F.log(salary_midpoint())).filter(
        F.col("_pay").isNotNull()
    )
    count, quantiles = labelled.agg(
        F.count("*"), F.percentile_approx("_pay", [*_OUTLIER_QUANTILES, 0.5])
    ).first()
    low, high, median = quantiles or (0.0, 0.0, 0.0)
    training = union_all(
        [labelled, constant_rows(vacancies.sparkSession, [{"_pay": median}])]
    )
    training = training.select(
        F.least(F.greatest("_pay", F.lit(low)), F.lit(high)).alias("_pay"), _terms()
    )

    hasher = HashingTF(
        inputCol="_terms",
        outputCol="_features",
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
    )
    regression = LinearRegression(
        featuresCol="_features", labelCol="_pay", predictionCol="_log_estimate"
    )
    regression.setParams(
        regParam=prior_weight / (count + 1),
        standardization=False,
        maxIter=max_iter,
        tol=1e-4,
    )
    estimate_expr = f"exp(least(greatest(_log_estimate, {low - math.log(2)}D), {high + math.log(2)}D))"
    to_salary = SQLTransformer(
        statement=f"SELECT *, {estimate_expr} AS _estimate FROM __THIS__"
    )
    return Pipeline(stages=[hasher, regression, to_salary]).fit(training)


def estimate_salaries(vacancies: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the predicted salary as ``estimate``, which is positive and does not use the vacancy's stated salary."""
    predictions = model.transform(vacancies.select("*", _terms()))
    return predictions.select(
        *map(column, vacancies.columns), F.col("_estimate").alias("estimate")
    )


def _terms() -> Column:
    title_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{N}+#]++"), 0
    )
    skill_tokens = F.transform(
        distinct_skills(), lambda skill: F.concat(F.lit("skill="), skill)
    )
    category_tokens = (
        F.concat_ws(
            "=", F.lit(name), F.lower(F.btrim(F.col(name).cast("string"), F.lit(" \t")))
        )
        for name in ("experience", "employment", "area_id", "employer_id")
    )
    return F.concat(title_tokens, skill_tokens, F.array(*category_tokens)).alias(
        "_terms"
    )
