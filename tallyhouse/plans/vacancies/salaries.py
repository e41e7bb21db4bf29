"""Salary statistics. A vacancy may specify a lower bound, an upper bound, both or neither."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.functions.rounding import rounded_mean
from tallyhouse.functions.text import KeywordRule
from tallyhouse.operators.joins import salted_join, shuffle_join
from tallyhouse.operators.quantiles import summarise
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.vacancies.industries import industry_names
from tallyhouse.plans.vacancies.titles import (
    DATA_SCIENCE_TITLES,
    filter_non_junior,
    filter_title_rule,
)
from tallyhouse.scratch import materialize


def salary_midpoint(
    lower: ColumnOrName = "salary_from",
    upper: ColumnOrName = "salary_to",
    kind: str = "double",
) -> Column:
    """Return the midpoint of the bounds cast to type ``kind``, falling back to the non-null bound, or null."""
    lower = column(lower).cast(kind)
    upper = column(upper).cast(kind)
    return F.coalesce((lower + upper) / 2, lower, upper)


def salary_overview(vacancies: DataFrame) -> DataFrame:
    """Return the vacancy count, the ``with_salary`` count and the mean of each bound rounded to an integer."""
    return vacancies.agg(
        F.count("*").alias("n_vacancies"),
        F.count(F.coalesce("salary_from", "salary_to")).alias("with_salary"),
        *(
            rounded_mean(bound).cast("long").alias(f"avg_{bound}")
            for bound in ("salary_from", "salary_to")
        ),
    )


def salary_by_experience(
    vacancies: DataFrame, rule: KeywordRule = DATA_SCIENCE_TITLES
) -> DataFrame:
    """Return the mean salary by experience level for non-junior vacancies whose title matches ``rule``."""
    offers = filter_title_rule(filter_non_junior(vacancies), rule).select(
        F.trim("experience").alias("experience"),
        salary_midpoint(kind="decimal(21,1)").alias("salary"),
    )
    avg_salary = rounded_mean("salary", mode="half_ceiling").cast("long")
    return (
        offers.dropna()
        .groupBy("experience")
        .agg(avg_salary.alias("avg_salary"), F.count("*").alias("n_vacancies"))
    )


def salary_by_industry(vacancies: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return vacancy counts, mean salary and exact median salary per industry.

    A vacancy is counted once in each of its employer's industries. Vacancies are pre-aggregated by employer and
    salary before joining the bridge table, so the join fans out aggregated rows rather than individual vacancies.
    """
    links = bridge.select("employer_id", "industry_id").dropna().distinct()
    offers = vacancies.filter(F.col("employer_id").isNotNull()).select(
        "employer_id", salary_midpoint().alias("salary")
    )

    counts_by_employer = offers.groupBy("employer_id", "salary").count()
    joined = salted_join(
        counts_by_employer,
        links,
        ["employer_id"],
        hot=HotKeys.find(offers, ["employer_id"]),
    )
    counts_by_industry = materialize(
        joined.groupBy("industry_id", "salary").agg(F.sum("count").alias("times"))
    )

    weight = F.col("times")
    n_with_salary = F.sum(F.when(F.col("salary").isNotNull(), weight).otherwise(0))
    aggregations = {
        "n_vacancies": F.sum(weight),
        "n_with_salary": n_with_salary,
        "mean_salary": F.try_divide(F.sum(F.col("salary") * weight), n_with_salary),
    }
    stats = summarise(
        counts_by_industry,
        ["industry_id"],
        "salary",
        {"median_salary": 0.5},
        aggregations,
        weight="times",
    )

    hiring_employers = shuffle_join(
        links, offers.select("employer_id").distinct(), ["employer_id"]
    )
    employer_counts = hiring_employers.groupBy("industry_id").agg(
        F.count("*").alias("n_employers")
    )
    with_names = shuffle_join(industry_names(bridge), employer_counts, ["industry_id"])
    industries = shuffle_join(with_names, stats, ["industry_id"])
    count_cols = ["n_vacancies", "n_employers", "n_with_salary"]
    return industries.select(
        "industry_id", "industry_name", *count_cols, "mean_salary", "median_salary"
    )
