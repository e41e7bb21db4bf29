"""Denormalized listing with one row per vacancy, for search pages and exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_false
from tallyhouse.operators.joins import lookup_join, shuffle_join
from tallyhouse.plans.vacancies.industries import industry_profiles
from tallyhouse.plans.vacancies.market import JobMarket
from tallyhouse.plans.vacancies.salaries import salary_midpoint
from tallyhouse.plans.vacancies.skills import count_skills
from tallyhouse.scratch import materialize


def enriched_listing(market: JobMarket) -> DataFrame:
    """Enrich each vacancy with its employer, area, salary, skill count, and the employer's industry and area counts.

    Employer attributes are combined first, so they can be added to the vacancies in a single join.
    """
    vacancies = market.vacancies
    keys = ["employer_id"]
    area_counts = vacancies.groupBy(*keys).agg(
        F.count_distinct("area_id").alias("employer_regions")
    )
    names = market.employers.select(
        F.col("id").alias("employer_id"), F.col("name").alias("employer_name")
    )
    industries = industry_profiles(market.employers_industries)
    employers = materialize(
        shuffle_join(
            shuffle_join(area_counts, names, keys, "left"), industries, keys, "left"
        )
    )
    areas = market.areas.select(
        F.col("id").alias("area_id"), F.col("name").alias("area_name")
    )

    derived_cols = [
        salary_midpoint().alias("salary_midpoint"),
        count_skills().alias("n_skills"),
    ]
    with_area = lookup_join(
        vacancies.select("id", "employer_id", "area_id", *derived_cols),
        areas,
        ["area_id"],
        "left",
    )
    listing = lookup_join(with_area, employers, keys, "left")
    return listing.select(
        "id",
        "employer_name",
        "area_name",
        "salary_midpoint",
        "n_skills",
        F.zeroifnull("num_industries").alias("num_industries"),
        null_to_false(F.col("is_it_company")).alias("is_it_company"),
        F.zeroifnull("employer_regions").alias("employer_regions"),
    )
