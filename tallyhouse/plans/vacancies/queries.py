"""Job market reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_false
from tallyhouse.operators.profiling import table_counts
from tallyhouse.plans.vacancies import employers, industries, salaries, skills, titles
from tallyhouse.plans.vacancies.listing import enriched_listing
from tallyhouse.plans.vacancies.market import JobMarket, market_report
from tallyhouse.plans.vacancies.salary_model import estimate_salaries, fit_salary_model
from tallyhouse.sources.database import run_sql
from tallyhouse.sources.tables import load

AREA_ACTIVITY_STATEMENT = """
WITH postings AS (
    SELECT area_id, employer_id, count(*) AS n_vacancies,
           count_if(title LIKE '%data%' OR title LIKE '%данн%') AS n_data
    FROM (SELECT area_id, employer_id, lower(name) AS title FROM vacancies)
    GROUP BY area_id, employer_id
),
activity AS (
    SELECT /*+ MERGE(e) */ p.area_id, sum(p.n_vacancies) AS n_vacancies, count(p.employer_id) AS n_employers,
           sum(if(e.id IS NULL, 0, p.n_vacancies)) AS n_local, sum(p.n_data) AS n_data
    FROM postings p LEFT JOIN employers e ON e.area = p.area_id AND e.id = p.employer_id
    GROUP BY p.area_id
)
SELECT /*+ MERGE(areas) */ area_id, areas.name AS area_name, n_vacancies, n_employers, n_local, n_data
FROM activity JOIN areas ON areas.id = activity.area_id
"""


def vacancy_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, salary coverage and averages, and employer classification counts."""
    return market_report(JobMarket.from_folder(spark, data_dir))


def vacancy_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each job market table."""
    return table_counts(JobMarket.from_folder(spark, data_dir).tables())


def vacancy_sql_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies, employers, local employers' vacancies and data jobs per area using Spark SQL."""
    return run_sql(
        spark, AREA_ACTIVITY_STATEMENT, JobMarket.from_folder(spark, data_dir).tables()
    )


def vacancy_enriched_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per vacancy with its employer, area, salary and skill count."""
    return enriched_listing(JobMarket.from_folder(spark, data_dir))


def vacancy_title_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each vacancy is data-related, data science, junior or non-junior."""
    flagged = titles.flag_titles(load(spark, data_dir, "vacancies"))
    return flagged.select(
        "id", "is_data", "is_data_science", "is_junior", "is_non_junior"
    )


def vacancy_data_science_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise data science vacancies: total count, junior roles and demand for SQL and Python."""
    return titles.data_science_report(load(spark, data_dir, "vacancies"))


def vacancy_skill_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average number of key skills listed by data science vacancies."""
    return skills.skill_count_stats(load(spark, data_dir, "vacancies"))


def vacancy_skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each key skill, overall and in data science vacancies."""
    return skills.skill_demand(load(spark, data_dir, "vacancies"))


def vacancy_skill_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent skill sets with at least 1% support across vacancies, along with their lift."""
    return skills.frequent_skill_sets(load(spark, data_dir, "vacancies"))


def vacancy_salary_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict salaries for a holdout (every fifth ID) and vacancies with no positive salary, training on the rest."""
    vacancies = load(spark, data_dir, "vacancies").withColumn(
        "salary", salaries.salary_midpoint()
    )
    is_training = null_to_false(F.col("salary") > 0) & (F.col("id") % 5 != 0)
    predictions = estimate_salaries(
        vacancies.filter(~is_training), fit_salary_model(vacancies.filter(is_training))
    )
    return predictions.select(F.col("id").alias("vacancy_id"), "salary", "estimate")


def vacancy_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean salary of non-junior data science vacancies by experience level."""
    return salaries.salary_by_experience(load(spark, data_dir, "vacancies"))


def vacancy_salary_by_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vacancy counts and salary statistics per industry."""
    market = JobMarket.from_folder(spark, data_dir)
    return salaries.salary_by_industry(market.vacancies, market.employers_industries)


def top_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five employer names with the most vacancies."""
    market = JobMarket.from_folder(spark, data_dir)
    return employers.rank_by_vacancies(market.employers, market.vacancies)


def employer_area_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employer name whose vacancies span the most areas."""
    market = JobMarket.from_folder(spark, data_dir)
    return employers.rank_by_area_reach(market.employers, market.vacancies).drop(
        "position"
    )


def areas_without_vacancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among areas with no vacancies, return the one with the most registered employers."""
    market = JobMarket.from_folder(spark, data_dir)
    return employers.rank_areas_without_vacancies(
        market.areas, market.employers, market.vacancies
    ).drop("position")


def employer_city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vacancies for the employer Яндекс in each major city and append a total row."""
    market = JobMarket.from_folder(spark, data_dir)
    return employers.vacancies_by_city(
        market.vacancies, market.employers, market.areas, "Яндекс"
    )


def employers_without_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employers with a missing industry."""
    market = JobMarket.from_folder(spark, data_dir)
    return industries.unclassified_employers(
        market.employers, market.employers_industries
    )


def third_employer_with_four_industries(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return the third name in sort order among employers with exactly four industry entries."""
    market = JobMarket.from_folder(spark, data_dir)
    return industries.nth_by_industry_count(
        market.employers, market.employers_industries
    )
