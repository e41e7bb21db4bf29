"""Vacancy counts and rankings by employer and area.

Vacancies are pre-aggregated by employer or area before the shuffle, so a dominant employer does not cause skew.
Rankings group by name: entities with the same name are combined, and ties are broken by name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.aggregates import append_total_row
from tallyhouse.operators.joins import lookup_join, shuffle_join
from tallyhouse.operators.ordering import top_k

# The Russian cities with over a million inhabitants.
BIG_CITIES = (
    "Москва",
    "Санкт-Петербург",
    "Новосибирск",
    "Екатеринбург",
    "Казань",
    "Нижний Новгород",
    "Челябинск",
    "Омск",
    "Самара",
    "Ростов-на-Дону",
    "Уфа",
    "Красноярск",
    "Воронеж",
    "Пермь",
    "Волгоград",
    "Краснодар",
)


def rank_by_vacancies(
    employers: DataFrame, vacancies: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` employer names with the most vacancies."""
    counts = _with_employer_name(vacancies.groupBy("employer_id").count(), employers)
    counts_by_name = counts.groupBy("employer_name").agg(
        F.sum("count").alias("n_vacancies")
    )
    return top_k(counts_by_name, [F.desc("n_vacancies"), "employer_name"], k)


def rank_by_area_reach(
    employers: DataFrame, vacancies: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` employer names whose vacancies span the most areas."""
    employer_areas = _with_employer_name(
        vacancies.select("employer_id", "area_id").distinct(), employers
    )
    counts_by_name = employer_areas.groupBy("employer_name").agg(
        F.count_distinct("area_id").alias("regions_count")
    )
    return top_k(counts_by_name, [F.desc("regions_count"), "employer_name"], k)


def rank_areas_without_vacancies(
    areas: DataFrame, employers: DataFrame, vacancies: DataFrame, k: int = 1
) -> DataFrame:
    """Among areas with no vacancies, return the ``k`` area names with the most registered employers."""
    active_areas = vacancies.select(F.col("area_id").alias("id")).distinct()
    employer_counts = employers.groupBy(F.col("area").alias("id")).count()
    inactive_areas = shuffle_join(
        shuffle_join(areas, active_areas, ["id"], "left_anti"), employer_counts, ["id"]
    )
    counts = inactive_areas.groupBy(F.col("name").alias("area_name")).agg(
        F.sum("count").alias("employer_count")
    )
    return top_k(counts, [F.desc("employer_count"), "area_name"], k)


def vacancies_by_city(
    vacancies: DataFrame,
    employers: DataFrame,
    areas: DataFrame,
    employer_name: str,
    cities: Sequence[str] = BIG_CITIES,
) -> DataFrame:
    """Count an employer's vacancies by city, omitting cities with none, and append a total row.

    Cities are matched by name. If several areas share a city's name, each vacancy is counted once per such area.
    """
    employer_ids = employers.filter(F.col("name") == employer_name).select(
        F.col("id").alias("employer_id")
    )
    city_areas = areas.filter(F.col("name").isin(list(cities))).select(
        F.col("id").alias("area_id"), F.col("name").alias("region")
    )
    employer_vacancies = lookup_join(
        vacancies.select("employer_id", "area_id"), employer_ids, ["employer_id"]
    )
    counts_by_area = employer_vacancies.groupBy("area_id").count()
    counts_by_city = (
        shuffle_join(city_areas, counts_by_area, ["area_id"], "left")
        .groupBy("region")
        .agg((F.sum("count") * F.count("*")).alias("vacancy_count"))
    )
    return append_total_row(counts_by_city.dropna(), "region", "vacancy_count")


def _with_employer_name(df: DataFrame, employers: DataFrame) -> DataFrame:
    employer_names = employers.select(
        F.col("id").alias("employer_id"), F.col("name").alias("employer_name")
    )
    return shuffle_join(df, employer_names, ["employer_id"])
