"""Classify vacancies by keyword. Keywords are matched as substrings, so ``ml`` also matches ``XML``."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import null_to_false
from tallyhouse.functions.text import (
    KeywordRule,
    Phrase,
    contains_any,
    matches_keywords,
)

# English and Russian title keywords for general data roles and for data science roles.
DATA_TITLES = ("data", "данн")
DATA_SCIENCE_TITLES = (
    "data scientist",
    "data science",
    "исследователь данных",
    "machine learning",
    Phrase(("машинн", "обучен")),
    Phrase(("ml",), unless=("html",)),
)
# Keywords that identify each technology in a skill list.
SKILL_KEYWORDS = {"sql": ("sql", "postgres"), "python": ("python",)}
# Entry-level indicators: a title keyword, the "no experience" level and the "internship" employment type.
JUNIOR_TITLES = ("junior",)
NO_EXPERIENCE = "Нет опыта"
INTERNSHIP = "Стажировка"


def is_junior() -> Column:
    """Return whether the title, experience or employment marks a vacancy as entry-level."""
    condition = (F.col("experience") == NO_EXPERIENCE) | (
        F.col("employment") == INTERNSHIP
    )
    return null_to_false(condition) | _title_has(JUNIOR_TITLES)


def is_non_junior() -> Column:
    """Return whether title, experience and employment are all non-null and none is entry-level after trimming spaces.

    This is stricter than ``~is_junior()``: both can be false for a vacancy with a null or padded value.
    """
    condition = (F.trim("experience") != NO_EXPERIENCE) & (
        F.trim("employment") != INTERNSHIP
    )
    return (
        null_to_false(condition)
        & F.col("name").isNotNull()
        & ~_title_has(JUNIOR_TITLES)
    )


def filter_title_rule(
    vacancies: DataFrame, rule: KeywordRule = DATA_SCIENCE_TITLES
) -> DataFrame:
    """Filter to vacancies whose title matches the rule."""
    return vacancies.filter(matches_keywords("name", rule))


def filter_non_junior(vacancies: DataFrame) -> DataFrame:
    """Filter to vacancies that are known not to be entry-level."""
    return vacancies.filter(is_non_junior())


def flag_titles(
    vacancies: DataFrame,
    rule: KeywordRule = DATA_SCIENCE_TITLES,
    data_rule: KeywordRule = DATA_TITLES,
) -> DataFrame:
    """Add the non-null flags ``is_data``, ``is_data_science``, ``is_junior`` and ``is_non_junior``."""
    return vacancies.withColumns(
        {
            "is_data": _title_has(data_rule),
            "is_data_science": _title_has(rule),
            "is_junior": is_junior(),
            "is_non_junior": is_non_junior(),
        }
    )


def data_science_report(
    vacancies: DataFrame,
    rule: KeywordRule = DATA_SCIENCE_TITLES,
    skill_rules: Mapping[str, KeywordRule] = SKILL_KEYWORDS,
    data_rule: KeywordRule = DATA_TITLES,
) -> DataFrame:
    """Count data titles and data science titles in one pass.

    For data science titles, also count junior vacancies and, as ``ds_<skill>``, matches for each of ``skill_rules``.
    """
    is_data_science = F.col("is_data_science")
    ds_skills = F.lower(F.when(is_data_science, F.col("key_skills")))
    return flag_titles(vacancies, rule, data_rule).agg(
        F.count_if("is_data").alias("data_titles"),
        F.count_if(is_data_science).alias("ds_titles"),
        F.count_if(is_data_science & is_junior()).alias("ds_junior"),
        *(
            F.count_if(contains_any(ds_skills, keywords)).alias(f"ds_{name}")
            for name, keywords in skill_rules.items()
        ),
    )


def _title_has(rule: KeywordRule) -> Column:
    return contains_any(F.lower("name"), rule)
