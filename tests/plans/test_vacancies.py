"""Edge cases that cannot be verified with double-precision arithmetic or DuckDB's lowercasing."""

from tallyhouse.plans.vacancies.employers import vacancies_by_city
from tallyhouse.plans.vacancies.salaries import salary_by_experience, salary_overview
from tallyhouse.plans.vacancies.skills import skill_demand
from tallyhouse.plans.vacancies.titles import flag_titles
from tallyhouse.sources.tables import SCHEMAS
from tests.support import make_df, collect_sorted_rows

MAX_BIGINT = 2**63 - 1


def vacancies(*overrides):
    defaults = {
        "name": "Data Scientist",
        "employer_id": 1,
        "area_id": 1,
        "salary_from": None,
        "salary_to": None,
        "experience": "3-6",
        "employment": "full",
        "key_skills": None,
    }
    return make_df(
        SCHEMAS["vacancies"],
        [(i, *(defaults | override).values()) for i, override in enumerate(overrides)],
    )


def test_salary_means_are_exact_near_max_bigint():
    df = vacancies(
        {"salary_from": MAX_BIGINT, "salary_to": MAX_BIGINT - 3},
        {"salary_from": MAX_BIGINT - 9},
    )
    assert collect_sorted_rows(salary_overview(df)) == [
        (2, 2, MAX_BIGINT - 4, MAX_BIGINT - 3)
    ]
    assert collect_sorted_rows(salary_by_experience(df)) == [("3-6", MAX_BIGINT - 5, 2)]


def test_skill_normalisation_matches_python_lower_and_trims_only_spaces():
    skills = ["İΣ", "ΟΔΟΣ", "ЁЖ", "\xa0SQL\n", "a  b"]
    demand = skill_demand(
        vacancies(
            {"key_skills": " \t ".join(skills * 2)},
            {},
            {"name": None, "key_skills": "ёж"},
        )
    )
    expected = [(skill.lower(), 2 if skill == "ЁЖ" else 1, 1, 0.5) for skill in skills]
    assert collect_sorted_rows(demand) == sorted(expected)


def test_null_or_padded_value_is_neither_junior_nor_non_junior():
    flagged = flag_titles(
        vacancies({"experience": None}, {"experience": " Нет опыта"}, {"name": None})
    )
    assert (
        collect_sorted_rows(flagged, "is_junior", "is_non_junior")
        == [(False, False)] * 3
    )


def test_duplicate_city_name_doubles_vacancy_count():
    employers = make_df(SCHEMAS["employers"], [(1, "Acme", None)])
    areas = make_df(SCHEMAS["areas"], [(1, "Омск"), (2, "Омск"), (3, "Уфа")])
    assert collect_sorted_rows(
        vacancies_by_city(vacancies({}), employers, areas, "Acme")
    ) == [("Total", 2, 2), ("Омск", 2, 1)]
