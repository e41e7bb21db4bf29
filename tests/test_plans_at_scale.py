"""Check physical plans for scalability problems that results on small tables would not reveal."""

import pytest

from tallyhouse.plans.vacancies import queries as vacancies
from tallyhouse.reports import discover_reports
from tallyhouse.session import MAX_BROADCAST_BYTES
from tests.support import get_physical_plan, settings

REPORTS = discover_reports()


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, report in REPORTS.items()
        if report.__module__ == vacancies.__name__
    ],
)
def test_small_tables_are_not_broadcast_when_threshold_is_zero(
    spark, awkward_tables, name
):
    with settings(spark, {MAX_BROADCAST_BYTES: 0}):
        assert "Broadcast" not in get_physical_plan(
            REPORTS[name](spark, awkward_tables)
        )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        (
            "weather_city_selection",
            "GreaterThanOrEqual(date,2024-01-01)",
            "comfort_index",
        ),
        ("flow_top_attacks", "Not(EqualTo(label,0))", "src_addr"),
        ("churn_balance_histogram", "GreaterThan(balance,2500.0)", "geography"),
        ("csv_read_cells", "EqualTo(folder,uploads)", "landed_at"),
        ("vacancy_salary_by_experience", "PushedFilters", "key_skills"),
        ("weather_request_windows", "PushedFilters", "archive_json"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_tables, name, pushed, unread
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(REPORTS[name](spark, awkward_tables))
    assert pushed in plan
    assert unread not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flow_flag_suspicious", 0),
        ("weather_prepared_days", 0),
        ("weather_daily_rollup", 1),
        ("flow_destination_outliers", 1),
        ("loan_annuity_schedule", 1),
        ("csv_auto_histograms", 2),
    ],
)
def test_number_of_shuffles(spark, awkward_tables, name, shuffles):
    assert (
        get_physical_plan(REPORTS[name](spark, awkward_tables)).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    "name", ["weather_payload_checks", "weather_forecast_accuracy"]
)
def test_responses_are_parsed_once_in_scan_stage(
    spark, awkward_tables, executed_plans, name
):
    REPORTS[name](spark, awkward_tables).collect()
    (plan,) = [plan for plan in executed_plans if "from_json" in plan]
    operators_before_parsing = plan.rpartition("from_json")[2].partition("Scan")[0]
    assert "Exchange" not in operators_before_parsing
    assert "Sort" not in operators_before_parsing
