import datetime as dt
import json
import random

import pandas as pd
import pytest

from tallyhouse.plans.weather import dashboard, queries
from tallyhouse.plans.weather.daily import daily_rollup
from tallyhouse.plans.weather.payloads import validate_runs
from tallyhouse.sources.tables import SCHEMAS
from tests.awkward import make_hourly_response
from tests.support import assert_near_quantile, make_df, collect_sorted_rows, write_rows

MIDNIGHT = dt.datetime(2024, 4, 1)
TODAY = MIDNIGHT.date()
YESTERDAY = TODAY - dt.timedelta(1)
TOMORROW = TODAY + dt.timedelta(1)


def run(run_id, temperature, city="Omsk", archive=None):
    """Build a payload row covering yesterday, today and tomorrow at a constant temperature."""
    archive = archive or make_hourly_response(
        MIDNIGHT - dt.timedelta(1), [temperature] * 48
    )
    return (
        run_id,
        TODAY,
        city,
        55.0,
        73.4,
        archive,
        make_hourly_response(MIDNIGHT, [temperature] * 48),
    )


def test_validate_runs_assigns_status_per_error_type():
    valid_body = make_hourly_response(MIDNIGHT, [1, None])
    # Valid and deliberately malformed responses, mapped to their expected status.
    cases = {
        valid_body: "ok",
        json.dumps(json.loads(valid_body), indent=2, sort_keys=True): "ok",
        make_hourly_response(MIDNIGHT, []): "ok",
        None: "missing",
        **dict.fromkeys(
            [
                "",
                "null",
                "<html>",
                valid_body[:-1],
                valid_body + "x",
                valid_body * 2,
                f"[{valid_body}]",
            ],
            "not_json",
        ),
        **dict.fromkeys(
            [
                "{}",
                '{"hourly":null}',
                '{"hourly":[]}',
                '{"hourly":"{}"}',
                '{"hourly":""}',
            ],
            "no_hourly",
        ),
        '{"hourly":{}}': "missing_array",
        **{
            make_hourly_response(MIDNIGHT, [1], wind_speed_10m=wind): "missing_array"
            for wind in (None, 3, "[3]", "", {})
        },
        make_hourly_response(MIDNIGHT, ["warm"], wind_speed_10m=[]): "unequal_lengths",
        **{
            make_hourly_response(MIDNIGHT, [value]): "bad_value"
            for value in ("1", "NaN", "", True, [1], {})
        },
        **{
            make_hourly_response(MIDNIGHT, [1], time=[time]): "bad_value"
            for time in (
                None,
                5,
                "",
                "2024-02-30T06:00",
                "2024-04-01T24:00",
                "2024-04-01 06:00",
                "2024-04-01T06:00:00",
            )
        },
    }
    runs = [
        (run_id, TODAY, "Omsk", 0.0, 0.0, body, valid_body)
        for run_id, body in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        validate_runs(make_df(SCHEMAS["weather_payloads"], runs)),
        "run_id",
        "archive_status",
    )
    assert {
        body: status for body, (_, status) in zip(cases, actual, strict=True)
    } == cases


def reference_status(body):
    def reject_constant(constant):
        raise ValueError(constant)

    def is_valid_timestamp(text):
        try:
            return (
                dt.datetime.fromisoformat(text).isoformat(timespec="minutes") == text
                and len(text) == 16
            )
        except (TypeError, ValueError):
            return False

    try:
        document = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return "not_json"
    if not isinstance(document, dict):
        return "not_json"
    if not isinstance(document.get("hourly"), dict):
        return "no_hourly"
    arrays = [
        document["hourly"].get(key)
        for key in ("time", "temperature_2m", "precipitation", "wind_speed_10m")
    ]
    if not all(isinstance(array, list) for array in arrays):
        return "missing_array"
    if len(set(map(len, arrays))) > 1:
        return "unequal_lengths"
    all_numeric_or_null = all(
        type(value) in (int, float, type(None))
        for array in arrays[1:]
        for value in array
    )
    return (
        "ok"
        if all_numeric_or_null and all(map(is_valid_timestamp, arrays[0]))
        else "bad_value"
    )


def test_fuzzed_response_statuses_match_python_reference():
    rng, bodies = random.Random(11), []
    # Fuzz a synthetic response with random deletions and insertions.
    for _ in range(5000):
        body = make_hourly_response(MIDNIGHT, [-1.5, None])
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(body) + 1)
            token = rng.choice(
                [*'{}[]",:0 19.e-\\\n', "", "", ",7", "[]", "null", "NaN"]
            )
            body = body[:offset] + token + body[offset + rng.choice([0, 1, 1, 4]) :]
        bodies.append(body)
    runs_df = make_df(
        SCHEMAS["weather_payloads"],
        [(i, TODAY, "", 0.0, 0.0, body, None) for i, body in enumerate(bodies)],
    )
    actual = collect_sorted_rows(validate_runs(runs_df), "run_id", "archive_status")
    assert [
        (bodies[i], status)
        for i, status in actual
        if status != reference_status(bodies[i])
    ] == []
    assert len({status for _, status in actual}) == 6


def test_daily_rollup_computes_rain_flag_and_comfort_index():
    readings = [("exactly 1 mm", 20.0, 0.1, 0.0)] * 10 + [
        ("blank", None, None, None),
        ("stormy", 25.0, 2.0, 10.0),
    ]
    daily_df = daily_rollup(
        make_df(
            SCHEMAS["weather_hourly"],
            [(MIDNIGHT, *reading, MIDNIGHT) for reading in readings],
        )
    )
    assert collect_sorted_rows(daily_df, "city", "is_rainy", "comfort_index") == [
        ("blank", 0, None),
        ("exactly 1 mm", 0, pytest.approx(-3)),
        ("stormy", 1, -16),
    ]


@pytest.fixture
def payloads(tmp_path):
    # The last run's archive response is deliberately malformed.
    runs = [run(3, 30), run(2, 20), run(2, 20), run(1, 10, archive="<html>")]
    return write_rows(tmp_path / "payloads.parquet", SCHEMAS["weather_payloads"], runs)


def test_dashboard_imputes_before_filtering_and_smooths_after(spark, tmp_path):
    temperatures = {YESTERDAY: 100.0, TODAY: None, TOMORROW: 10.0}
    rows = [
        (row_id, day, "Omsk", value, 0.0, 1.0, None)
        for row_id, (day, value) in enumerate(temperatures.items())
    ]
    weather_df = make_df(
        SCHEMAS["weather"], [*rows, (9, TODAY, "Ufa", 20.0, 0.0, 1.0, 1)]
    )
    view = dashboard.DashboardView(
        cities=["Omsk"], start=TODAY, window=3, period="month"
    )
    metrics = dashboard.run_dashboard(weather_df, str(tmp_path), view).first()

    def read_panel(name, *columns):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)), *columns)

    assert (metrics.n_rows, metrics.mean_temp, metrics.max_comfort) == (2, 15.0, -6.7)
    assert "15.0 °C" in metrics.headline and "0.0%" in metrics.headline
    assert read_panel("days", "date", "temp_category", "comfort") == [
        (TODAY, "mild", True),
        (TOMORROW, "mild", False),
    ]
    assert read_panel("moving_average", "date", "moving_average") == [
        (TODAY, 20.0),
        (TOMORROW, 15.0),
    ]
    assert read_panel("periods", "period_end", "n_rows") == [(dt.date(2024, 4, 30), 2)]
    assert read_panel("temperature_box", "city", "median") == [
        ("Omsk", 15.0),
        (None, 15.0),
    ]
    assert (len(read_panel("histograms")), len(read_panel("city_means"))) == (90, 3)


@pytest.mark.parametrize(
    "choice", [{"window": 2}, {"window": 31}, {"measure": "row_id"}, {"period": "year"}]
)
def test_dashboard_view_rejects_invalid_options(choice):
    with pytest.raises(ValueError, match=next(iter(choice))):
        dashboard.DashboardView(**choice)


def test_approximate_medians_are_within_rank_error(spark, data_dir):
    source_pdf = (
        pd.read_parquet(f"{data_dir}/weather.parquet").set_index("row_id").sort_index()
    )
    imputed_pdf = (
        queries.weather_fill_median_approx(spark, data_dir)
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    measures = ["avg_temp", "total_precip", "avg_wind"]
    assert list(imputed_pdf.n_gaps) == list(source_pdf[measures].isna().sum(axis=1))
    for column in measures:
        null_mask = source_pdf[column].isna()
        assert list(imputed_pdf[column][~null_mask]) == list(
            source_pdf[column][~null_mask]
        )
        if null_mask.any():
            (estimate,) = imputed_pdf[column][null_mask].unique()
            assert_near_quantile(estimate, source_pdf[column][~null_mask], 0.5)
