"""End-to-end tests for every CLI command, using small tables."""

import datetime as dt
import os
import shlex
import subprocess
import sys
from pathlib import Path

import pandas as pd
import pytest

from tallyhouse import cli
from tallyhouse.plans.vacancies import sql as vacancies_sql
from tallyhouse.sources.database import JDBC_PREFIX, embedded_database
from tallyhouse.sources.tables import SCHEMAS, load
from tests.awkward import UPLOADS
from tests.support import assert_matches_sql, make_df, settings, write_rows


@pytest.fixture
def run(spark, awkward_tables, tmp_path, monkeypatch):
    """Run a CLI command and return its result. IN and OUT expand to the input and temporary directories."""
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)

    def run_command(command):
        args = shlex.split(
            command.replace("IN", awkward_tables).replace("OUT", str(tmp_path))
        )
        if args[0].startswith("stream-"):
            return cli.main([*args, "--once", "--checkpoint", str(tmp_path / args[0])])
        cli.main([*args, "--save", str(tmp_path / "result")])
        return pd.read_parquet(tmp_path / "result")

    return run_command


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        jdbc_config = {"url": embedded_db.url, **embedded_db.options}
        with settings(
            spark, {JDBC_PREFIX + key: value for key, value in jdbc_config.items()}
        ):
            yield embedded_db


def test_report_runs_by_name(run, capsys):
    assert len(run("report top_employers --data-dir IN")) == 5
    assert "Яндекс" in capsys.readouterr().out


def test_weather_pipeline_from_ingestion_to_dashboard(spark, run, database):
    history_pdf = run(
        "weather-ingest --payloads IN/weather_payloads.parquet --target OUT/daily --mode history"
    )
    run(
        "stream-weather-ingest --payloads IN/weather_payloads.parquet --target OUT/daily"
    )
    merged_pdf = run(
        "weather-upsert --readings IN/weather_hourly.parquet --target OUT/daily"
    )
    assert (
        len(run("weather-dedup --target OUT/daily"))
        == len(merged_pdf)
        > len(history_pdf)
        > 0
    )
    for _ in range(2):
        run("weather-to-database --input OUT/daily")
        run("weather-to-database --input OUT/daily --append --table weather_log")
    assert database.read(spark, dbtable="weather").count() == len(merged_pdf)
    assert database.read(spark, dbtable="weather_log").count() == 2 * len(merged_pdf)

    view_args = (
        "--output OUT/panels --cities Hot --start 2024-03-10 --window 3 --period day"
    )
    expected_count = (
        (merged_pdf.city == "Hot") & (merged_pdf.date >= dt.date(2024, 3, 10))
    ).sum()
    assert (
        run(f"weather-dashboard --input OUT/daily {view_args}").n_rows[0]
        == expected_count
    )
    assert run(f"weather-dashboard {view_args}").n_rows[0] == expected_count


def test_market_report_reads_from_directory_or_database(
    spark, run, database, awkward_tables, tmp_path
):
    for table in ("vacancies", "employers", "areas", "employers_industries"):
        database.append(load(spark, awkward_tables, table), table)
    for source_args in ("--data-dir IN", ""):
        run(f"market-report {source_args}")
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "result")),
            vacancies_sql.MARKET_REPORT,
            awkward_tables,
        )


def test_market_commands_support_industry_lookup_table(
    spark, run, database, awkward_tables
):
    for table in ("vacancies", "employers", "areas"):
        database.append(load(spark, awkward_tables, table), table)
    database.append(
        make_df("employer_id bigint, industry_id bigint", [(1, 7), (2, None)]),
        "employers_industries",
    )
    database.append(
        make_df("id bigint, name string", [(7, "Разработка программного обеспечения")]),
        "industries",
    )
    assert run("market-report").software_employers[0] == 1
    for engine_flag in ("", "--in-database"):
        assert (
            run(
                f"market-sql 'select count(*) as n from industries' {engine_flag}"
            ).iloc[0, 0]
            == 1
        )


def test_missing_jdbc_url_exits_with_error_message(run):
    with pytest.raises(SystemExit, match="jdbc.url"):
        run("market-report")


def test_title_rule_and_skills_are_configurable(run):
    report_pdf = run(
        "data-science-report --vacancies IN/vacancies.parquet --titles data*sci!html --skills db=sql,excel"
    )
    count_pdf = run(
        """market-sql "select count(*) n from vacancies where name = 'Data Scientist'" --data-dir IN"""
    )
    assert list(report_pdf.columns) == [
        "data_titles",
        "ds_titles",
        "ds_junior",
        "ds_db",
    ]
    assert report_pdf.ds_titles[0] == count_pdf.n[0] > 0


def test_csv_profile_tolerates_malformed_files(run, tmp_path):
    (tmp_path / "uploads").mkdir()
    # Synthetic files; the last two are deliberately malformed.
    contents = [*UPLOADS, bytes(range(256)), b'"never closed,1\n2,3']
    for i, content in enumerate(contents):
        (tmp_path / f"uploads/{i}.csv").write_bytes(content)
    profile_pdf = run(
        "csv-profile --folder OUT/uploads --output OUT/profile --sep , --details"
    )
    assert len(pd.read_parquet(tmp_path / "profile/files")) == len(contents)
    assert list(profile_pdf[profile_pdf.column_name == "b"]["median"]) == [2.0]


def test_csv_chart_and_import(run, tmp_path):
    (tmp_path / "sales.csv").write_bytes(
        "Дата;Город;n\n1970-01-03;Омск;5\n01/02/1970;Уфа;7\n".encode("cp1251")
    )
    points_pdf = run(
        "csv-chart --folder OUT/sales.csv --output OUT/chart --x Дата --y 3"
    ).sort_values("point")
    assert list(zip(points_pdf.x, points_pdf.y)) == [(86_400, 7), (172_800, 5)]
    assert run(
        "csv-chart --folder OUT/sales.csv --output OUT/chart --kind scatter --x Город --y n"
    ).empty
    assert list(pd.read_parquet(tmp_path / "chart/refused").refusal) == ["text_axis"]
    imported_pdf = run(
        "csv-import --upload OUT/sales.csv --output OUT/table"
    ).sort_values("n")
    assert imported_pdf.values.tolist() == [
        [dt.datetime(1970, 1, 3), "Омск", 5],
        [dt.datetime(1970, 1, 2), "Уфа", 7],
    ]


def test_remaining_batch_commands(run, tmp_path):
    (tmp_path / "bank.csv").write_text(
        "gender,geography,is_active_member,num_of_products,exited\nMale,Spain,1,2,1\n"
    )
    write_rows(
        tmp_path / "sales.parquet",
        SCHEMAS["sales"],
        [(dt.date(2024, 1, 1), "Kazan", "first", 5)],
    )
    assert list(run("churn-report --csv OUT/bank.csv").churn_rate) == [1.0] * 5
    assert (
        list(
            run(
                "sales-dashboard --sales OUT/sales.parquet --origins Kazan --export OUT/csv"
            ).sales
        )
        == [5] * 3
    )
    assert run(
        "attack-report --flows IN/flows.parquet --output OUT/attacks"
    ).position.is_unique
    assert run("loan-book --loans IN/loans.parquet --output OUT/book").loan_id.is_unique
    currency_args = "--currencies доллар=USD евро=EUR"
    converted_pdf = run(
        f"fx-convert --messages IN/fx_requests.parquet --rates IN/landed_files.parquet {currency_args}"
    )
    assert set(converted_pdf.base.dropna()) == {"USD", "EUR"}


@pytest.mark.parametrize(
    ("kind", "table", "column"),
    [("attack", "flows", "score"), ("churn", "churn", "risk")],
)
def test_loaded_model_scores_match_fitted_model(run, kind, table, column):
    fitted_pdf, loaded_pdf = (
        run(f"{step} {kind} --input IN/{table}.parquet --model OUT/model")
        for step in ("train", "score")
    )
    assert sorted(fitted_pdf[column]) == sorted(loaded_pdf[column])


def test_remaining_streaming_commands(spark, run, tmp_path):
    run(
        "stream-weather-rollup --readings IN/weather_hourly.parquet --output OUT/days --lateness-hours 6"
    )
    run(
        "stream-fx-replies --messages IN/fx_requests.parquet --rates IN/landed_files.parquet --output OUT/replies"
    )
    run(
        "stream-flow-monitor --flows IN/flows.parquet --output OUT --min-pkts 5 --files-per-batch 1"
    )
    for output_dir in ("days", "replies", "alerts", "scores/data/*"):
        assert not spark.read.parquet(str(tmp_path / output_dir)).isEmpty()


def test_module_entry_point_creates_its_own_session(run, awkward_tables, tmp_path):
    job_args = [
        "stream-flow-monitor",
        "--flows",
        f"{awkward_tables}/flows.parquet",
        "--output",
        "out",
    ]
    environment = os.environ | {
        "PYTHONPATH": str(Path(cli.__file__).parents[2]),
        "PYSPARK_SUBMIT_ARGS": "--conf spark.sql.shuffle.partitions=2 pyspark-shell",
    }
    command = [
        sys.executable,
        "-m",
        "tallyhouse",
        *job_args,
        "--checkpoint",
        "progress",
        "--once",
    ]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
    assert run("flow-scores --input OUT/out").n_flows.sum() == 700
