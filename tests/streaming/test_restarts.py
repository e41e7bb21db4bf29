"""Restart and micro-batch replay tests for the streaming jobs. Messages and responses are synthetic."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from tallyhouse.plans.weather.sql import PAYLOAD_CHECKS
from tallyhouse.sources.commit_log import CommitLog
from tallyhouse.sources.tables import SCHEMAS, stream_table
from tallyhouse.streaming import currency, flows, sql, weather
from tallyhouse.streaming.control import start, await_queries
from tests.support import assert_matches_sql, collect_sorted_rows, write_rows


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def feed(spark, awkward_tables, tmp_path):
    """Return a function that lands a table in three chunks and runs a streaming job to completion after each.

    After the second chunk, the latest checkpoint commit is deleted to simulate a crash between write and commit.
    """

    def run_in_chunks(table_name, sort_key, start_job):
        source_table = pq.read_table(f"{awkward_tables}/{table_name}.parquet")
        source_table = source_table.sort_by(sort_key) if sort_key else source_table
        landing_dir = tmp_path / "landing"
        checkpoint_dir = tmp_path / "progress"
        landing_dir.mkdir()
        chunk_size = source_table.num_rows // 3 + 1
        for chunk_id in range(3):
            pq.write_table(
                source_table.slice(chunk_id * chunk_size, chunk_size),
                landing_dir / f"{chunk_id}.parquet",
            )
            await_queries(
                *start_job(
                    stream_table(spark, table_name, str(landing_dir)),
                    str(checkpoint_dir),
                )
            )
            if chunk_id == 1:
                for commits_dir in checkpoint_dir.rglob("commits"):
                    last_batch_id = max(
                        int(name) for name in os.listdir(commits_dir) if name.isdigit()
                    )
                    (commits_dir / str(last_batch_id)).unlink()
                    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return run_in_chunks


def test_daily_rollup_recovers_unfinalized_days_after_restart(
    spark, feed, output, awkward_tables
):
    feed(
        "weather_hourly",
        "received_at",
        lambda df, checkpoint_dir: [
            weather.start_daily_rollup(df, output, checkpoint_dir)
        ],
    )
    assert_matches_sql(
        weather.read_finalized_days(spark, output), sql.FINALIZED_DAYS, awkward_tables
    )


@pytest.mark.parametrize("year", [2024, 1965])
@pytest.mark.parametrize("pace", ["one batch", "file by file", "restarts"])
def test_future_event_time_does_not_finalize_days_early(
    spark, tmp_path, output, year, pace
):
    def make_reading(city, day, hour, received_day):
        return (
            dt.datetime(year, 3, day, hour),
            city,
            1.0,
            1.0,
            1.0,
            dt.datetime(year, 3, received_day, hour),
        )

    files = [
        [make_reading("A", 1, 1, 1), make_reading("B", 20, 2, 1)],
        [make_reading("A", 1, 3, 1)],
        [
            make_reading("A", 1, 4, 2),
            make_reading("A", 2, 5, 2),
            make_reading("A", 3, 6, 3),
        ],
        [make_reading("A", 1, 0, 4)],
    ]
    landing_dir = tmp_path / "landing"
    for i, rows in enumerate(files):
        os.utime(
            write_rows(landing_dir / f"{i}.parquet", SCHEMAS["weather_hourly"], rows),
            (i, i),
        )
        if pace == "restarts" or rows is files[-1]:
            readings_df = stream_table(
                spark,
                "weather_hourly",
                str(landing_dir),
                None if pace == "one batch" else 1,
            )
            await_queries(
                weather.start_daily_rollup(
                    readings_df, output, str(tmp_path / "progress")
                )
            )
    finalized_days = collect_sorted_rows(
        weather.read_finalized_days(spark, output), "city", "date", "n_readings"
    )
    assert finalized_days == [
        ("A", dt.date(year, 3, 1), 3),
        ("A", dt.date(year, 3, 2), 1),
    ]


def test_crash_before_commit_does_not_duplicate_days(
    spark, tmp_path, output, awkward_tables, monkeypatch
):
    def run_rollup():
        readings_df = stream_table(
            spark, "weather_hourly", f"{awkward_tables}/weather_hourly.parquet"
        )
        await_queries(
            weather.start_daily_rollup(readings_df, output, str(tmp_path / "progress"))
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(CommitLog, "commit", None)
        run_rollup()
    run_rollup()
    assert_matches_sql(
        weather.read_finalized_days(spark, output), sql.FINALIZED_DAYS, awkward_tables
    )


def test_replay_does_not_duplicate_replies(spark, feed, output, awkward_tables):
    rates_path = f"{awkward_tables}/landed_files.parquet"
    feed(
        "fx_requests",
        None,
        lambda df, checkpoint_dir: [
            currency.start_replies(df, rates_path, output, checkpoint_dir)
        ],
    )
    replies_df = currency.read_replies(spark, output)
    assert replies_df.where("reply IS NULL").isEmpty()
    assert_matches_sql(
        replies_df.drop("reply"), sql.CONVERSIONS_AT_LATEST_RATES, awkward_tables
    )


def test_flows_are_counted_exactly_once_and_scores_are_compacted(
    spark, feed, output, awkward_tables, monkeypatch
):
    monkeypatch.setattr(flows, "MAX_SCORE_FOLDERS", 2)
    feed(
        "flows",
        None,
        lambda df, checkpoint_dir: flows.start_rule_monitor(df, output, checkpoint_dir),
    )
    scores_df = flows.read_scores(spark, output)
    assert len(set(map(os.path.dirname, scores_df.inputFiles()))) == 2
    assert_matches_sql(scores_df, sql.RULE_PRECISION_BY_HOST, awkward_tables)
    assert (
        spark.read.parquet(f"{output}/alerts").count()
        == scores_df.toPandas().total_flagged.sum()
        > 0
    )


def test_running_query_refreshes_rates_and_ignores_malformed_response(
    spark, tmp_path, output
):
    def write_inputs(hour, responses):
        now = dt.datetime(2024, 3, 1, hour)
        files = [
            (10 * hour + i, "rates", name, now, body)
            for i, (name, body) in enumerate(responses.items())
        ]
        write_rows(tmp_path / f"files/{hour}.parquet", SCHEMAS["landed_files"], files)
        staging_path = write_rows(
            tmp_path / "chat/_draft",
            SCHEMAS["fx_requests"],
            [(hour, 1, now, "buck euro 1")],
        )
        os.replace(staging_path, tmp_path / f"chat/{hour}.parquet")

    write_inputs(1, {"USD.json": b'{"rates":{"EUR":2}}', "EUR.json": b'{"rates":{}}'})
    requests_df = stream_table(spark, "fx_requests", str(tmp_path / "chat"))
    aliases = {"buck": "USD", "euro": "EUR"}
    query = currency.start_replies(
        requests_df,
        str(tmp_path / "files"),
        output,
        str(tmp_path / "progress"),
        aliases,
        "1 second",
    )
    try:
        for hour, body in {2: b'{"rates":{"EUR":3}}', 3: b"<html>"}.items():
            query.processAllAvailable()
            write_inputs(hour, {"USD.json": body})
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        currency.read_replies(spark, output), "request_id", "result"
    ) == [(1, 2.0), (2, 3.0), (3, 3.0)]


def test_query_failure_stops_other_queries(spark, tmp_path, awkward_tables):
    def fail_batch(*_):
        raise OSError("disk full")

    areas_df = stream_table(spark, "areas", f"{awkward_tables}/areas.parquet")
    healthy_query = start(
        areas_df.writeStream.format("noop"), str(tmp_path / "healthy"), "1 second"
    )
    failing_query = start(
        areas_df.writeStream.foreachBatch(fail_batch),
        str(tmp_path / "failing"),
        "1 second",
    )
    with pytest.raises(Exception, match="disk full"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive
