import datetime as dt

import pytest
from tallyhouse.sources.database import (
    JDBC_PREFIX,
    configured_database,
    embedded_database,
    run_sql,
    scan_db_table,
)
from tests.support import (
    make_df,
    collect_sorted_rows,
    count_rows_per_partition,
    settings,
)


@pytest.fixture
def database(spark):
    with embedded_database(spark) as embedded_db:
        yield embedded_db


def test_appends_accumulate_and_are_read_in_parallel(spark, database):
    for keys in (range(20), [None, 10**12]):
        database.append(
            make_df("id bigint, day string", [(key, "2024-02-29") for key in keys]),
            "days",
        )
    df = scan_db_table(spark, database, "days", split_by="id", date_col="day")
    assert df.rdd.getNumPartitions() == database.connections
    assert collect_sorted_rows(df) == [
        (key, dt.date(2024, 2, 29)) for key in (*range(20), 10**12, None)
    ]


def test_sql_runs_in_database(spark, database):
    database.append(make_df("N int", [(1,), (2,)]), "numbers")
    assert collect_sorted_rows(
        run_sql(spark, "SELECT SUM(n) AS total FROM numbers;", database=database)
    ) == [(3,)]


def test_sql_is_passed_to_spark_verbatim(spark):
    tables = {"notes": make_df("text string", [("100% {данные}",), ("other",)])}
    result_df = run_sql(
        spark, "SELECT text FROM notes WHERE text LIKE '%{данн%'", tables
    )
    assert collect_sorted_rows(result_df) == [("100% {данные}",)]


def test_jdbc_config_is_read_from_session_and_repr_hides_password(spark):
    assert configured_database(spark) is None
    # Dummy URL and password; no connection is opened.
    jdbc_config = {
        "url": "jdbc:none:example",
        "password": "made-up",
        "connections": "3",
    }
    with settings(
        spark, {JDBC_PREFIX + key: value for key, value in jdbc_config.items()}
    ):
        database = configured_database(spark)
    assert (database.url, database.options, database.connections) == (
        "jdbc:none:example",
        {"password": "made-up"},
        3,
    )
    assert "made-up" not in repr(database)


def test_sql_result_can_be_read_in_parallel(spark, database):
    database.append(spark.range(80).toDF("N"), "numbers")
    result_df = run_sql(
        spark, "SELECT n, 2 * n AS twice FROM numbers", database=database, split_by="n"
    )
    assert collect_sorted_rows(result_df) == [(n, 2 * n) for n in range(80)]
    assert len(count_rows_per_partition(result_df)) == database.connections
