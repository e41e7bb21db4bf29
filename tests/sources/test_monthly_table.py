import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyhouse.sources import monthly_table
from tallyhouse.sources.files import escape_glob, glob
from tallyhouse.sources.monthly_table import MonthlyTable
from tests.support import make_df, collect_sorted_rows, write_rows

SCHEMA = "date date, v int"
JANUARY = dt.date(2024, 1, 1)
FEBRUARY = dt.date(2024, 2, 1)
LEAP_DAY = dt.date(2024, 2, 29)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "odd [name]"


@pytest.fixture
def table(spark, folder):
    write_rows(folder / "000000_0", SCHEMA, [(JANUARY, 0), (LEAP_DAY, 0)])
    return MonthlyTable(spark, str(folder), SCHEMA)


def test_missing_table_reads_as_empty_until_first_append(spark, folder):
    table = MonthlyTable(spark, str(folder), SCHEMA)
    assert table.read().isEmpty()
    assert (
        collect_sorted_rows(table.append(make_df(SCHEMA, [(JANUARY, 1)])))
        == collect_sorted_rows(table.read())
        == [(JANUARY, 1)]
    )


def test_replace_months_preserves_other_partitions_and_later_appends(table):
    table.append(make_df(SCHEMA, [(JANUARY, 1), (FEBRUARY, 1)]))
    table.replace_months(make_df(SCHEMA, [(FEBRUARY, 2)]))
    table.append(make_df(SCHEMA, [(LEAP_DAY, 3)]))
    assert collect_sorted_rows(table.read()) == [
        (JANUARY, 0),
        (JANUARY, 1),
        (FEBRUARY, 2),
        (LEAP_DAY, 3),
    ]
    assert collect_sorted_rows(
        table.spark.read.parquet(*map(escape_glob, table.superseded_folders()))
    ) == [(FEBRUARY, 1)]


def test_read_prunes_partitions_by_month(table):
    table.append(make_df(SCHEMA, [(JANUARY, 1), (FEBRUARY, 1)]))
    february_df = table.read({FEBRUARY})
    assert collect_sorted_rows(february_df) == [(FEBRUARY, 1), (LEAP_DAY, 0)]
    assert not any("2024-01-01" in path for path in february_df.inputFiles())


def test_month_filter_supports_non_contiguous_months(table):
    days = [
        dt.date(2023, 11, 30),
        dt.date(2023, 12, 31),
        JANUARY,
        LEAP_DAY,
        dt.date(2024, 3, 31),
    ]
    predicate = table.in_months({dt.date(2023, 12, 1), JANUARY, dt.date(2024, 3, 1)})
    assert collect_sorted_rows(
        make_df(SCHEMA, [(day, i) for i, day in enumerate(days)]).filter(predicate), "v"
    ) == [(1,), (2,), (4,)]


def test_uncommitted_write_is_ignored_and_can_be_retried(table, folder):
    write_rows(
        folder / "_changes/data/unfinished/month=2024-01-01/part-0.parquet",
        SCHEMA,
        [(JANUARY, 99)],
    )
    assert collect_sorted_rows(table.read()) == [(JANUARY, 0), (LEAP_DAY, 0)]
    table.replace_months(table.read().withColumn("v", F.col("v") + 1))
    assert collect_sorted_rows(table.read()) == [(JANUARY, 1), (LEAP_DAY, 1)]


def test_null_date_aborts_entire_write(table):
    with pytest.raises(Exception, match="date must not be null"):
        table.replace_months(make_df(SCHEMA, [(JANUARY, 1), (None, 1)]))
    assert collect_sorted_rows(table.read()) == [(JANUARY, 0), (LEAP_DAY, 0)]


def test_read_rejects_externally_partitioned_directory(spark, folder):
    write_rows(folder / "year=2024/part-0.parquet", SCHEMA, [(JANUARY, 0)])
    with pytest.raises(ValueError, match="partitioned"):
        MonthlyTable(spark, str(folder), SCHEMA).read()


def test_read_skips_listing_past_writes_and_compaction_bounds_file_count(
    table, monkeypatch
):
    for value in range(1, 6):
        table.append(make_df(SCHEMA, [(JANUARY, value)]))
    expected = collect_sorted_rows(table.read())
    table.compact(max_folders=4)
    listed_paths = []
    monkeypatch.setattr(
        monthly_table, "glob", lambda *args: listed_paths.extend(glob(*args))
    )
    assert collect_sorted_rows(table.read()) == expected
    assert len(table.read().inputFiles()) == 2
    assert not listed_paths


def test_append_clears_unique_flag_unless_keeps_unique_is_set(table):
    table.mark_unique()
    table.append(make_df(SCHEMA, [(FEBRUARY, 1)]), keeps_unique=True)
    assert table.is_unique()
    table.append(make_df(SCHEMA, [(FEBRUARY, 1)]))
    assert not table.is_unique()


def test_concurrent_writer_cannot_overwrite_commit(table):
    stale_commit = table.log.latest()
    table.mark_unique()
    with pytest.raises(FileExistsError):
        table.log.commit(stale_commit, {})
    assert table.is_unique()
