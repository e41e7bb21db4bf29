import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import aggregates, cleaning, profiling, selection
from tallyhouse.operators.reshape import explode_range, union_all
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def mixed():
    rows = [
        (1, 0.5, "a", dt.date(2024, 1, 3)),
        (2, math.nan, "b", dt.date(2024, 1, 2)),
        (3, 9.0, None, None),
    ]
    return make_df("n int, `x.y` double, name string, date date", rows)


def test_selects_columns_by_name_or_type(mixed):
    assert selection.project_columns(
        mixed, ["name", "gone", "x.y"], if_present=True
    ).columns == ["name", "x.y"]
    assert selection.project_columns(mixed, drop=["n", "date"]).columns == [
        "x.y",
        "name",
    ]
    assert selection.select_by_type(mixed, "numeric").columns == ["n", "x.y"]
    assert selection.select_by_type(mixed, "datetime").columns == ["date"]
    with pytest.raises(ValueError, match="gone"):
        selection.project_columns(mixed, ["gone"])


def test_filters_treat_nan_as_missing(mixed):
    assert collect_sorted_rows(selection.filter_compare(mixed, "x.y", ">", 1), "n") == [
        (3,)
    ]
    assert collect_sorted_rows(cleaning.drop_missing(mixed, ["x.y", "name"]), "n") == [
        (1,)
    ]


def test_key_and_date_filter_handles_omitted_bounds_and_empty_keys(mixed):
    assert selection.filter_keys_dates(mixed, "name", None).count() == 3
    assert selection.filter_keys_dates(mixed, "name", []).isEmpty()
    assert collect_sorted_rows(
        selection.filter_keys_dates(mixed, "name", ["a", "b"], end=dt.date(2024, 1, 2)),
        "n",
    ) == [(2,)]


def test_xy_series_requires_two_plottable_columns_and_two_points(mixed):
    assert [
        row.y for row in selection.xy_series(mixed, "date", "n", kind="line").collect()
    ] == [2, 1]
    assert selection.xy_series(mixed, "date", "x.y").isEmpty()
    for x, y in [("n", "n"), ("n", "name")]:
        with pytest.raises(ValueError, match="two different"):
            selection.xy_series(mixed, x, y)


def test_imputes_missing_values_with_global_median():
    df = make_df(
        "x double, blank double, flag double",
        [(x, None, None) for x in (1.0, 2.0, None, math.nan, 4.0, 100.0)],
    )
    filled = cleaning.fill_flag(
        cleaning.fill_median(df, ["x", "blank", "absent"]), "flag"
    )
    assert collect_sorted_rows(cleaning.fill_flag(filled, "absent")) == [
        (x, None, 0) for x in (1.0, 2.0, 3.0, 3.0, 4.0, 100.0)
    ]


def test_parses_only_string_columns_with_date_like_names():
    df = make_df(
        "`ДАТА` string, candidate string, time int, other string",
        [("03/04/2024", "K-1", 5, "2024-01-01")],
    )
    assert collect_sorted_rows(cleaning.coerce_date_columns(df)) == [
        (dt.datetime(2024, 3, 4), None, 5, "2024-01-01")
    ]


def test_profile_and_bounds(mixed):
    assert collect_sorted_rows(profiling.table_profile(mixed, ["name"])) == [
        ("name", 3, "string", 1, 3, 4)
    ]
    assert collect_sorted_rows(profiling.value_bounds(mixed, "x.y")) == [(0.5, 9.0)]
    assert collect_sorted_rows(profiling.distinct_values(mixed, "name", limit=2)) == [
        (1, "a", 3),
        (2, "b", 3),
    ]


def test_stddev_of_single_value_is_null():
    stats = profiling.column_stats(
        make_df(
            "one int, none double, text string", [(4, None, "a"), (None, math.nan, "b")]
        )
    )
    assert collect_sorted_rows(stats) == [
        ("none", 0, None, None, None, None, None),
        ("one", 1, 4.0, 4.0, None, 4.0, 4.0),
    ]


def test_counts_and_rates_preserve_null_group_keys():
    df = make_df("k string, hit int", [("a", 1), ("b", 0), ("b", None), (None, 1)])
    assert [tuple(row) for row in aggregates.value_counts(df, "k").collect()] == [
        ("b", 2),
        ("a", 1),
        (None, 1),
    ]
    assert collect_sorted_rows(
        aggregates.count_by_group(df, "k", "hit", where=F.col("k") == "b")
    ) == [("b", 0, 1), ("b", None, 1)]
    assert collect_sorted_rows(aggregates.class_distribution(df, "k")) == [
        ("a", 1, 25.0),
        ("b", 2, 50.0),
        (None, 1, 25.0),
    ]
    assert collect_sorted_rows(aggregates.class_distribution(df, "k", ["a", "z"])) == [
        ("a", 1, 25.0),
        ("z", 0, 0.0),
    ]
    assert collect_sorted_rows(aggregates.rate_by_group(df, ["k"], "hit")) == [
        ("a", 1, 1.0),
        ("b", 1, 0.0),
        (None, 1, 1.0),
    ]


def test_appends_total_row_to_empty_input():
    assert collect_sorted_rows(
        aggregates.append_total_row(make_df("city string, n bigint", []), "city", "n")
    ) == [("Total", None, 1)]


def test_union_all_preserves_duplicates():
    unioned = union_all(
        [
            make_df("a int, b int", [(1, 2)]),
            make_df("b int, a int", [(2, 1)]),
            make_df("a int", [(3,)]),
        ]
    )
    assert collect_sorted_rows(unioned) == [(1, 2), (1, 2), (3, None)]


def test_explode_range_spans_blocks_and_skips_descending_ranges():
    df = make_df("low int, high int", [(-3, 2500), (5, 4), (None, 1)])
    exploded = explode_range(df, "i", F.col("low"), F.col("high"), spread_by=["low"])
    assert collect_sorted_rows(exploded, "i") == [(i,) for i in range(-3, 2501)]
