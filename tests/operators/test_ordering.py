import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.operators.dedup import append_new_keys, dedup_keep_first
from tallyhouse.operators.ordering import (
    add_row_number,
    add_row_number_by_group,
    preview,
    sort_rows,
    top_k,
)
from tests.support import make_df, collect_sorted_rows


def test_text_sorts_by_code_point_with_null_last():
    expected = ["Z", "a", "Я", "～", "😀", None]
    df = make_df("x string", [(value,) for value in reversed(expected)])
    assert [row.x for row in sort_rows(df, ["x"]).collect()] == expected
    assert collect_sorted_rows(preview(df, 2, ["x"])) == [("Z",), ("a",)]


def test_top_k_breaks_ties_by_next_sort_key():
    df = make_df(
        "name string, n int", [(None, 5), ("b", 5), ("a", 5), ("c", 9), ("d", None)]
    )
    assert collect_sorted_rows(top_k(df, [F.desc("n"), "name"])) == [
        (1, "c", 9),
        (2, "a", 5),
        (3, "b", 5),
    ]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("count", [0, 1, 500])
def test_row_numbers_are_consecutive_across_partitions(count):
    values = random.Random(count).sample(range(count), count)
    numbered = add_row_number(
        make_df("x int", [(value,) for value in values]), [F.desc("x")]
    )
    assert collect_sorted_rows(numbered) == [
        (value, count - value) for value in range(count)
    ]


@pytest.mark.usefixtures("many_slices", "any_group_size")
def test_row_numbers_restart_in_each_group():
    rows = [
        (group, value)
        for group, size in {"a": 90, "b": 3, "c": 45, None: 30}.items()
        for value in range(size)
    ]
    numbered = add_row_number_by_group(
        make_df("g string, x int", rows[::-1]), ["g"], ["x"]
    )
    assert collect_sorted_rows(numbered) == [
        (group, value, value + 1) for group, value in rows
    ]


def test_dedup_keeps_whole_rows():
    df = make_df(
        "v int, k string, seen int",
        [(7, "a", 2), (None, "a", 1), (1, None, 5), (2, None, 6)],
    )
    assert collect_sorted_rows(dedup_keep_first(df, ["k"], ["seen"])) == [
        (1, None, 5),
        (None, "a", 1),
    ]
    assert collect_sorted_rows(dedup_keep_first(df, ["k"], ["seen"], keep="last")) == [
        (2, None, 6),
        (7, "a", 2),
    ]


def test_only_new_keys_are_appended():
    existing = make_df("k string", [("a",), ("a",)])
    incoming = make_df("k string, run int", [("a", 1), ("b", 3), ("b", 2), ("b", 2)])
    assert collect_sorted_rows(append_new_keys(existing, incoming, ["k"], ["run"])) == [
        ("b", 2)
    ]
