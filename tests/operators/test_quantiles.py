import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.operators import skew
from tallyhouse.operators.quantiles import MEDIAN, with_group_stats, summarise
from tests.support import make_df, collect_sorted_rows

QUANTILES = {"least": 0.0, "q1": 0.25, "median": 0.5, "p99": 0.99, "most": 1.0}

pytestmark = pytest.mark.usefixtures("any_group_size")


def make_edge_case_groups() -> dict:
    rng = np.random.default_rng(1)
    return {
        "spread": rng.normal(size=500),
        "crowded": 1.7e9 + rng.random(500) ** 8,
        "neighbours": 1 + np.arange(200) * 2.0**-52,
        "all magnitudes": rng.choice([-1, 1], 300)
        * 10.0 ** rng.uniform(-320, 300, 300),
        "mostly zero": np.concatenate([np.zeros(100), -np.zeros(100), rng.random(70)]),
        "one": np.array([3.5]),
        None: rng.integers(0, 5, 100).astype(float),
    }


def test_quantiles_match_numpy():
    groups = make_edge_case_groups()
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("spread", None), ("spread", math.nan)] + [("blank", None)] * 50
    actual = summarise(
        make_df("g string, v double", rows),
        ["g"],
        "v",
        QUANTILES,
        {"rows": F.count("*")},
    )
    by_group = {row.g: row for row in actual.collect()}

    assert tuple(by_group.pop("blank")) == ("blank", 50, *[None] * len(QUANTILES))
    assert by_group.keys() == groups.keys()
    for name, values in groups.items():
        expected = np.quantile(values, list(QUANTILES.values()))
        np.testing.assert_allclose(
            [by_group[name][column] for column in QUANTILES], expected, rtol=1e-13
        )


def test_median_is_exact_for_adjacent_doubles():
    values = [1 + step * 2.0**-52 for step in range(201)]
    df = make_df("v double", [(value,) for value in values])
    assert collect_sorted_rows(summarise(df, [], "v", MEDIAN)) == [(values[100],)]


def test_infinities_are_ranked_like_other_values():
    df = make_df("v double", [(-math.inf,)] * 10 + [(1.0,)] * 5 + [(math.inf,)] * 12)
    assert collect_sorted_rows(
        summarise(df, [], "v", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    ) == [(-math.inf, 1.0, math.inf)]


def test_weights_are_treated_as_frequencies():
    rows = [(value * 1.5, value % 7 + 1) for value in range(100)]
    expected = np.median(np.repeat(*zip(*rows)))
    assert collect_sorted_rows(
        summarise(make_df("v double, w bigint", rows), [], "v", MEDIAN, weight="w")
    ) == [(expected,)]


def test_with_group_stats_preserves_all_rows():
    rows = [(None, value) for value in range(41)] + [
        ("a", 1),
        ("a", 1),
        ("a", 4),
        ("a", None),
    ]
    actual = with_group_stats(
        make_df("g string, v int", rows),
        ["g"],
        {"top": F.max("v")},
        col="v",
        quantiles=MEDIAN,
    )
    assert collect_sorted_rows(actual) == [
        ("a", v, 4, 1.0) for v in (1, 1, 4, None)
    ] + [(None, v, 40, 20.0) for v in range(41)]


@pytest.mark.parametrize("half", [15, 250], ids=["rest left whole", "all split"])
def test_median_is_correct_when_hot_key_count_exceeds_limit(monkeypatch, half):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 2)
    rows = [
        (group, value + group) for group in range(5) for value in range(2 * half + 1)
    ] + [(9, 1)]
    actual = summarise(make_df("g int, v int", rows), ["g"], "v", MEDIAN)
    assert collect_sorted_rows(actual) == [
        (group, half + group) for group in range(5)
    ] + [(9, 1.0)]
