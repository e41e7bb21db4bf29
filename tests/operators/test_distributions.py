import math

import numpy as np
import pytest

from tallyhouse.operators.boxplots import box_stats
from tallyhouse.operators.density import kde
from tallyhouse.operators.histograms import (
    histogram_auto,
    histogram_fixed,
    histogram_stacked,
)
from tests.support import make_df, collect_sorted_rows


def make_single_column_df(values, dtype="double"):
    return make_df(f"x {dtype}", [(value,) for value in values])


def test_last_bin_includes_maximum():
    bins = histogram_fixed(
        make_single_column_df([0.0, 5.0, 10.0, None, math.nan, math.inf]), ["x"], bins=2
    )
    assert collect_sorted_rows(bins) == [("x", 1, 0.0, 5.0, 1), ("x", 2, 5.0, 10.0, 2)]


def test_constant_column_range_is_widened_and_all_null_column_has_no_bins():
    bins = histogram_fixed(
        make_df("same int, blank double", [(7, None)] * 3), ["same", "blank"], bins=4
    )
    assert collect_sorted_rows(bins, "lower_edge", "n") == [
        (6.5, 0),
        (6.75, 0),
        (7.0, 3),
        (7.25, 0),
    ]


@pytest.mark.usefixtures("any_group_size")
def test_auto_bins_match_numpy():
    rng = np.random.default_rng(3)
    groups = {
        "normal": rng.normal(size=512),
        "long tail": rng.lognormal(sigma=3, size=400),
        "no spread": np.array([0.5] * 50 + [9.25]),
        "constant": np.array([2.5] * 30),
        "single": np.array([1.5]),
    }
    df = make_df(
        "g string, x double",
        [(name, float(value)) for name, values in groups.items() for value in values],
    )
    actual = histogram_auto(df, "x", ["g"]).toPandas().sort_values("bin")
    for name, values in groups.items():
        counts, edges = np.histogram(values, bins="auto")
        assert list(actual[actual.g == name].n) == list(counts)
        np.testing.assert_allclose(actual[actual.g == name].upper_edge, edges[1:])


def test_integer_bin_width_is_at_least_one():
    values = [1, 2, 3, 4] * 100
    expected = [(count,) for count in np.histogram(values, bins="auto")[0]]
    assert (
        collect_sorted_rows(
            histogram_auto(make_single_column_df(values, "int"), "x"), "n"
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            histogram_auto(make_single_column_df(values), "x", detect_whole=True), "n"
        )
        == expected
    )
    assert histogram_auto(make_single_column_df(values), "x").count() > len(expected)


def test_discrete_histogram_includes_empty_bins():
    bins = histogram_stacked(
        make_df("x int, hue int", [(1, 0), (1, 1), (3, 1)]), "x", "hue", discrete=True
    )
    assert collect_sorted_rows(bins) == [
        (1, 0, 1, 2),
        (1, 1, 1, 2),
        (2, 0, 0, 0),
        (2, 1, 0, 0),
        (3, 0, 0, 1),
        (3, 1, 1, 1),
    ]


def test_whiskers_end_at_most_extreme_non_outliers():
    stats = box_stats(
        make_single_column_df([1.0, 2.0, 3.0, 4.0, 100.0, None, math.nan]), "x"
    )
    assert collect_sorted_rows(stats) == [(5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)]
    assert box_stats(make_single_column_df([None]), "x").isEmpty()


@pytest.mark.parametrize(("approximate", "error"), [(False, 1e-12), (True, 1e-3)])
def test_kde_matches_brute_force(approximate, error):
    rng = np.random.default_rng(4)
    values = np.concatenate([np.zeros(700), rng.normal(1e5, 3e4, 1400), [4e9]])
    rows = [("real", float(value)) for value in values]
    rows += [("real", math.nan), ("flat", 0.1), ("flat", 0.1), ("one", 1.0)]
    curve = (
        kde(make_df("g string, v double", rows), "v", ["g"], approximate=approximate)
        .toPandas()
        .sort_values("point")
    )

    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    grid = np.linspace(values.min() - 3 * bandwidth, values.max() + 3 * bandwidth, 200)
    density = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
        axis=1
    ) / (bandwidth * math.sqrt(2 * math.pi))
    assert set(curve.g) == {"real"}
    np.testing.assert_allclose(curve.x, grid)
    np.testing.assert_allclose(
        curve.density, density, rtol=0, atol=error * density.max()
    )
