import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest

from tallyhouse.operators.timeseries import (
    as_of_join,
    date_gaps,
    moving_average,
    resample,
)
from tests.support import make_df, collect_sorted_rows


@pytest.mark.usefixtures("many_slices", "any_group_size")
@pytest.mark.parametrize("window", [1, 3, 30])
def test_moving_average_matches_pandas(window):
    rng = random.Random(window)
    rows = [
        (rng.choice("aaabbc"), ts, rng.choice([None, math.nan, *range(20)]))
        for ts in range(200)
    ]
    df = make_df("k string, t int, v double", rows + [("d", 200, 1.0)])
    actual = (
        moving_average(df, "k", ["t"], {"smooth": "v"}, window)
        .toPandas()
        .sort_values(["k", "t"])
    )
    assert len(actual) == 201
    np.testing.assert_allclose(
        actual.smooth, actual.groupby("k").v.rolling(window, min_periods=1).mean()
    )


@pytest.mark.parametrize(("freq", "rule"), [("week", "W"), ("month", "ME")])
def test_resample_matches_pandas(freq, rule):
    rng = random.Random(2)
    days = [dt.date(1969, 10, 1) + dt.timedelta(rng.randrange(900)) for _ in range(40)]
    df = make_df(
        "k string, day date, v double",
        [("a", day, rng.choice([None, math.nan, 1.0, 2.5])) for day in days],
    )
    actual = resample(
        df, "k", "day", freq, {"mean": ("v", "mean"), "sum": ("v", "sum")}
    ).toPandas()
    actual = actual.sort_values("period_end")
    expected = (
        df.toPandas()
        .set_index(pd.to_datetime(days))
        .v.resample(rule)
        .agg(["size", "mean", "sum"])
    )
    assert list(actual.period_end) == list(expected.index.date)
    np.testing.assert_allclose(actual[["n_rows", "mean", "sum"]], expected)


def test_daily_resample_is_noop():
    df = make_df("k string, day date", [])
    assert resample(df, "k", "day", "day", {}) is df


def test_date_gaps_ignores_duplicate_dates():
    days = [
        dt.date(2024, 2, 27),
        dt.date(2024, 2, 27),
        dt.date(2024, 3, 1),
        dt.date(2024, 3, 2),
        None,
    ]
    gaps = date_gaps(
        make_df("k string, day date", [("a", day) for day in days]), "k", "day"
    )
    assert collect_sorted_rows(gaps) == [
        ("a", dt.date(2024, 2, 28), dt.date(2024, 2, 29), 2)
    ]


@pytest.mark.usefixtures("many_slices", "any_group_size")
@pytest.mark.parametrize("n_versions", [0, 4, 300])
def test_as_of_join_matches_brute_force_lookup(n_versions):
    rng = random.Random(n_versions)
    keys = ["a", "a", "a", "b", "c", None]
    timestamps = [None, *range(40), *[20] * 30]
    events = [
        (event_id, rng.choice(keys), rng.choice(timestamps)) for event_id in range(400)
    ]
    versions = [
        (rng.choice(keys), rng.choice(timestamps), value) for value in range(n_versions)
    ]

    def get_version_as_of(key, ts):
        candidates = [
            (valid_from, value)
            for k, valid_from, value in versions
            if None not in (k, valid_from, ts) and k == key
        ]
        return max(
            (version for version in candidates if version[0] <= ts),
            default=(None, None),
        )

    joined = as_of_join(
        make_df("id int, k string, t int", events),
        make_df("k string, since int, v int", versions),
        "k",
        "t",
        "since",
        "v",
    )
    assert collect_sorted_rows(joined) == [
        (event_id, key, ts, *get_version_as_of(key, ts)) for event_id, key, ts in events
    ]
