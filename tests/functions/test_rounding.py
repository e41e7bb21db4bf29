import math
import random
from fractions import Fraction

import numpy as np
import pytest

from tallyhouse.functions.rounding import round_as, rounded_mean
from tests.support import evaluate, make_df


def make_near_ties(digits: int) -> list[float]:
    rng = random.Random(digits)
    ties = [
        (rng.randrange(-(10**power), 10**power) + 0.5) / 10**digits
        for power in range(1, 18)
        for _ in range(150)
    ]
    return [
        math.nextafter(tie, direction)
        for tie in ties
        for direction in (tie, -math.inf, math.inf)
    ]


@pytest.mark.parametrize("digits", [0, 2, 6])
def test_binary_even_matches_python_round(digits):
    values = [2.675, 0.125, 0.375, 1e300, 5e-324, math.inf, *make_near_ties(digits)]
    assert evaluate(round_as("x", digits, "binary_even"), "double", values) == [
        round(x, digits) for x in values
    ]


def test_scaled_even_matches_numpy_round():
    values = make_near_ties(2)
    assert evaluate(round_as("x", 2, "scaled_even"), "double", values) == list(
        np.round(values, 2)
    )


def test_half_modes_differ_for_negative_ties():
    assert evaluate(round_as("x", 0, "half_away"), "double", [2.5, -2.5, None]) == [
        3,
        -3,
        None,
    ]
    assert evaluate(round_as("x", 0, "half_ceiling"), "double", [2.5, -2.5, None]) == [
        3,
        -2,
        None,
    ]


def test_unknown_mode_raises():
    with pytest.raises(ValueError, match="mode"):
        round_as("x", 2, "nearest")


@pytest.mark.parametrize(
    ("values", "digits", "mode", "expected"),
    [
        ([1, 2, None], 0, "half_away", 2),
        ([-1, -2], 0, "half_away", -2),
        ([-1, -2], 0, "half_ceiling", -1),
        ([-1, -2, -2], 0, "half_ceiling", -2),
        ([1] * 199 + [2], 2, "half_away", Fraction(101, 100)),
        ([2**63 - 1, 2**63 - 2], 0, "half_away", 2**63 - 1),
        ([None], 0, "half_away", None),
    ],
)
def test_rounded_mean_is_exact(values, digits, mode, expected):
    df = make_df("x bigint", [(value,) for value in values])
    assert df.agg(rounded_mean("x", digits, mode)).first()[0] == expected
