"""Rounding modes. They differ only near ties, which can cause discrepancies in monetary amounts and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column

_LARGEST_EXACT_INTEGER = 2.0**53
_VELTKAMP_FACTOR = 2.0**27 + 1
# Powers of ten up to this exponent have at most 26 significant bits, so multiplying by half a split double is exact.
_MAX_BINARY_DIGITS = 11


def round_as(col: ColumnOrName, digits: int, mode: str) -> Column:
    """Round to ``digits`` decimal places using one of four rounding modes.

    ``half_away``
        Round ties away from zero, like SQL's ``ROUND``.
    ``half_ceiling``
        Round ties towards positive infinity: scale, add 0.5 and take the floor.
    ``scaled_even``
        Scale in double precision, then round ties to even, like pandas and NumPy.
    ``binary_even``
        Round the exact binary value with ties to even, like Python's ``round``: 2.675 rounds to 2.67.
    """
    value, scale = column(col), 10.0**digits
    if mode == "half_away":
        return F.round(value, digits)
    if mode == "half_ceiling":
        return F.floor(value * scale + 0.5) / scale
    if mode == "scaled_even":
        return F.rint(value * scale) / scale
    if mode == "binary_even":
        if not 0 <= digits <= _MAX_BINARY_DIGITS:
            raise ValueError(
                f"binary_even supports 0 to {_MAX_BINARY_DIGITS} digits, not {digits}"
            )
        return _round_exact_binary(value, scale)
    raise ValueError(f"unknown rounding mode {mode!r}")


def to_cents(col: ColumnOrName) -> Column:
    """Round a monetary amount to two decimal places based on its exact binary value."""
    return round_as(col, 2, "binary_even")


def _round_exact_binary(value: Column, scale: float) -> Column:
    # Scaling error only matters when the product ends in exactly .5. Dekker's error-free product recovers that
    # error, and its sign breaks the false tie without casting to string or decimal.
    scaled = value * scale
    nearest = F.rint(scaled)
    veltkamp_product = value * _VELTKAMP_FACTOR
    high_part = veltkamp_product - (veltkamp_product - value)
    rounding_error = (high_part * scale - scaled) + (value - high_part) * scale
    return (
        F.when(F.abs(scaled) >= _LARGEST_EXACT_INTEGER, value)
        .when(
            F.abs(scaled - nearest) == 0.5,
            F.rint(scaled + F.signum(rounding_error) * 0.5) / scale,
        )
        .otherwise(nearest / scale)
    )


def rounded_mean(col: ColumnOrName, digits: int = 0, mode: str = "half_away") -> Column:
    """Compute the mean of values that are multiples of 0.5, rounded with ``half_away`` or ``half_ceiling``.

    Uses a decimal sum and integer division, so floating-point error cannot affect ties.
    Returns a decimal, or null if there are no values.
    """
    count = F.nullif(F.count(column(col)), F.lit(0))
    doubled_sum = F.sum(column(col).cast("decimal(21,1)")) * (2 * 10**digits)
    if mode == "half_away":
        scaled_mean = F.when(doubled_sum < 0, -1).otherwise(1) * _floor_divide(
            F.abs(doubled_sum) + count, 2 * count
        )
    elif mode == "half_ceiling":
        scaled_mean = _floor_divide(doubled_sum + count, 2 * count)
    else:
        raise ValueError(f"mode must be 'half_away' or 'half_ceiling', not {mode!r}")
    return scaled_mean.cast("decimal(20,0)") / 10**digits


def _floor_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)
