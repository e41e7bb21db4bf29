"""Format numbers and dates for display."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column


def money_text(col: ColumnOrName) -> Column:
    """Format a monetary amount, e.g. ``9,166.67``."""
    return F.format_number(column(col), 2)


def date_text(col: ColumnOrName) -> Column:
    """Format a date, e.g. ``31.01.2024``."""
    return F.date_format(column(col), "dd.MM.yyyy")


def format_quantity(col: ColumnOrName, unit: str = "", digits: int = 1) -> Column:
    """Format a number with its unit, e.g. ``12.5 mm``, or return ``n/a`` for null."""
    value = column(col).cast("double")
    formatted = F.format_string(f"%.{digits}f%s", value, F.lit(unit))
    return F.when(value.isNotNull(), formatted).otherwise("n/a")


def percent_text(col: ColumnOrName, digits: int = 1) -> Column:
    """Format a fraction between 0 and 1 as a percentage, e.g. ``12.5%``."""
    return format_quantity(column(col) * 100, "%", digits)


def format_results(
    df: DataFrame, formatters: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Add a ``<name>_text`` column for each column in ``formatters`` by applying its formatter."""
    return df.withColumns(
        {f"{name}_text": formatter(name) for name, formatter in formatters.items()}
    )
