"""Helpers for column references and null/NaN handling."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
    UserDefinedType,
    VariantType,
)

ColumnOrName = Column | str


def column(col: ColumnOrName) -> Column:
    """Return a Column unchanged, or reference one by its exact name, escaping dots and backticks."""
    if isinstance(col, Column):
        return col
    return F.col("`" + col.replace("`", "``") + "`")


def scalar_columns(df: DataFrame) -> list[Column]:
    """Return the columns with scalar types, whose values can be hashed and sized."""
    complex_types = (ArrayType, MapType, StructType, UserDefinedType, VariantType)
    return [
        column(field.name)
        for field in df.schema
        if not isinstance(field.dataType, complex_types)
    ]


def nan_to_null(col: ColumnOrName) -> Column:
    """Replace NaN with null. Spark aggregates skip nulls, but a single NaN propagates to the result."""
    return F.nanvl(column(col), F.lit(None))


def normalize_missing(df: DataFrame, col_name: str) -> Column:
    """Return the named column of ``df``, replacing NaN with null if it is a float or double."""
    is_float = isinstance(df.schema[col_name].dataType, (FloatType, DoubleType))
    return nan_to_null(col_name) if is_float else column(col_name)


def is_finite(col: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(column(col)) < math.inf


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive ``expr`` once per row, no matter how often ``func`` references it."""
    return F.transform(F.array(expr), lambda x: func(x))[0]
