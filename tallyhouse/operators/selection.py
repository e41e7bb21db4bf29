"""Column projection and row filtering. Filters are plain comparisons, so they support predicate pushdown."""

import datetime as dt
import operator
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from tallyhouse.functions.columns import column
from tallyhouse.operators.cleaning import drop_missing
from tallyhouse.operators.ordering import sort_rows

_KINDS = {
    "numeric": (NumericType,),
    "datetime": (DateType, TimestampType, TimestampNTZType),
}
_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
    ">=": operator.ge,
    ">": operator.gt,
}


def project_columns(
    df: DataFrame,
    keep: Sequence[str] | None = None,
    drop: Sequence[str] = (),
    if_present: bool = False,
) -> DataFrame:
    """Keep or drop columns by name. Missing columns raise ``ValueError`` unless ``if_present`` is set."""
    all_cols = df.columns
    selected_cols = all_cols if keep is None else keep
    missing_cols = [name for name in (*selected_cols, *drop) if name not in all_cols]
    if missing_cols and not if_present:
        raise ValueError(f"no such columns: {', '.join(missing_cols)}")
    return df.select(
        *(
            column(name)
            for name in selected_cols
            if name in all_cols and name not in drop
        )
    )


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Select the ``"numeric"`` or ``"datetime"`` columns."""
    if kind not in _KINDS:
        raise ValueError(f"kind must be 'numeric' or 'datetime', not {kind!r}")
    return df.select(
        *(
            column(field.name)
            for field in df.schema
            if isinstance(field.dataType, _KINDS[kind])
        )
    )


def filter_compare(df: DataFrame, col: str, op: str, value: object) -> DataFrame:
    """Filter to rows where ``col <op> value`` is true. Null and NaN never match."""
    if op not in _COMPARISONS:
        raise ValueError(f"op must be one of {', '.join(_COMPARISONS)}, not {op!r}")
    return drop_missing(df, [col]).filter(_COMPARISONS[op](column(col), F.lit(value)))


def filter_keys_dates(
    df: DataFrame,
    key: str,
    values: Sequence | None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    date_col: str = "date",
) -> DataFrame:
    """Filter to the given keys and inclusive date range. ``None`` disables the corresponding filter."""
    if values is not None:
        df = df.filter(column(key).isin(list(values)))
    if start is not None:
        df = df.filter(column(date_col) >= F.lit(start))
    if end is not None:
        df = df.filter(column(date_col) <= F.lit(end))
    return df


def xy_series(
    df: DataFrame, x: str, y: str, hue: str | None = None, kind: str = "scatter"
) -> DataFrame:
    """Return chart points as ``x``, ``y`` and the ``hue`` column, sorted by x for a ``"line"`` chart.

    Both axes must be numeric or temporal. Rows with missing values are dropped, and the result is empty
    if fewer than two points remain.
    """
    if kind not in ("scatter", "line"):
        raise ValueError(f"kind must be 'scatter' or 'line', not {kind!r}")
    plottable = {
        name for col_kind in _KINDS for name in select_by_type(df, col_kind).columns
    }
    if x == y or not {x, y} <= plottable:
        raise ValueError("a chart needs two different numeric or date columns")
    hue_cols = [] if hue is None else [hue]
    complete_rows = drop_missing(df, [x, y, *hue_cols])
    points = complete_rows.select(
        column(x).alias("x"), column(y).alias("y"), *map(column, hue_cols)
    )
    if len(points.take(2)) < 2:
        return points.limit(0)
    return sort_rows(points, ["x", "y"]) if kind == "line" else points
