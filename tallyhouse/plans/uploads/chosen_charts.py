"""Line and scatter charts of each upload with caller-specified axes. Dates are converted to UTC epoch seconds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import epoch_seconds, parse_timestamp
from tallyhouse.functions.text import parse_decimal
from tallyhouse.operators.joins import lookup_join, shuffle_join
from tallyhouse.operators.ordering import add_row_number_by_group
from tallyhouse.operators.quantiles import with_group_stats
from tallyhouse.operators.reshape import explode_records, with_columns_no_pushdown
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.uploads.columns import column_kinds
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_chunks import CsvChunks
from tallyhouse.sources.uploads import Uploads

KINDS = ("line", "scatter")

_CHART_KEY = ["file_id", "kind", "x_position", "y_position"]


@dataclass(frozen=True)
class Chart:
    """A chart specification. Each axis is a 1-based column position or a name, which resolves to its first match."""

    kind: str
    x: int | str
    y: int | str

    def __post_init__(self) -> None:
        if self.kind not in KINDS:
            raise ValueError(f"kind must be one of {KINDS}, not {self.kind!r}")


def compute_chart_points(
    uploads: Uploads, charts: Sequence[Chart]
) -> tuple[DataFrame, DataFrame]:
    """Return the points for each file and chart, and the rejected charts with their reason in ``refusal``.

    Points are records with both coordinates non-null, numbered in record order (line charts sort by ``x`` first).
    The reason is the first match among ``absent_column``, ``same_column``, ``text_axis`` and ``under_two_points``.
    """
    chart_specs = materialize(_plan_charts(uploads.chunks(), charts))

    def parse(chunks: CsvChunks) -> DataFrame:
        with_specs = lookup_join(
            chunks.df, chart_specs.filter(F.col("refusal").isNull()), ["file_id"]
        )
        records = (
            CsvChunks(with_specs, chunks.sep).records().filter(F.col("record_no") > 0)
        )
        points = with_columns_no_pushdown(
            records, {axis: _coordinate(axis) for axis in "xy"}
        )
        return points.select(*_CHART_KEY, "record_no", "x", "y").dropna()

    def analyse(points: DataFrame, hot: HotKeys) -> DataFrame:
        plottable = with_group_stats(
            points, _CHART_KEY, {"n_points": F.count("*")}, hot=hot
        ).filter("n_points >= 2")
        order_by = [F.when(F.col("kind") == "line", F.col("x")), "record_no"]
        return add_row_number_by_group(
            plottable, _CHART_KEY, order_by, "point", hot=hot
        )

    points = uploads.by_size(parse, analyse).select(
        *_CHART_KEY, "point", "record_no", "x", "y"
    )
    rejected = shuffle_join(
        chart_specs, points.filter(F.col("point") == 1), _CHART_KEY, "left_anti"
    )
    return points, rejected.select(
        *_CHART_KEY, F.coalesce("refusal", F.lit("under_two_points")).alias("refusal")
    )


def _plan_charts(chunks: CsvChunks, charts: Sequence[Chart]) -> DataFrame:
    def resolve_axis(axis: int | str) -> Column:
        if isinstance(axis, int):
            return F.lit(axis)
        return F.nullifzero(F.array_position("names", axis)).cast("int")

    specs = explode_records(
        {
            "kind": c.kind,
            "x_position": resolve_axis(c.x),
            "y_position": resolve_axis(c.y),
        }
        for c in charts
    )
    x_kind, y_kind = (F.get("kinds", F.col(f"{axis}_position") - 1) for axis in "xy")
    rejection_reason = (
        F.when(x_kind.isNull() | y_kind.isNull(), "absent_column")
        .when(F.col("x_position") == F.col("y_position"), "same_column")
        .when((x_kind == "text") | (y_kind == "text"), "text_axis")
    )
    detail_cols = [
        x_kind.alias("x_kind"),
        y_kind.alias("y_kind"),
        rejection_reason.alias("refusal"),
    ]
    return (
        column_kinds(chunks)
        .select("*", specs)
        .select(*_CHART_KEY, *detail_cols)
        .distinct()
    )


def _coordinate(axis: str) -> Column:
    field = F.get("fields", F.col(f"{axis}_position") - 1)
    numeric_value = F.when(F.col(f"{axis}_kind") == "numeric", parse_decimal(field))
    return numeric_value.otherwise(epoch_seconds(parse_timestamp(field)).cast("double"))
