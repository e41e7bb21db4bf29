"""Chart data for each uploaded file: a histogram per numeric column, and line series for column pairs.

A series consists of the records where both ``x`` and ``y`` are non-null. ``point`` is the row number ordered by x,
then by record number. Files with fewer than two points produce no series.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.functions.text import matches_keywords, parse_decimal
from tallyhouse.operators.cleaning import DATE_KEYWORDS
from tallyhouse.operators.histograms import histogram_auto
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordering import add_row_number_by_group
from tallyhouse.operators.quantiles import with_group_stats
from tallyhouse.operators.reshape import with_columns_no_pushdown
from tallyhouse.operators.skew import HotKeys
from tallyhouse.plans.uploads.columns import COLUMN_KEY, is_text
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_chunks import CsvChunks
from tallyhouse.sources.uploads import Uploads


def column_histograms(uploads: Uploads) -> DataFrame:
    """Return a histogram of every numeric column, with the number of bins chosen from its values."""

    def parse(chunks: CsvChunks) -> DataFrame:
        non_null_cells = chunks.cells().dropna(subset="value")
        return non_null_cells.select(
            *COLUMN_KEY, parse_decimal("value").alias("number")
        )

    def analyse(cells: DataFrame, hot: HotKeys) -> DataFrame:
        flagged = with_group_stats(
            cells, COLUMN_KEY, {"has_text": F.max(F.isnull("number"))}, hot=hot
        )
        return histogram_auto(
            flagged.filter("NOT has_text"),
            "number",
            COLUMN_KEY,
            detect_whole=True,
            hot=hot,
        )

    return uploads.by_size(parse, analyse).withColumnRenamed("n", "n_values")


def line_series(uploads: Uploads) -> DataFrame:
    """Return a line series of each file's first two non-empty numeric columns."""
    return _build_line_series(
        uploads, F.get("numeric", 0), F.get("numeric", 1), parse_decimal
    )


def time_series(uploads: Uploads) -> DataFrame:
    """Return a time series of each file's first numeric column over its first date column with a parseable date."""
    return _build_line_series(
        uploads, F.get("dated", 0), F.get("numeric", 0), parse_timestamp
    )


def _build_line_series(
    uploads: Uploads, x_pos: Column, y_pos: Column, parse_x: Callable[[Column], Column]
) -> DataFrame:
    def parse(chunks: CsvChunks) -> DataFrame:
        axes = (
            _plottable_positions(chunks)
            .select("file_id", x_pos.alias("x_at"), y_pos.alias("y_at"))
            .dropna()
        )
        with_axes = CsvChunks(
            lookup_join(chunks.df, materialize(axes), ["file_id"]), chunks.sep
        )
        records = with_axes.records().filter(F.col("record_no") > 0)
        x, y = (
            F.try_element_at("fields", F.col(position)) for position in ("x_at", "y_at")
        )
        points = with_columns_no_pushdown(
            records, {"x": parse_x(x), "y": parse_decimal(y)}
        )
        return points.select("file_id", "record_no", "x", "y").dropna()

    def analyse(points: DataFrame, hot: HotKeys) -> DataFrame:
        plottable = with_group_stats(
            points, ["file_id"], {"n_points": F.count("*")}, hot=hot
        ).filter("n_points >= 2")
        return add_row_number_by_group(
            plottable, ["file_id"], ["x", "record_no"], "point", hot=hot
        )

    return uploads.by_size(parse, analyse).select(
        "file_id", "point", "record_no", "x", "y"
    )


def _plottable_positions(chunks: CsvChunks) -> DataFrame:
    """Collect each file's ``numeric`` and ``dated`` column positions. Array size is bounded by the header width."""
    column_stats = (
        chunks.cells()
        .dropna(subset="value")
        .groupBy(*COLUMN_KEY, "column_name")
        .agg(
            F.max(is_text()).alias("has_text"),
            F.count(parse_timestamp("value")).alias("n_dates"),
        )
    )
    kinds = {
        "numeric": ~F.col("has_text"),
        "dated": (F.col("n_dates") > 0)
        & matches_keywords("column_name", DATE_KEYWORDS),
    }
    return column_stats.groupBy("file_id").agg(
        *(
            F.sort_array(F.collect_list(F.when(cond, F.col("position")))).alias(name)
            for name, cond in kinds.items()
        )
    )
