"""Jobs for CSV files in a directory: profiling, charting and importing as a typed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.csv_text import SEPARATOR
from tallyhouse.plans.uploads.charts import column_histograms, line_series, time_series
from tallyhouse.plans.uploads.chosen_charts import Chart, compute_chart_points
from tallyhouse.plans.uploads.columns import (
    file_inventory,
    parse_date_columns,
    profile_columns,
)
from tallyhouse.sources.files import sink_parquet, sink_tables
from tallyhouse.sources.tolerant_csv import scan_csv_any_encoding
from tallyhouse.sources.uploads import Uploads


def run_csv_profile(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    sep: str = SEPARATOR,
    details: bool = False,
) -> DataFrame:
    """Profile every file under ``input_dir`` and return the written column profile.

    Writes the Parquet tables ``files`` and ``columns`` under ``output_dir``, joinable on ``file_id``. If
    ``details`` is set, also writes ``histograms``, ``lines``, ``timelines`` and ``dates``. Decoding and splitting
    accept any bytes, so a malformed CSV file yields an unreliable profile but does not fail the job.
    """
    uploads = Uploads.from_folder(spark, input_dir, sep)
    tables = {
        "files": lambda: file_inventory(uploads.chunks()),
        "columns": lambda: profile_columns(uploads),
    }
    if details:
        tables["histograms"] = lambda: column_histograms(uploads)
        tables["lines"] = lambda: line_series(uploads)
        tables["timelines"] = lambda: time_series(uploads)
        tables["dates"] = lambda: parse_date_columns(uploads)
    return sink_tables(spark, output_dir, tables)["columns"]


def run_csv_charts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    charts: Sequence[Chart],
    sep: str = SEPARATOR,
) -> DataFrame:
    """Compute chart data for every file under ``input_dir`` and return the written points.

    Writes the Parquet tables ``files``, ``points`` and ``refused`` under ``output_dir``, joinable on ``file_id``.
    """
    uploads = Uploads.from_folder(spark, input_dir, sep)
    points, rejected = compute_chart_points(uploads, charts)
    tables = {
        "files": lambda: file_inventory(uploads.chunks()),
        "points": lambda: points,
        "refused": lambda: rejected,
    }
    return sink_tables(spark, output_dir, tables)["points"]


def run_csv_import(
    spark: SparkSession, input_path: str, output_path: str, sep: str = SEPARATOR
) -> DataFrame:
    """Convert a CSV file, or a directory of files with matching columns, to a typed Parquet table and return it."""
    return sink_parquet(scan_csv_any_encoding(spark, input_path, sep), output_path)
