"""CSV reports on the uploads in a data directory's ``landed_files`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.plans.uploads import charts, columns
from tallyhouse.plans.uploads.chosen_charts import Chart, compute_chart_points
from tallyhouse.sources.csv_chunks import chunk_contents
from tallyhouse.sources.tables import load
from tallyhouse.sources.uploads import Uploads


def csv_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's encoding, shape and ragged record counts."""
    return columns.file_inventory(chunk_contents(_files(spark, data_dir)))


def csv_read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded cells of all uploads in long format."""
    return chunk_contents(_files(spark, data_dir)).cells()


def csv_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the kind, missing count, mean, median and standard deviation of every column in each upload."""
    return columns.profile_columns(_uploads(spark, data_dir))


def csv_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed values of non-numeric columns whose names match a date keyword."""
    return columns.parse_date_columns(_uploads(spark, data_dir))


def csv_auto_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of every numeric column in each upload."""
    return charts.column_histograms(_uploads(spark, data_dir))


def csv_line_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a line series of each upload's first two numeric columns."""
    return charts.line_series(_uploads(spark, data_dir))


def csv_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a time series of each upload's first numeric column over its first date column."""
    return charts.time_series(_uploads(spark, data_dir))


def csv_chosen_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's points for line charts of columns 4 vs. 1 and 2 vs. 3, and a scatter chart of 4 vs. 5."""
    chart_specs = [Chart("line", 1, 4), Chart("line", 3, 2), Chart("scatter", 5, 4)]
    points, _ = compute_chart_points(_uploads(spark, data_dir), chart_specs)
    return points


def csv_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all uploads, with values parsed to their inferred numeric, date or text types."""
    return columns.typed_records(chunk_contents(_files(spark, data_dir)))


def _uploads(spark: SparkSession, data_dir: str) -> Uploads:
    return Uploads.from_table(_files(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    files = load(spark, data_dir, "landed_files").filter(F.col("folder") == "uploads")
    return files.select("file_id", "file_name", "content")
