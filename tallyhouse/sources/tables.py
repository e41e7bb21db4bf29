"""The declared schemas of the input tables, and readers that apply them."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.files import scan_parquet, stream_parquet

SCHEMAS = {
    "weather_payloads": (
        "run_id bigint, as_of date, city string, lat double, lon double, "
        "archive_json string, forecast_json string"
    ),
    "weather_hourly": (
        "ts timestamp_ntz, city string, temperature double, precipitation double, wind_speed double, "
        "received_at timestamp_ntz"
    ),
    "weather": (
        "row_id bigint, date date, city string, avg_temp double, total_precip double, avg_wind double, "
        "is_rainy int"
    ),
    "vacancies": (
        "id bigint, name string, employer_id bigint, area_id bigint, salary_from bigint, salary_to bigint, "
        "experience string, employment string, key_skills string"
    ),
    "employers": "id bigint, name string, area bigint",
    "areas": "id bigint, name string",
    "employers_industries": "employer_id bigint, industry_id bigint, industry_name string",
    "flows": (
        "src_addr string, src_port int, dst_addr string, dst_port int, protocol int, in_bytes bigint, "
        "out_bytes bigint, in_pkts bigint, flow_duration_milliseconds bigint, label int, attack string"
    ),
    "churn": (
        "row_num bigint, credit_score int, geography string, gender string, age int, tenure int, "
        "balance double, num_of_products int, is_active_member int, estimated_salary double, exited int"
    ),
    "sales": "date date, origin string, travel_class string, sales bigint",
    "loans": "loan_id bigint, amount double, rate double, term int, payment_type string, first_date date",
    "fx_requests": "request_id bigint, chat_id bigint, sent_at timestamp_ntz, text string",
    "landed_files": "file_id bigint, folder string, file_name string, landed_at timestamp_ntz, content binary",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table, which is a file or directory named ``<table>.parquet`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read the Parquet data at ``path`` with the table's declared schema."""
    return scan_parquet(spark, path, SCHEMAS[table])


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_table(spark, table, table_path(data_dir, table))


def stream_table(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land at ``path`` with the table's declared schema."""
    return stream_parquet(spark, path, SCHEMAS[table], files_per_batch)
