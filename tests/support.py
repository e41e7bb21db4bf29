"""Helpers for building test data and comparing results."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(schema: str, rows: list[tuple]) -> DataFrame:
    """Build a small DataFrame via Arrow to avoid starting Python workers."""
    return SparkSession.active().createDataFrame(arrow_table(schema, rows), schema)


def write_rows(path: Path, schema: str, rows: list[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return str(path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls last."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string (the final adaptive plan if ``df`` has been collected)."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def evaluate(expression, data_type: str, values: list) -> list:
    """Evaluate an expression against a column named ``x`` that holds the given values."""
    return [
        row[0]
        for row in make_df(f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        # Parquet statistics exclude NaN, so these optimizers would wrongly assume the data contains none.
        connection.execute(
            "SET disabled_optimizers = 'statistics_propagation,filter_pushdown'"
        )
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = (f for f in actual.schema if not pa.types.is_nested(f.type))
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-10,
                tolerance,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    assert_same_table(df.toArrow(), run_duckdb(sql, data_dir), tolerance)


def assert_near_quantile(
    estimate: float, values: np.ndarray, p: float, rank_error: float = 0.001
) -> None:
    sorted_values, n = np.sort(values), len(values)
    min_rank = max(math.floor((p - rank_error) * n), 1)
    max_rank = min(math.ceil((p + rank_error) * n) + 1, n)
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def area_under_roc(labels, scores) -> float:
    """Compute ROC AUC from pandas Series of binary labels and scores."""
    n_positive = (labels == 1).sum()
    n_negative = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
