"""Shared fixtures for the Spark session and the sample data, which is read from TEST_DATA_DIR."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import (
    SKEW_THRESHOLD_ROWS,
    MAX_BROADCAST_BYTES,
    STARTUP_SETTINGS,
)
from tests.awkward import write_edge_case_tables
from tests.support import get_physical_plan, settings


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        )
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a time zone far from UTC, with DST, to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory, sample_data):
    output_dir = tmp_path_factory.mktemp("empty")
    for path in (sample_data / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), output_dir / path.name)
    return str(output_dir)


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, spark):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample", "awkward", "awkward-split", "empty"])
def data_dir(request, spark, sample_data):
    """Run each report on sample tables, edge-case tables (with and without skew splitting) and empty tables."""
    if request.param == "sample":
        yield str(sample_data / "sf0.01")
    elif request.param == "empty":
        yield request.getfixturevalue("empty_tables")
    else:
        with settings(
            spark, {SKEW_THRESHOLD_ROWS: 20} if request.param == "awkward-split" else {}
        ):
            yield request.getfixturevalue("awkward_tables")


@pytest.fixture(params=["whole", "split", "split-unbroadcast"])
def any_group_size(request, spark):
    """Run a test with unsplit groups, with a 20-row skew threshold, and with that threshold and no broadcasts."""
    skew_conf = {SKEW_THRESHOLD_ROWS: 20}
    no_broadcast_conf = {**skew_conf, MAX_BROADCAST_BYTES: 0}
    with settings(
        spark,
        {"whole": {}, "split": skew_conf, "split-unbroadcast": no_broadcast_conf}[
            request.param
        ],
    ):
        yield


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that small tables still exercise partition boundaries."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def executed_plans(spark, monkeypatch):
    """Record the physical plan of each checkpointed, collected or written DataFrame, including micro-batches."""
    plans, df_class = [], type(spark.range(0))

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "count", "isEmpty", "toArrow"):
        monkeypatch.setattr(df_class, name, with_plan_capture(getattr(df_class, name)))
    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture(df_class.write.fget))
    )
    return plans
