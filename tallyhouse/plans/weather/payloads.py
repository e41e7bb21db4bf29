"""Validate and parse raw weather responses.

A run is one fetch for one city. It has two JSON response bodies, archive and forecast, whose ``hourly``
objects contain parallel arrays. A run is valid only if both bodies are valid.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.functions.dates import date_format_to_regex
from tallyhouse.functions.strict_json import from_json_strict
from tallyhouse.operators.dedup import drop_sparse_duplicates
from tallyhouse.operators.joins import shuffle_join
from tallyhouse.operators.reshape import explode_records, with_columns_no_pushdown

SOURCES = ("archive", "forecast")
RUN_COLUMNS = ("run_id", "city", "as_of")

# The JSON key for each hourly measure, and the timestamp format used in responses.
_MEASURE_KEYS = {
    "temperature": "temperature_2m",
    "precipitation": "precipitation",
    "wind_speed": "wind_speed_10m",
}
_TIMESTAMP_FORMAT = "yyyy-MM-ddTHH:mm"


def _body_schema(value_type: DataType) -> StructType:
    hourly = StructType().add("time", ArrayType(StringType()))
    for key in _MEASURE_KEYS.values():
        hourly.add(key, ArrayType(value_type))
    return StructType().add("hourly", hourly)


BODY_SCHEMA = _body_schema(DoubleType())


def validate_runs(payloads: DataFrame) -> DataFrame:
    """Return one row per run with the status of each response body, ``is_valid`` and ``n_hours``.

    The status is the first applicable error among ``missing``, ``not_json``, ``no_hourly``, ``missing_array``,
    ``unequal_lengths`` and ``bad_value``, or ``ok`` if there is none.
    """
    n_hours = F.array_size("archive.ts") + F.array_size("forecast.ts")
    statuses = _parse_runs(payloads).select(
        *RUN_COLUMNS,
        *(_status(source).alias(f"{source}_status") for source in SOURCES),
        _is_valid().alias("is_valid"),
        n_hours.alias("n_hours"),
    )
    return statuses.distinct()


def scan_hourly_json(payloads: DataFrame) -> DataFrame:
    """Return the typed readings of all valid runs, keyed by ``run_id``, ``source`` and array ``position``."""
    runs = _parse_runs(drop_sparse_duplicates(payloads, "run_id"))
    readings = _explode_hours(
        runs.filter(_is_valid()), ["run_id", "city"], keep_empty=False
    )
    return readings.select("run_id", "source", "position", "city", "ts", *_MEASURE_KEYS)


def parse_readings_with_errors(payloads: DataFrame) -> DataFrame:
    """Return the readings of all runs with any validation errors in ``fault``, which is null for valid runs.

    A body without usable readings yields one row with a null timestamp, so one parse also finds the failed runs.
    Runs are not deduplicated, which avoids shuffling the bodies, so duplicate runs yield duplicate readings:
    see :func:`normalise_by_duplicate_count`.
    """
    errors = [
        F.when(F.col(source).isNull(), F.concat(F.lit(f"{source}: "), _status(source)))
        for source in SOURCES
    ]
    runs = with_columns_no_pushdown(
        _parse_runs(payloads),
        {"fault": F.when(~_is_valid(), F.concat_ws(", ", *errors))},
    )
    return _explode_hours(runs, [*RUN_COLUMNS, "fault"], keep_empty=True)


def normalise_by_duplicate_count(
    totals: DataFrame, payloads: DataFrame, additive_cols: Sequence[str]
) -> DataFrame:
    """Divide per-run sums and counts by the number of times the ``run_id`` occurs in ``payloads``."""
    duplicate_counts = (
        payloads.groupBy("run_id")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    normalised_cols = {
        name: F.col(name) / F.coalesce("copies", F.lit(1)) for name in additive_cols
    }
    return (
        shuffle_join(totals, duplicate_counts, ["run_id"], "left")
        .withColumns(normalised_cols)
        .drop("copies")
    )


def _parse_runs(payloads: DataFrame) -> DataFrame:
    """Parse each source's body into a struct of typed arrays, or null if the body is invalid."""
    runs = payloads.select(*RUN_COLUMNS, "archive_json", "forecast_json")
    return with_columns_no_pushdown(
        runs,
        {source: _parse_hourly_arrays(F.col(f"{source}_json")) for source in SOURCES},
    )


def _parse_hourly_arrays(body: Column) -> Column:
    def validate(hourly: Column, times: Column) -> Column:
        # The cast rejects invalid timestamps but accepts other formats; one regex match checks the whole array.
        matches_format = F.array_join(hourly["time"], ",").rlike(
            rf"\A(?:{date_format_to_regex(_TIMESTAMP_FORMAT)}(?:,|\z))*+\z"
        )
        is_valid = (
            _array_lengths_match(hourly) & matches_format & ~F.exists(times, F.isnull)
        )
        return F.when(
            is_valid,
            F.struct(
                times.alias("ts"),
                *(hourly[k].alias(n) for n, k in _MEASURE_KEYS.items()),
            ),
        )

    def cast_and_validate(hourly: Column) -> Column:
        return evaluate_once(
            hourly["time"].try_cast("array<timestamp_ntz>"),
            lambda times: validate(hourly, times),
        )

    return evaluate_once(
        from_json_strict(body, BODY_SCHEMA)["hourly"], cast_and_validate
    )


def _array_lengths_match(hourly: Column) -> Column:
    n_hours = F.array_size(hourly["time"])
    return reduce(
        and_, (F.array_size(hourly[key]) == n_hours for key in _MEASURE_KEYS.values())
    )


def _is_valid() -> Column:
    return F.col("archive").isNotNull() & F.col("forecast").isNotNull()


def _status(source: str) -> Column:
    """Return a body's validation status by trying progressively stricter schemas. Only invalid bodies are reparsed."""
    body = F.col(f"{source}_json")
    object_schema = StructType().add("hourly", StringType())
    hourly_schema = StructType().add("hourly", StructType().add("time", StringType()))

    def classify_array_error(hourly: Column) -> Column:
        has_arrays = reduce(
            and_, (hourly[key].isNotNull() for key in ("time", *_MEASURE_KEYS.values()))
        )
        return (
            F.when(~has_arrays, "missing_array")
            .when(~_array_lengths_match(hourly), "unequal_lengths")
            .otherwise("bad_value")
        )

    return (
        F.when(F.col(source).isNotNull(), "ok")
        .when(body.isNull(), "missing")
        .when(from_json_strict(body, object_schema).isNull(), "not_json")
        .when(from_json_strict(body, hourly_schema)["hourly"].isNull(), "no_hourly")
        .otherwise(
            evaluate_once(
                from_json_strict(body, _body_schema(StringType()))["hourly"],
                classify_array_error,
            )
        )
    )


def _explode_hours(runs: DataFrame, run_cols: list[str], keep_empty: bool) -> DataFrame:
    bodies = runs.select(
        *run_cols,
        explode_records(
            {"source": source, "body": F.col(source)} for source in SOURCES
        ),
    )
    readings = F.arrays_zip(
        *(F.col("body")[name].alias(name) for name in ("ts", *_MEASURE_KEYS))
    )
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = bodies.select(
        *run_cols, "source", explode(readings).alias("index", "reading")
    )
    return exploded.select(
        *run_cols, "source", (F.col("index") + 1).alias("position"), "reading.*"
    )
