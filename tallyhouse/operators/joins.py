"""Join strategies that do not rely on Spark's size estimates.

By default Spark broadcasts tables based on file size, but highly compressed files can expand to far more
than fits in memory. These joins broadcast a table only after measuring its rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tallyhouse.functions.columns import column, scalar_columns
from tallyhouse.operators.skew import HotKeys, key_fingerprint
from tallyhouse.session import (
    get_skew_threshold_rows,
    get_max_broadcast_bytes,
    get_parallelism,
)

_BYTES_PER_FIELD = 16


def shuffle_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the input and have few rows per key, such as aggregates."""
    return left.join(right.hint("merge"), list(keys), how)


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Inner- or left-join ``lookup_df`` to ``rows``, salting the skewed join keys in ``rows``, including null.

    Each hot key is spread over a number of salt buckets based on its row count, and its lookup rows are
    replicated to every bucket. Other keys are shuffled as usual.
    """
    _check_join_type(how)
    hot = HotKeys.find(rows, keys) if hot is None else hot
    if not hot:
        return _merge_join(rows, lookup_df, keys, how, match_nulls)
    skew_threshold = get_skew_threshold_rows(rows.sparkSession)
    parallelism = get_parallelism(rows.sparkSession)

    def get_num_salts(row_count: Column) -> Column:
        return (
            F.when(
                row_count.isNotNull(),
                4 * F.least(F.ceil(row_count / skew_threshold), F.lit(parallelism)),
            )
            .otherwise(1)
            .cast("int")
        )

    if not hot.split_all:
        return _join_with_salt(
            rows, lookup_df, keys, how, match_nulls, get_num_salts(hot.size_bound())
        )

    # There are too many hot keys to list, so join per-key row counts to both sides instead.
    fingerprint = key_fingerprint([rows.schema[key] for key in keys])
    rows, lookup_df = (df.withColumn("_print", fingerprint) for df in (rows, lookup_df))
    hot_key_counts = (
        rows.groupBy("_print")
        .agg(F.count("*").alias("_size"))
        .filter(F.col("_size") > skew_threshold)
    )
    default_size = F.lit(hot.sizes[-1] if hot.sizes else skew_threshold * parallelism)
    size_bound = (
        F.coalesce(hot.size_bound(), default_size) if hot.sizes else default_size
    )
    num_replicas = get_num_salts(F.greatest(2 * F.col("_size"), default_size))
    rows = _join_with_salt(
        rows,
        hot_key_counts,
        ["_print"],
        "left",
        False,
        get_num_salts(size_bound),
        num_replicas,
    )
    lookup_df = _merge_join(lookup_df, hot_key_counts, ["_print"], "left", False)
    return _join_with_salt(
        rows, lookup_df, keys, how, match_nulls, get_num_salts(F.col("_size"))
    ).drop("_print", "_size")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner- or left-join ``lookup_df``, using a broadcast join if it :func:`fits_broadcast` or else a salted join."""
    _check_join_type(how)
    if not fits_broadcast(lookup_df):
        return salted_join(rows, lookup_df, keys, how)
    lookup_cols = [name for name in lookup_df.columns if name not in keys]
    return rows.join(F.broadcast(lookup_df), list(keys), how).select(
        *map(column, rows.columns + lookup_cols)
    )


def attach(rows: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-group aggregates to ``rows``, like an inner :func:`lookup_join` with null-safe keys.

    If ``keys`` is empty, ``summary`` must have a single row, whose values are added to every row.
    """
    if not keys:
        return rows.withColumns(
            {name: summary.select(column(name)).scalar() for name in summary.columns}
        )
    if not fits_broadcast(summary):
        return salted_join(rows, summary, keys, match_nulls=True)
    # Spark probes a single integer key several times faster than null-safe keys. Check the actual keys on
    # each hash match, using a range predicate so that the planner does not add them to the join key.
    key_struct = F.struct(*map(column, keys))
    key_hash = F.xxhash64(*map(column, keys))
    cast_summary = summary.withColumns(
        {key: column(key).cast(rows.schema[key].dataType) for key in keys}
    )
    hashed_summary = cast_summary.withColumns(
        {"_fingerprint": key_hash, "_group": key_struct}
    ).drop(*keys)
    join_condition = (key_hash == F.col("_fingerprint")) & key_struct.between(
        F.col("_group"), F.col("_group")
    )
    return rows.join(F.broadcast(hashed_summary), join_condition).drop(
        "_fingerprint", "_group"
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` has no nested columns and fits within ``spark.tallyhouse.maxBroadcastBytes``.

    This scans the DataFrame, so materialize it first if it is expensive to compute.
    """
    if len(scalar_columns(df)) < len(df.columns):
        return False
    variable_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    fixed_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(column(name))) for name in variable_width_cols),
        fixed_bytes,
    )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_max_broadcast_bytes(
        df.sparkSession
    )


def _join_with_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
    num_salts: Column,
    num_replicas: Column | None = None,
) -> DataFrame:
    """Join over ``num_salts`` salt buckets, replicating lookup rows ``num_replicas`` times (default ``num_salts``)."""
    # Hashing the partition id spreads identical rows across buckets. A retried task sees the same rows and
    # partition id, so the salt is deterministic.
    rows = rows.withColumn(
        "_salt",
        F.pmod(F.hash(F.spark_partition_id(), *scalar_columns(rows)), num_salts),
    )
    lookup_df = lookup_df.withColumn(
        "_salt",
        F.explode(
            F.sequence(
                F.lit(0), (num_salts if num_replicas is None else num_replicas) - 1
            )
        ),
    )
    return _merge_join(rows, lookup_df, [*keys, "_salt"], how, match_nulls).drop(
        "_salt"
    )


def _merge_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool,
) -> DataFrame:
    key_aliases = {key: f"_key{index}" for index, key in enumerate(keys)}

    def keys_equal(left_key: Column, right_key: Column) -> Column:
        return left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key

    join_condition = [
        keys_equal(column(key), F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases).hint("merge"), join_condition, how
    ).drop(*key_aliases.values())


def _check_join_type(how: str) -> None:
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
