"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column_name: str = "text") -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column_name), F.lit("")))


def document_key_columns() -> list[Column]:
    """Return the ``doc_id`` and ``text_hash`` key columns. The hash distinguishes different texts with the same id."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions; otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared storage and have Spark clean up its upstream shuffle files immediately.

    An operator then only needs enough local disk for its largest step, not for all steps combined. Spark reads the
    cleanup setting when a DataFrame is created, so it is overridden only for that call.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF, None)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df_with_cleanup = df.select("*")
    finally:
        if previous_value is None:
            conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialize(df_with_cleanup)


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def hash_sample(df: DataFrame, keys: list[Column | str], size: int) -> DataFrame:
    """Sample at most ``size`` rows by hashing ``keys``, so the result is independent of partitioning and retries."""
    fraction = hash_fraction(*keys)
    # Without this pre-filter, every task would emit ``size`` rows.
    oversample_fraction = (size + 6 * math.sqrt(size) + 20) / max(df.count(), 1)
    return df.filter(fraction < oversample_fraction).orderBy(fraction).limit(size)


def apply_with_passthrough(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator to ``doc_id`` and ``text``, and return its output rows with only the input columns.

    Other columns pass through under temporary aliases, so they cannot collide with the operator's own columns.
    """
    aliases = [
        name if name in ("doc_id", "text") else f"_own{i}"
        for i, name in enumerate(documents.columns)
    ]
    return operator(documents.toDF(*aliases)).select(*aliases).toDF(*documents.columns)


def filter_by_operator(
    documents: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter documents by a ``condition`` on the columns ``operator`` adds. Matching rows are returned unchanged."""
    return apply_with_passthrough(documents, lambda df: operator(df).filter(condition))


def join_findings(
    documents: DataFrame,
    findings: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
    rare: bool = False,
) -> DataFrame:
    """Add the columns that ``derive_columns`` computes from each document's sorted, possibly empty, findings array.

    ``findings`` is a staged table with :func:`document_key_columns` and any other columns. A sort-merge join is the
    default, as there are about as many findings as documents. With ``rare``, they are broadcast if small enough.
    """
    temp_prefix = "_" * max(map(len, documents.columns))
    join_key = f"{temp_prefix}key"
    findings_column = f"{temp_prefix}found"
    finding = F.struct(*findings.drop("doc_id", "text_hash").columns)
    grouped = findings.groupBy(F.struct("doc_id", "text_hash").alias(join_key))
    grouped = grouped.agg(F.sort_array(F.collect_list(finding)).alias(findings_column))
    grouped = grouped.hint(
        "broadcast" if rare and fits_broadcast(findings) else "merge"
    )
    joined = documents.withColumn(join_key, F.struct(*document_key_columns())).join(
        grouped, join_key, "left"
    )
    return joined.withColumns(
        dict(derive_columns(F.coalesce(findings_column, F.array())))
    ).drop(join_key, findings_column)
