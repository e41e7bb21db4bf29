"""Deduplicate by key, using an explicit ordering so that results do not depend on input order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import ColumnOrName, column
from tallyhouse.operators.joins import shuffle_join

_KEEP_AGGREGATES = {"first": F.min_by, "last": F.max_by}
_BITMAP_WORDS = 1 << 20


def dedup_keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    keep: str = "first",
) -> DataFrame:
    """Keep the entire ``"first"`` or ``"last"`` row per key, sorted by ``order_by`` ascending with nulls first.

    Partial aggregation means each task shuffles one candidate per key, regardless of the number of duplicates.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be 'first' or 'last', not {keep!r}")
    payload = F.struct(*(column(name) for name in df.columns if name not in keys))
    selected_row = _KEEP_AGGREGATES[keep](payload, F.struct(*map(column, order_by)))
    deduped_df = df.groupBy(*map(column, keys)).agg(selected_row.alias("_row"))
    return deduped_df.select(*map(column, keys), "_row.*").select(
        *map(column, df.columns)
    )


def drop_sparse_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate identical rows by ``key``, avoiding a shuffle of wide rows whose key is unique.

    Duplicate keys are detected from the key column alone and recorded in a fixed-size broadcast bitmap.
    A hash collision causes a unique row to be shuffled unnecessarily, but never dropped.
    """
    key_hash = F.xxhash64(column(key))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_index = F.pmod(key_hash, F.lit(64)).cast("int")
    duplicate_keys = (
        df.groupBy(column(key))
        .agg(F.count("*").alias("_copies"))
        .filter(F.col("_copies") > 1)
    )
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = duplicate_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bitmap), word_index == F.col("_word"), "left")
    maybe_duplicate = F.bit_get(F.zeroifnull("_bits"), bit_index) == 1
    return (
        joined_df.filter(~maybe_duplicate)
        .union(joined_df.filter(maybe_duplicate).dropDuplicates([key]))
        .drop("_word", "_bits")
    )


def append_new_keys(
    existing: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the deduplicated ``incoming`` rows whose keys are not in ``existing``, for a first-write-wins append."""
    existing_keys = existing.select(*map(column, keys)).distinct()
    return shuffle_join(
        dedup_keep_first(incoming, keys, order_by), existing_keys, keys, "left_anti"
    )
