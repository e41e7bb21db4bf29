"""Find hashed keys shared by multiple holders, when most keys have only one.

Each input row yields many postings, so they are shuffled as packed arrays (16 bytes per posting) rather than as rows.
When there are so many shards that a task would emit only a few postings per shard, a two-stage shuffle is used.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import (
    binary_array,
    flatten_binary,
    lookup_sorted,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from tallyhouse.llm.common.hashing import mix64
from tallyhouse.llm.common.tasks import (
    Columns,
    chunks,
    map_chunks,
    map_groups,
    map_partitions,
    numpy_columns,
)
from tallyhouse.session import get_skew_threshold_rows

MAX_DIRECT_SHARDS = 1 << 14

_POSTINGS_PER_SHARD = 1 << 19
_PACKED_DTYPES = {
    "keys": np.uint32,
    "holders": np.int64,
    "tags": np.int32,
    "shards": np.uint32,
}
_PACKED_SCHEMA = "shard long, keys binary, holders binary, tags binary"
_HOT_KEY_SAMPLE_HITS = 32
_MAX_HOT_KEYS = 1 << 20


class Postings(NamedTuple):
    """Well-mixed unsigned 64-bit keys, each with a holder id and a caller-defined 32-bit tag."""

    keys: np.ndarray
    holders: np.ndarray
    tags: np.ndarray


def find_shared_postings(
    df: DataFrame,
    get_postings: Callable[[pa.RecordBatch], Postings],
    estimated_count: int,
) -> DataFrame:
    """Return ``(key, holder, tag)`` for every posting whose key has multiple holders, plus a few false positives.

    ``get_postings`` extracts a batch's postings, and ``estimated_count`` is their approximate total over ``df``.
    Keys are remapped, but equal keys stay equal. ``first_holder`` and ``first_tag`` identify one representative
    posting per key: the minimum, or the minimum in a sample for hot keys. Hot keys are assumed to be shared, so their
    postings never need to be co-located.
    """
    packed, hot, shards = _shard_postings(df, get_postings, estimated_count)
    schema = "key long, holder long, tag int, first_holder long, first_tag int"
    return map_groups(
        packed, "shard", lambda shard: _find_shared_in_shard(shard, hot, shards), schema
    )


def sum_unshared_tags(
    df: DataFrame,
    get_postings: Callable[[pa.RecordBatch], Postings],
    estimated_count: int,
) -> DataFrame:
    """Return ``(holder, total)``, summing the tags of postings whose key is unique to that holder.

    Colliding keys are treated as shared, so a total may be slightly underestimated but never overestimated.
    """
    packed, _, shards = _shard_postings(df, get_postings, estimated_count)
    totals = map_groups(
        packed.filter(F.col("shard") < shards),
        "shard",
        _sum_unshared_in_shard,
        "holder long, total long",
    )
    return totals.groupBy("holder").agg(F.sum("total").alias("total"))


def _shard_postings(
    df: DataFrame,
    get_postings: Callable[[pa.RecordBatch], Postings],
    estimated_count: int,
) -> tuple[DataFrame, Postings, int]:
    """Return the packed postings, the hot keys, and the number of shards for non-hot keys."""
    shards = max(
        math.ceil(estimated_count / _POSTINGS_PER_SHARD),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    hot = _find_hot_keys(df, get_postings, estimated_count)
    shards_per_row = math.isqrt(shards) if shards > MAX_DIRECT_SHARDS else 1

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for chunk in chunks(batches):
            buffer.append(get_postings(chunk))
            if sum(len(postings.keys) for postings in buffer) >= _POSTINGS_PER_SHARD:
                yield _pack_postings(
                    _assign_shards(buffer, hot, shards), shards_per_row
                )
                buffer = []
        if buffer:
            yield _pack_postings(_assign_shards(buffer, hot, shards), shards_per_row)

    packed = map_partitions(
        df,
        pack_partition,
        _PACKED_SCHEMA if shards_per_row == 1 else f"{_PACKED_SCHEMA}, shards binary",
    )
    if shards_per_row > 1:
        shuffled = packed.repartition(
            "shard", F.spark_partition_id() % shards_per_row
        ).sortWithinPartitions("shard")
        packed = map_chunks(
            shuffled,
            lambda rows: _pack_postings(_unpack_postings(rows), 1),
            _PACKED_SCHEMA,
            20 * _POSTINGS_PER_SHARD,
        )
    return packed, hot, shards


def _find_hot_keys(
    df: DataFrame,
    get_postings: Callable[[pa.RecordBatch], Postings],
    estimated_count: int,
) -> Postings:
    """Return the hot keys found by sampling, sorted by key. A missed hot key is still processed, by a single task."""
    skew_threshold = get_skew_threshold_rows(df.sparkSession)
    if estimated_count <= skew_threshold:
        return Postings(
            np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        )

    def explode_postings(chunk: pa.RecordBatch) -> Columns:
        keys, holders, tags = get_postings(chunk)
        return {"key": keys.view(np.int64), "holder": holders, "tag": tags}

    sample = map_chunks(
        df.sample(min(1.0, _HOT_KEY_SAMPLE_HITS / skew_threshold), 0),
        explode_postings,
        "key long, holder long, tag int",
    )
    key_stats = (
        sample.groupBy("key", "holder", "tag")
        .count()
        .groupBy("key")
        .agg(
            F.sum("count").alias("hits"),
            F.max("count").alias("repeats"),
            F.min(F.struct("holder", "tag")).alias("first"),
            F.max("holder").alias("last"),
        )
    )
    # A single holder's distinct postings are bounded by its input size and do not make a key shared.
    effective_hits = F.when(
        F.col("first.holder") < F.col("last"), F.col("hits")
    ).otherwise(F.col("repeats"))
    hot_df = key_stats.filter(effective_hits >= _HOT_KEY_SAMPLE_HITS)
    top_keys = (
        hot_df.orderBy(F.desc("hits"))
        .limit(_MAX_HOT_KEYS)
        .select("key", "first.*")
        .toArrow()
    )
    keys, holders, tags = numpy_columns(top_keys, "key", "holder", "tag")
    order = np.argsort(keys.view(np.uint64))
    return Postings(keys.view(np.uint64)[order], holders[order], tags[order])


def _assign_shards(
    parts: list[Postings], hot: Postings, shards: int
) -> dict[str, np.ndarray]:
    """Assign each posting to a shard by the high 32 bits of its key, so only the low 32 bits need to be shuffled.

    Hot postings are deduplicated, salted across a second set of shards, and re-keyed by their index in ``hot``.
    """
    keys, holders, tags = map(np.concatenate, zip(*parts))
    shard_ids = (keys >> np.uint64(32)).astype(np.uint32) % np.uint32(shards)
    hot_indices = lookup_sorted(hot.keys, keys)
    keep_mask = hot_indices < 0
    if not keep_mask.all():
        hot_rows = np.flatnonzero(~keep_mask)
        hashes = mix64(
            mix64(keys[hot_rows] ^ holders[hot_rows].view(np.uint64))
            + tags[hot_rows].astype(np.uint64)
        )
        salts = (hashes + np.uint64(TaskContext.get().partitionId())) % np.uint64(
            shards
        )
        shard_ids[hot_rows], keys[hot_rows] = shards + salts, hot_indices[hot_rows]
        keep_mask[hot_rows[np.unique(hashes, return_index=True)[1]]] = True
    columns = zip(_PACKED_DTYPES.items(), (keys, holders, tags, shard_ids))
    return {
        name: values[keep_mask].astype(dtype, copy=False)
        for (name, dtype), values in columns
    }


def _pack_postings(postings: dict[str, np.ndarray], shards_per_row: int) -> Columns:
    """Pack one row per ``shards_per_row`` consecutive shards. Only multi-shard rows need per-posting shard ids."""
    row_ids = postings["shards"] // np.uint32(shards_per_row)
    order = stable_argsort(row_ids)
    starts, _ = find_runs(row_ids[order])
    offsets = np.append(starts, len(order))
    names = [name for name in postings if shards_per_row > 1 or name != "shards"]
    return {
        "shard": row_ids[order[starts]],
        **{name: binary_array(postings[name][order], offsets) for name in names},
    }


def _unpack_postings(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: flatten_binary(rows[name])[0].view(_PACKED_DTYPES[name])
        for name in rows.column_names
        if name != "shard"
    }


def _find_shared_in_shard(rows: pa.RecordBatch, hot: Postings, shards: int) -> Columns:
    shard_id = min(rows["shard"][0].as_py(), shards)
    keys, holders, tags = _unpack_postings(rows).values()
    if shard_id == shards:
        first_holders = hot.holders[keys]
        first_tags = hot.tags[keys]
    else:
        order = stable_argsort(keys)
        starts, sizes = find_runs(keys[order])
        order = order[concat_ranges(starts[sizes > 1], sizes[sizes > 1])]
        order = order[np.lexsort((tags[order], holders[order], keys[order]))]
        starts, sizes = find_runs(keys[order])
        is_shared = holders[order[starts]] != holders[order[starts + sizes - 1]]
        starts = starts[is_shared]
        sizes = sizes[is_shared]
        first_indices = order[np.repeat(starts, sizes)]
        order = order[concat_ranges(starts, sizes)]
        first_holders = holders[first_indices]
        first_tags = tags[first_indices]
        keys = keys[order]
        holders = holders[order]
        tags = tags[order]
    global_keys = keys.astype(np.int64) | shard_id << 32
    return {
        "key": global_keys,
        "holder": holders,
        "tag": tags,
        "first_holder": first_holders,
        "first_tag": first_tags,
    }


def _sum_unshared_in_shard(rows: pa.RecordBatch) -> Columns:
    keys, holders, tags = _unpack_postings(rows).values()
    order = stable_argsort(keys)
    starts, sizes = find_runs(keys[order])
    is_unshared = np.minimum.reduceat(holders[order], starts) == np.maximum.reduceat(
        holders[order], starts
    )
    unshared_indices = order[np.repeat(is_unshared, sizes)]
    unique_holders, group_ids = np.unique(
        holders[unshared_indices], return_inverse=True
    )
    return {
        "holder": unique_holders,
        "total": np.bincount(group_ids, tags[unshared_indices]).astype(np.int64),
    }
