"""Exact substring deduplication across documents using suffix arrays.

Building a global suffix array would shuffle many times the corpus size, so candidates are narrowed down first:

1. Every window of ``min_bytes`` has an anchor (minimizer): its half-length substring with the smallest hash. Equal
   windows have equal anchors. Only anchor hashes are shuffled, to find those that occur in multiple documents.
2. The text around each shared anchor is partitioned by ``home``, a bucket key derived from the anchor's first
   occurrence. This co-locates equal windows. Adjacent anchors usually share a bucket, so a duplicate passage is
   shuffled as a single excerpt.
3. Each task builds a suffix array over its excerpts and finds duplicates among adjacent suffixes.

A bucket that is too large for one task is split by salting. Windows that are the first occurrence within their own
part are reprocessed in another pass, with the whole window as the anchor, until no bucket needs splitting.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.llm.common.arrays import (
    binary_array,
    flatten_binary,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.common.frames import (
    document_key_columns,
    spread,
    stage,
    join_findings,
)
from tallyhouse.llm.common.hashing import GOLDEN_RATIO, PrefixHashes, mix64
from tallyhouse.llm.common.postings import Postings, find_shared_postings
from tallyhouse.llm.common.tasks import Columns, map_groups, numpy_columns
from tallyhouse.llm.suffix_sort import MAX_DEPTH, MIN_DEPTH, sort_suffixes
from tallyhouse.operators.joins import lookup_join, shuffle_join
from tallyhouse.operators.reshape import union_all

# Texts are split into overlapping pieces. A byte's address is piece index * PIECE_BYTES + its offset in the piece.
PIECE_BYTES = 1 << 16
_BUCKET_BYTES = 1 << 12
_POOL_BYTES = 1 << 8


@dataclass(frozen=True)
class _SearchPass:
    window: int
    anchor: int
    shard_bytes: int
    seed: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions in a window."""
        return self.window - self.anchor + 1


def dedup_substrings(
    documents: DataFrame, min_bytes: int = 50, shard_bytes: int = 1 << 19
) -> DataFrame:
    """Remove each byte covered by a substring of ``min_bytes`` that also occurs in a document with a lower ``doc_id``.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Adds ``spans``, the maximal removed byte
    ranges ``[start, end)``, and ``kept``, the remaining bytes, which may begin or end inside a multi-byte character.
    Rows that share an id are not deduplicated against each other, and rows with a null id are excluded from matching.
    Each task sorts about ``shard_bytes`` of text at a time.
    """
    if not MIN_DEPTH <= min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be from {MIN_DEPTH} to {MAX_DEPTH}")
    stride = PIECE_BYTES - min_bytes + 1
    texts = (
        documents.select("doc_id", "text")
        .dropna()
        .filter(F.octet_length("text") >= min_bytes)
    )
    texts = spread(texts).select(
        *document_key_columns(), F.col("text").cast("binary").alias("content")
    )
    piece_indices = F.sequence(
        F.lit(0), ((F.length("content") - min_bytes) / stride).cast("int")
    )
    content = F.substring("content", F.col("piece") * stride + 1, PIECE_BYTES).alias(
        "content"
    )
    address = (F.col("piece") * PIECE_BYTES).alias("address")
    pending = texts.withColumn("piece", F.explode(piece_indices)).select(
        "doc_id", "text_hash", address, content
    )

    duplicate_dfs = []
    for seed in itertools.count():
        runs = _find_repeated_windows(
            pending,
            _SearchPass(
                min_bytes, min_bytes if seed else min_bytes // 2, shard_bytes, seed
            ),
        )
        duplicate_dfs.append(runs.filter("repeated"))
        pending = runs.filter(~F.col("repeated")).select(*pending.columns)
        if pending.isEmpty():
            break

    start = F.col("address") - _piece_index("address") * (min_bytes - 1)
    spans = union_all(duplicate_dfs).select(
        "doc_id",
        "text_hash",
        start.alias("start"),
        (start + F.col("size")).alias("end"),
    )
    return join_findings(
        documents, stage(_merge_ranges(spans, ["doc_id", "text_hash"])), _remove_spans
    )


def _find_repeated_windows(texts: DataFrame, config: _SearchPass) -> DataFrame:
    """Return runs of duplicate windows, flagged ``repeated``, and unresolved runs with their ``content``."""
    total_bytes = texts.agg(F.sum(F.length("content"))).first()[0] or 0
    anchors = find_shared_postings(
        texts.drop("text_hash"),
        lambda batch: _build_anchor_postings(batch, config),
        2 * total_bytes // (config.choices + 1),
    )
    bucket_key = F.hash(
        "first_holder", F.floor(F.col("first_tag") / _BUCKET_BYTES)
    ).alias("home")
    # Pre-aggregate nearby anchors, which reduces the sort input to a tenth of the rows.
    anchor_ranges = anchors.groupBy(
        F.col("holder").alias("doc_id"), bucket_key, F.floor(F.col("tag") / _POOL_BYTES)
    ).agg(
        F.min(_piece_index("tag")).alias("piece"),
        (F.min("tag") - (config.choices - 1)).alias("start"),
        (F.max("tag") + config.window).alias("end"),
        F.bool_or(
            (F.col("holder") == F.col("first_holder"))
            & (F.col("tag") == F.col("first_tag"))
        ).alias("leads"),
    )
    merged_ranges = stage(
        _merge_ranges(
            anchor_ranges,
            ["doc_id", "piece", "home"],
            F.bool_or("leads").alias("leads"),
        )
    )
    sharded_ranges = _assign_shards(merged_ranges, config)

    start = F.greatest("start", "address")
    end = F.least("end", F.col("address") + F.length("content"))
    content = F.substring("content", start - F.col("address") + 1, end - start)
    excerpts = (
        shuffle_join(
            texts.withColumn("piece", _piece_index("address")),
            sharded_ranges,
            ["doc_id", "piece"],
        )
        .filter(end - start >= config.window)
        .select(
            "shard",
            "split",
            "doc_id",
            "text_hash",
            start.alias("address"),
            content.alias("content"),
        )
        .distinct()
    )
    schema = "doc_id long, text_hash long, address int, size int, repeated boolean, content binary"
    return stage(
        map_groups(
            excerpts,
            "shard",
            lambda batch: _find_first_occurrences(batch, config.window),
            schema,
        )
    )


def _assign_shards(ranges: DataFrame, config: _SearchPass) -> DataFrame:
    """Assign each range a ``shard``, salting oversized buckets and flagging them as ``split``.

    Ranges that contain an anchor's first occurrence are replicated to every part of a split bucket.
    """
    total_bytes = F.sum(F.col("end") - F.col("start"))
    n_shards = 1 + (ranges.agg(total_bytes).first()[0] or 0) // config.shard_bytes
    n_parts = F.ceil(
        F.sum(F.when(~F.col("leads"), F.col("end") - F.col("start")))
        / config.shard_bytes
    )
    skewed_buckets = stage(
        ranges.groupBy("home").agg(n_parts.alias("parts")).filter(F.col("parts") > 1)
    )
    salt = F.array(
        F.pmod(F.xxhash64("doc_id", "start", F.lit(config.seed)), F.col("parts"))
    )
    part = F.explode(
        F.when(
            F.col("leads"), F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
        ).otherwise(salt)
    )
    salted = (
        lookup_join(ranges, skewed_buckets, ["home"], "left")
        .fillna({"parts": 1})
        .withColumn("part", part)
    )
    # Use consecutive shards so that no two parts of a bucket share a shard.
    shard = F.pmod(F.col("home") + F.col("part"), F.lit(n_shards))
    return salted.select(
        "doc_id",
        "piece",
        "start",
        "end",
        shard.alias("shard"),
        (F.col("parts") > 1).alias("split"),
    )


def _build_anchor_postings(batch: pa.RecordBatch, config: _SearchPass) -> Postings:
    """Build a (hash, document id, address) posting for every substring that is the minimizer of some window."""
    data, offsets = flatten_binary(batch["content"])
    hashes = PrefixHashes(data, config.seed).sliding(config.anchor)
    ranks = (hashes * GOLDEN_RATIO >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    min_ranks = _sliding_reduce(np.minimum, ranks, config.choices)
    # Ranks are never zero, so zeroing windows that cross a text boundary stops them from selecting an anchor.
    min_ranks[
        concat_ranges(
            offsets[1:-1] - config.window + 1,
            np.full(len(offsets) - 2, config.window - 1),
        )
    ] = 0
    anchors = np.flatnonzero(
        _sliding_reduce(
            np.maximum, np.pad(min_ranks, config.choices - 1), config.choices
        )
        == ranks
    )
    row_ids = counts_to_group_ids(np.diff(np.searchsorted(anchors, offsets)))
    doc_ids, addresses = numpy_columns(batch, "doc_id", "address")
    tags = (anchors - offsets[row_ids] + addresses[row_ids]).astype(np.int32)
    return Postings(mix64(hashes[anchors]), doc_ids[row_ids], tags)


def _sliding_reduce(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Compute the sliding minimum or maximum over ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:])
        covered = covered + shift
    return values


def _find_first_occurrences(batch: pa.RecordBatch, window_size: int) -> Columns:
    """Find each window's earliest document using a suffix array of the distinct excerpts.

    Returns the runs of duplicate windows, plus the unresolved runs from split buckets.
    """
    doc_ids, text_hashes, addresses, is_split = numpy_columns(
        batch, "doc_id", "text_hash", "address", "split"
    )
    encoded = batch["content"].dictionary_encode()
    excerpt_ids, (data, offsets) = encoded.indices.to_numpy(), flatten_binary(
        encoded.dictionary
    )
    window_counts = np.diff(offsets) - window_size + 1
    min_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(min_doc_ids, excerpt_ids, doc_ids)
    order, matches_previous = sort_suffixes(
        data, concat_ranges(offsets[:-1], window_counts), window_size
    )
    suffix_doc_ids = np.repeat(min_doc_ids, np.diff(offsets))[order]
    group_starts = np.flatnonzero(~matches_previous)
    earliest_doc_ids = np.zeros(len(data), np.int64)
    earliest_doc_ids[order] = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(order)),
    )

    row_ids = counts_to_group_ids(window_counts[excerpt_ids])
    positions = concat_ranges(offsets[excerpt_ids], window_counts[excerpt_ids])
    is_duplicate = doc_ids[row_ids] > earliest_doc_ids[positions]
    run_starts, run_lengths = find_runs(row_ids, is_duplicate)
    should_emit = is_duplicate[run_starts] | is_split[row_ids[run_starts]]
    run_starts = run_starts[should_emit]
    sizes = run_lengths[should_emit] + window_size - 1
    row_ids = row_ids[run_starts]
    starts = positions[run_starts]
    unresolved_sizes = np.where(is_duplicate[run_starts], 0, sizes)
    return {
        "doc_id": doc_ids[row_ids],
        "text_hash": text_hashes[row_ids],
        "address": starts - offsets[excerpt_ids[row_ids]] + addresses[row_ids],
        "size": sizes,
        "repeated": is_duplicate[run_starts],
        "content": binary_array(
            data[concat_ranges(starts, unresolved_sizes)],
            counts_to_offsets(unresolved_sizes),
        ),
    }


def _merge_ranges(
    df: DataFrame, group_cols: list[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent ``[start, end)`` ranges per group. Each group is confined to one document."""
    window = Window.partitionBy(*group_cols).orderBy("start")
    previous_max_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = df.withColumn(
        "opens", F.coalesce(F.col("start") > previous_max_end, F.lit(True))
    )
    numbered = flagged.withColumn("run", F.count_if("opens").over(window))
    merged = numbered.groupBy(*group_cols, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
    )
    return merged.drop("run")


def _piece_index(address_col: str) -> Column:
    return F.floor(F.col(address_col) / PIECE_BYTES).cast("int")


def _remove_spans(spans: Column) -> dict[str, Column]:
    def concat_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        # array_join only accepts strings, but neither it nor the casts validate UTF-8, so the bytes are preserved.
        return F.array_join(gaps, "").cast("binary")

    return {
        "spans": spans,
        "kept": evaluate_once(
            F.coalesce("text", F.lit("")).cast("binary"), concat_gaps
        ),
    }
