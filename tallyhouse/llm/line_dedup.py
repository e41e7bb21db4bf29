"""Corpus-wide line deduplication, covering exact duplicates and near duplicates within a small edit distance.

Near duplicates are found with a partition-based similarity join (Li et al. 2011). Each line is split into
``max_edits + 1`` segments, so a near duplicate contains at least one of them unchanged at a nearby offset. Each line
indexes its segments, keyed by line length, and probes the index with the substrings that could be segments of lines
of the same or slightly shorter length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.columns import evaluate_once
from tallyhouse.llm.common.arrays import (
    flatten_binary,
    counts_to_offsets,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from tallyhouse.llm.common.frames import (
    apply_with_passthrough,
    document_key_columns,
    spread,
    stage,
    join_findings,
)
from tallyhouse.llm.common.hashing import GOLDEN_RATIO, PrefixHashes, mix64
from tallyhouse.llm.common.postings import (
    Postings,
    sum_unshared_tags,
    find_shared_postings,
)
from tallyhouse.llm.common.tasks import Columns, map_groups, numpy_columns
from tallyhouse.llm.common.tiles import (
    find_skewed_groups,
    assign_leader_tiles,
    remaining_tiles,
)
from tallyhouse.llm.common.words import code_points
from tallyhouse.llm.edit_distance import within_edit_distance
from tallyhouse.operators.joins import lookup_join, salted_join, shuffle_join
from tallyhouse.operators.skew import HotKeys

_LINE_POSITION_COLS = ["doc_id", "text_hash", "line_number"]
_LINE_HASH_COLS = ["member", "checksum"]
_SEGMENT, _PROBE = 1, 0
# Added to each line's size to bound the number of lines in a block.
_LINE_OVERHEAD_BYTES = 512
_BLOCKS_PER_SHARD = 4
_NGRAM_CHARS = 12
_PAIR_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. Exact matching applies at any length; near matching needs ``min_chars`` per line.

    In shorter lines a few edits can change the meaning, e.g. "Yes" to "Yet". Blank lines are always kept to preserve
    formatting.
    """

    max_edits: int = 2
    min_chars: int = 20
    block_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if not 0 <= self.max_edits < self.min_chars:
            raise ValueError(
                "min_chars must exceed max_edits, which must not be negative"
            )


def dedup_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove lines from ``text`` that duplicate an earlier line under ``rule``, even if that line was also removed.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then by line number. Adds ``n_lines`` (the
    count before removal), ``removed_lines`` (zero-based line numbers), and the duplicate counts ``n_exact`` and
    ``n_near``. A null text stays null and has no lines. Rows with the same id and text are treated as one document
    and get the same result; different texts with the same id are ordered by their hash.
    """
    lines = (
        documents.select("doc_id", "text")
        .transform(spread)
        .select(*document_key_columns(), "text")
    )
    lines = lines.select(
        *_LINE_POSITION_COLS[:2],
        F.posexplode(F.split("text", "\n")).alias("line_number", "line")
    )
    # Two differently seeded hashes form a 128-bit digest, used in place of the line for exact matching.
    hash_cols = {"member": F.xxhash64("line"), "checksum": F.xxhash64(F.lit(1), "line")}
    lines = lines.filter(~_is_blank("line")).withColumns(
        {**hash_cols, "is_long": F.length("line") >= rule.min_chars}
    )

    positions = stage(lines.drop("line"))
    duplicate_hashes = stage(_distinct_lines(positions).filter(F.col("copies") > 1))
    exact_dups = salted_join(
        positions,
        duplicate_hashes,
        _LINE_HASH_COLS,
        hot=HotKeys.from_sizes(duplicate_hashes, _LINE_HASH_COLS, "copies"),
    )
    exact_dups = exact_dups.filter(
        F.struct(*_LINE_POSITION_COLS) != F.col("first")
    ).select(*_LINE_POSITION_COLS)
    near_dups = _find_near_duplicate_lines(
        _candidates(lines.filter("is_long"), positions.filter("is_long"), rule), rule
    )
    removals = stage(
        exact_dups.withColumn("exact", F.lit(True)).union(
            near_dups.withColumn("exact", F.lit(False))
        )
    )
    return join_findings(documents, removals, _remove_lines)


def drop_repeated_lines(
    documents: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove duplicate lines, keeping the input columns and recomputing ``n_chars`` if present.

    Documents left blank by the removal are dropped.
    """
    is_emptied = (F.size("removed_lines") > 0) & _is_blank("text")
    deduped = apply_with_passthrough(
        documents, lambda rows: dedup_lines(rows, rule).filter(~is_emptied)
    )
    if "n_chars" not in deduped.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(deduped.schema["n_chars"].dataType)
    )


def _is_blank(name: str) -> Column:
    return ~F.col(name).rlike(r"\S")


def _distinct_lines(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*_LINE_HASH_COLS).agg(
        F.min(F.struct(*_LINE_POSITION_COLS)).alias("first"),
        F.count("*").alias("copies"),
    )


def _candidates(
    lines: DataFrame, positions: DataFrame, rule: LineDedupRule
) -> DataFrame:
    """Return the first occurrence of each distinct line, once per index key on which it may match another line."""
    expected_postings = positions.count() * len(list(_generate_probes(rule.max_edits)))
    shared = find_shared_postings(
        lines.select("member", "line"),
        lambda rows: _build_postings(rows, rule),
        expected_postings,
    )
    shared = shared.groupBy(
        F.col("key").alias("group"), F.col("holder").alias("member")
    )
    shared = stage(shared.agg(F.bool_or(F.col("tag") == _SEGMENT).alias("is_segment")))
    # A key needs at least one segment, because probes cannot match each other.
    keys = shared.groupBy("group").agg(
        (F.bool_or("is_segment") & (F.count("*") > 1)).alias("indexed")
    )
    postings = stage(
        salted_join(shared, keys.filter("indexed").select("group"), ["group"])
    )
    first_positions = shuffle_join(
        _distinct_lines(positions), postings, ["member"], "left_semi"
    ).select("first")
    candidates = shuffle_join(
        lines.select("line", F.struct(*_LINE_POSITION_COLS).alias("first")),
        first_positions,
        ["first"],
    ).distinct()
    candidates = candidates.withColumn("member", F.xxhash64("line"))
    weight = F.octet_length("line").cast("long") + _LINE_OVERHEAD_BYTES
    return stage(
        shuffle_join(
            candidates.select("member", "line", "first.*", weight.alias("weight")),
            postings,
            ["member"],
        )
    )


def _find_near_duplicate_lines(candidates: DataFrame, rule: LineDedupRule) -> DataFrame:
    """Return the positions of candidates that are near duplicates of an earlier line in their group."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        # Most tiles have only two or three lines, so batch them into shards.
        num_shards = 1 + (tiles.agg(F.sum("weight")).first()[0] or 0) // (
            rule.block_bytes * _BLOCKS_PER_SHARD
        )
        tiles = tiles.drop("group", "member", "weight").withColumn(
            "shard", F.pmod("tile", F.lit(num_shards))
        )
        schema = "doc_id long, text_hash long, line_number int"
        return map_groups(
            tiles,
            "shard",
            lambda rows: _find_duplicates_in_tiles(rows, rule.max_edits),
            schema,
        ).distinct()

    skewed_groups = find_skewed_groups(
        candidates,
        F.struct(~F.col("is_segment"), *_LINE_POSITION_COLS),
        rule.block_bytes,
    )
    duplicates = stage(
        verify_tiles(
            assign_leader_tiles(candidates, skewed_groups).withColumn(
                "settled", F.lit(False)
            )
        )
    )
    if not skewed_groups.isEmpty():
        position = F.struct(*_LINE_POSITION_COLS).alias("place")
        skewed_rows = stage(
            lookup_join(candidates, skewed_groups.select("group"), ["group"])
        )
        skewed_rows = _prune_candidates(skewed_rows, rule.max_edits).select(
            "*", position
        )
        skewed_rows = shuffle_join(
            skewed_rows,
            duplicates.select(position, F.lit(True).alias("settled")),
            ["place"],
            "left",
        )
        skewed_rows = stage(skewed_rows.fillna({"settled": False}).drop("place"))
        duplicates = duplicates.union(
            verify_tiles(remaining_tiles(skewed_rows, rule.block_bytes))
        )
    return duplicates


def _prune_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Filter out lines with more unshared n-grams than ``max_edits`` edits could change.

    Lines that share only a template create large buckets; this prunes them in linear time.
    """

    def build_ngram_postings(rows: pa.RecordBatch) -> Postings:
        characters, offsets = _decode_lines(rows["line"])
        counts = np.maximum(np.diff(offsets) - _NGRAM_CHARS + 1, 0)
        ngram_hashes = mix64(
            PrefixHashes(characters).of(
                concat_ranges(offsets[:-1], counts), _NGRAM_CHARS
            )
        )
        return Postings(
            ngram_hashes,
            np.repeat(rows["member"].to_numpy(), counts),
            np.ones(len(ngram_hashes), np.int32),
        )

    lines = stage(candidates.select("member", "line").distinct())
    unshared_counts = sum_unshared_tags(
        lines, build_ngram_postings, lines.agg(F.sum(F.length("line"))).first()[0]
    )
    unmatchable = unshared_counts.filter(
        F.col("total") > max_edits * _NGRAM_CHARS
    ).select(F.col("holder").alias("member"))
    return shuffle_join(candidates, unmatchable, ["member"], "left_anti")


def _generate_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(length_diff, segment, shift)``: how much shorter a match is, its unchanged segment, and the offset shift.

    At least one unchanged segment has no more edits than segments on either side of it, which bounds the shift.
    """
    for length_diff in range(max_edits + 1):
        for segment in range(max_edits + 1):
            segments_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - segments_after),
                min(segment, length_diff + segments_after) + 1,
            ):
                yield length_diff, segment, shift


def _build_postings(rows: pa.RecordBatch, rule: LineDedupRule) -> Postings:
    characters, offsets = _decode_lines(rows["line"])
    hashes = PrefixHashes(characters)
    members = rows["member"].to_numpy()
    num_segments = rule.max_edits + 1
    parts = []
    for length_diff, segment, shift in _generate_probes(rule.max_edits):
        lengths = np.diff(offsets) - length_diff
        eligible = np.flatnonzero(lengths >= rule.min_chars)
        lengths = lengths[eligible]
        start = lengths * segment // num_segments
        end = lengths * (segment + 1) // num_segments
        key_seeds = (lengths * num_segments + segment).astype(np.uint64) * GOLDEN_RATIO
        keys = mix64(
            mix64(hashes.of(offsets[eligible] + start + shift, end - start)) + key_seeds
        )
        tag = _SEGMENT if length_diff == shift == 0 else _PROBE
        parts.append((keys, members[eligible], np.full(len(keys), tag, np.int32)))
    return Postings(*map(np.concatenate, zip(*parts)))


def _find_duplicates_in_tiles(rows: pa.RecordBatch, max_edits: int) -> Columns:
    """Find near duplicates of earlier lines in each tile, skipping ``settled`` lines and stopping at a line's first match."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("tile", *_LINE_POSITION_COLS)],
        null_placement="at_start",
    )
    tiles, is_segment, is_resolved = numpy_columns(
        rows, "tile", "is_segment", "settled"
    )
    encoded = rows["line"].dictionary_encode()
    line_ids = encoded.indices.to_numpy()
    lines = encoded.dictionary.to_pylist()
    sketches = _bigram_sketches(encoded.dictionary)[line_ids]
    tile_starts = np.repeat(*find_runs(tiles))
    earlier_counts = np.where(is_resolved, 0, np.arange(len(tiles)) - tile_starts)
    duplicate_rows = {}
    for batch in slices_by_weight(earlier_counts, _PAIR_BATCH_SIZE):
        later = np.repeat(np.arange(batch.start, batch.stop), earlier_counts[batch])
        earlier = concat_ranges(tile_starts[batch], earlier_counts[batch])
        hamming_distances = np.bitwise_count(sketches[later] ^ sketches[earlier])
        candidate_pairs = np.flatnonzero(
            (hamming_distances <= 4 * max_edits)
            & (is_segment[later] | is_segment[earlier])
        )
        candidate_pairs = candidate_pairs[
            np.lexsort((hamming_distances[candidate_pairs], later[candidate_pairs]))
        ]
        for start, count in zip(*find_runs(later[candidate_pairs])):
            row = later[candidate_pairs[start]]
            earlier_lines = (
                lines[line_id]
                for line_id in line_ids[earlier[candidate_pairs[start : start + count]]]
            )
            if line_ids[row] not in duplicate_rows and any(
                within_edit_distance(lines[line_ids[row]], other, max_edits)
                for other in earlier_lines
            ):
                duplicate_rows[line_ids[row]] = row
    duplicates = rows.take(pa.array(duplicate_rows.values(), pa.int64()))
    return {name: duplicates[name] for name in _LINE_POSITION_COLS}


def _bigram_sketches(lines: pa.Array) -> np.ndarray:
    """Build a 64-bit sketch of each line by flipping one bit per character bigram. An edit changes at most four bits."""
    characters, offsets = _decode_lines(lines)
    previous = np.roll(characters, 1)
    previous[offsets[:-1]] = 0
    bits = (previous * np.uint32(0x9E3779B1) + characters) * np.uint32(
        0x85EBCA6B
    ) >> np.uint32(26)
    return np.bitwise_xor.reduceat(np.uint64(1) << bits.astype(np.uint8), offsets[:-1])


def _decode_lines(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return code_points(flatten_binary(lines)[0]), counts_to_offsets(
        pc.utf8_length(lines).to_numpy()
    )


def _remove_lines(removals: Column) -> dict[str, Column]:
    text = F.col("text")
    removed_indices = removals["line_number"]

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    n_exact = F.size(F.array_remove(removals["exact"], False)).cast("long")
    return {
        "text": F.when(
            F.size(removed_indices) > 0,
            evaluate_once(F.split(text, "\n"), join_remaining_lines),
        ).otherwise(text),
        "n_lines": F.zeroifnull(F.array_size(F.split(text, "\n"))).cast("long"),
        "removed_lines": removed_indices,
        "n_exact": n_exact,
        "n_near": F.size(removed_indices) - n_exact,
    }
