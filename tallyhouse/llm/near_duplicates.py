"""Near-duplicate document detection using ProbMinHash, LSH banding and exact verification.

Distinct texts with a matching signature band share a bucket. Each bucket picks its most connected text as leader, and
buckets with the same leader are merged into a group, which limits how often a text is replicated however many bands
match. Groups are verified in :mod:`tiles <tallyhouse.llm.common.tiles>`, which return spanning edges instead of all
matching pairs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.columns import column, scalar_columns
from tallyhouse.llm.common.arrays import list_array, counts_to_offsets, slices_by_weight
from tallyhouse.llm.common.components import connected_components
from tallyhouse.llm.common.frames import (
    apply_with_passthrough,
    sanitize_text,
    spread,
    stage,
)
from tallyhouse.llm.common.hashing import mix64
from tallyhouse.llm.common.postings import Postings, sum_unshared_tags
from tallyhouse.llm.common.tasks import (
    Columns,
    map_groups,
    numpy_columns,
    with_computed_columns,
)
from tallyhouse.llm.common.tiles import (
    find_skewed_groups,
    assign_leader_tiles,
    remaining_tiles,
)
from tallyhouse.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
    weighted_shingles,
)
from tallyhouse.operators.dedup import dedup_keep_first
from tallyhouse.operators.joins import lookup_join, salted_join, shuffle_join
from tallyhouse.operators.skew import HotKeys

# Added to each text's size to bound the number of texts in a batch.
_TEXT_OVERHEAD_BYTES = 1024
_SIGNATURE_CHUNK_BYTES = 1 << 18
_BYTES_PER_WORD = 5
_WEIGHT_SCALE = 1 << 30
# Prevents floating-point error from rejecting a similarity exactly at the threshold.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH settings for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with a probability of 3 in a million.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 5
    block_bytes: int = 1 << 20

    @classmethod
    def at(cls, threshold: float, max_miss_rate: float = 1e-5) -> "Similarity":
        """Choose the largest ``rows_per_band`` whose false negative rate at ``threshold`` is at most ``max_miss_rate``."""
        valid_band_sizes = [
            rows
            for rows in range(1, 17)
            if (1 - threshold**rows) ** cls.bands <= max_miss_rate
        ]
        if not (0 < threshold <= 1 and valid_band_sizes):
            raise ValueError(
                f"{cls.bands} bands cannot find pairs of similarity {threshold} that surely"
            )
        return cls(threshold, rows_per_band=max(valid_band_sizes))


def near_duplicate_classes(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``class_id``: the smallest ``doc_id`` in the document's connected component of exact and near duplicates.

    Texts are near duplicates if the probability Jaccard similarity of their weighted shingles reaches the threshold.
    Texts without words match only exact duplicates. Rows that share a ``doc_id`` are treated as one document, which
    can match through any of its texts. Rows with a null id are excluded from matching and get a null ``class_id``.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).dropna()
    hashed = with_computed_columns(
        spread(texts),
        F.col("text"),
        lambda batch: _compute_band_keys(batch, similarity),
        "keys array<long>",
    )
    hashed = stage(
        hashed.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), "keys")
    )
    representatives = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("member"),
        F.count("*").alias("copies"),
        F.first("keys").alias("keys"),
    )
    representatives = stage(representatives)
    duplicate_digests = representatives.filter(F.col("copies") > 1).drop("keys")
    hot_keys = HotKeys.from_sizes(duplicate_digests, ["digest"], "copies")
    exact_edges = salted_join(
        hashed.drop("keys"), duplicate_digests, ["digest"], hot=hot_keys
    ).select("doc_id", "member")

    groups = _build_candidate_groups(
        representatives.select("member", F.explode("keys").alias("key"))
    )
    members = shuffle_join(texts.toDF("member", "text"), groups, ["member"]).distinct()
    members = stage(
        members.withColumn(
            "weight", F.octet_length("text").cast("long") + _TEXT_OVERHEAD_BYTES
        )
    )
    classes = connected_components(
        exact_edges.union(_verify_candidates(members, similarity))
    ).toDF("doc_id", "class_id")

    input_df = documents.drop("class_id")
    joined = shuffle_join(input_df, classes, ["doc_id"], "left")
    return joined.select(
        *map(column, input_df.columns),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each class, unchanged. All rows with a null id are kept.

    Ties on ``doc_id`` are broken by sorting on the scalar columns and keeping the first row.
    """
    ids = documents.select("doc_id").dropna()
    duplicate_ids = stage(ids.groupBy("doc_id").count().filter(F.col("count") > 1))

    def keep_first_per_class(df: DataFrame) -> DataFrame:
        representatives = near_duplicate_classes(df, similarity).filter(
            F.col("doc_id").eqNullSafe(F.col("class_id"))
        )
        if duplicate_ids.isEmpty():
            return representatives
        with_counts = lookup_join(representatives, duplicate_ids, ["doc_id"], "left")
        has_unique_id = F.col("count").isNull()
        deduped = dedup_keep_first(
            with_counts.filter(~has_unique_id), ["doc_id"], scalar_columns(df)
        )
        return with_counts.filter(has_unique_id).union(deduped)

    return apply_with_passthrough(documents, keep_first_per_class)


def _compute_band_keys(texts: pa.Array, similarity: Similarity) -> Columns:
    signature_size = similarity.bands * similarity.rows_per_band
    register_seeds = mix64(np.arange(1, signature_size + 1, dtype=np.uint64))
    keys, counts = [], []
    text_sizes = pc.binary_length(texts).to_numpy() + _TEXT_OVERHEAD_BYTES
    for chunk in slices_by_weight(text_sizes, _SIGNATURE_CHUNK_BYTES):
        shingles = weighted_shingles(texts[chunk], similarity.shingle_words)
        has_words = np.diff(shingles.offsets) > 0
        registers = mix64(
            compute_signatures(shingles, signature_size)[has_words] ^ register_seeds
        )
        keys.append(registers.reshape(-1, similarity.rows_per_band).sum(axis=1))
        counts.append(has_words * similarity.bands)
    return {
        "keys": list_array(
            np.concatenate(keys).view(np.int64),
            counts_to_offsets(np.concatenate(counts)),
        )
    }


def _build_candidate_groups(bands: DataFrame) -> DataFrame:
    """Map ``(member, key)`` to ``(member, group)`` so that any two members with a common key share a group."""
    buckets = stage(bands.groupBy("key").count().filter(F.col("count") > 1))
    total_bucket_size = F.sum("count").over(Window.partitionBy("member"))
    hot_keys = HotKeys.from_sizes(buckets, ["key"], "count")
    collisions = stage(
        salted_join(bands, buckets, ["key"], hot=hot_keys).select(
            "member", "key", total_bucket_size.alias("reach")
        )
    )
    leader = F.min_by("member", F.struct(-F.col("reach"), "member"))
    leaders = stage(collisions.groupBy("key").agg(leader.alias("group")))
    return stage(
        salted_join(collisions, leaders, ["key"], hot=hot_keys)
        .select("member", "group")
        .distinct()
    )


def _verify_candidates(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(member, root)`` edges that connect all near duplicates within each group."""

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        tiles = tiles.select("tile", "group", "member", "root", "text")
        schema = "group long, member long, root long"
        return map_groups(
            tiles, "tile", lambda tile: _cluster_tile(tile, similarity), schema
        )

    skewed_groups = find_skewed_groups(
        members, F.col("member") != F.col("group"), similarity.block_bytes
    )
    edges = stage(
        verify_tiles(
            assign_leader_tiles(members, skewed_groups).withColumn(
                "root", F.col("member")
            )
        )
    )
    if not skewed_groups.isEmpty():
        skewed_rows = _prune_candidates(
            stage(lookup_join(members, skewed_groups.select("group"), ["group"])),
            similarity,
        )
        skewed_rows = shuffle_join(
            skewed_rows, edges.distinct(), ["group", "member"], "left"
        )
        skewed_rows = skewed_rows.withColumn("root", F.coalesce("root", "member"))
        skewed_rows = stage(
            skewed_rows.withColumn("settled", F.col("root") == F.col("group"))
        )
        edges = edges.union(
            verify_tiles(remaining_tiles(skewed_rows, similarity.block_bytes))
        )
    return edges.select("member", "root")


def _prune_candidates(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter out texts with too much weight in unshared shingles to reach the threshold.

    Texts that share only boilerplate create large buckets; this prunes them in linear time.
    """

    def build_shingle_postings(batch: pa.RecordBatch) -> Postings:
        hashes, weights, offsets = weighted_shingles(
            batch["text"], similarity.shingle_words
        )
        text_hashes = np.repeat(batch["holder"].to_numpy(), np.diff(offsets))
        return Postings(hashes, text_hashes, (weights * _WEIGHT_SCALE).astype(np.int32))

    hashed = members.withColumn("holder", F.xxhash64("text"))
    texts = stage(hashed.select("holder", "text").distinct())
    unshared_weights = sum_unshared_tags(
        texts,
        build_shingle_postings,
        texts.agg(F.sum(F.octet_length("text"))).first()[0] // _BYTES_PER_WORD,
    )
    unmatchable = unshared_weights.filter(
        F.col("total") > (1 - similarity.threshold + _TOLERANCE) * _WEIGHT_SCALE
    )
    return shuffle_join(hashed, unmatchable, ["holder"], "left_anti").drop("holder")


def _cluster_tile(tile: pa.RecordBatch, similarity: Similarity) -> Columns:
    """Cluster the near duplicates in a tile and return the members whose ``root`` changed.

    Pairs already in the same cluster are skipped. The leader, whose id is the group id, remains a root.
    """
    groups, members, initial_roots = numpy_columns(tile, "group", "member", "root")
    shingles = weighted_shingles(tile["text"], similarity.shingle_words)
    candidate_mask = np.triu(similarity_bounds(shingles) >= similarity.threshold, 1)
    roots = initial_roots.copy()
    for left in np.flatnonzero(candidate_mask.any(axis=1)):
        for right in np.flatnonzero(candidate_mask[left] & (roots != roots[left])):
            if roots[left] == roots[right]:
                continue
            jaccard = probability_jaccard(
                shingles.of_text(left), shingles.of_text(right)
            )
            if jaccard >= similarity.threshold - _TOLERANCE:
                new_root, old_root = sorted(
                    (roots[left], roots[right]),
                    key=lambda root: (root != groups[0], root),
                )
                roots[roots == old_root] = new_root
    changed = roots != initial_roots
    return {
        "group": groups[changed],
        "member": members[changed],
        "root": roots[changed],
    }
