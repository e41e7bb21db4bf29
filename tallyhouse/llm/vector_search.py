"""Exact top-k inner product search over an index keyed by nearest pivot and distance (Jagadish et al. 2005).

Vectors are assigned to the cell of their nearest pivot, and each cell is split into annuli by distance from the pivot.
The triangle inequality gives a lower bound on the distance from a query to a cell or annulus, and hence an upper bound
on its scores, since ``2 q.x = |q|^2 + |x|^2 - |q - x|^2``. Each query probes its nearest cell first, then prunes the
cells and annuli that cannot reach its k-th best score.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import (
    flatten_lists,
    list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
)
from tallyhouse.llm.common.frames import hash_sample, stage
from tallyhouse.llm.common.tasks import (
    Columns,
    map_chunks,
    map_cogroups,
    numpy_columns,
    with_computed_columns,
)
from tallyhouse.operators.joins import shuffle_join

_NO_SCORE_THRESHOLD = np.iinfo(np.int64).min
_ANNULUS_ROWS = 256
_CELL_ROWS = 2048
_CHUNK_COMPONENTS = 1 << 17


class RingBounds(NamedTuple):
    """Minimum and maximum pivot distance, and maximum squared norm, of each cell or annulus."""

    inner: np.ndarray
    outer: np.ndarray
    energy: np.ndarray


@dataclass(frozen=True)
class PivotIndex:
    """Vector index. ``entries`` holds each vector with its ``pivot`` and ``distance``; other fields are per pivot."""

    entries: DataFrame
    pivots: np.ndarray
    sizes: np.ndarray
    cells: RingBounds


def quantize(embedding: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Return null if any component is null, NaN or infinite."""
    all_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def build_index(
    vectors: DataFrame, pivots: int | None = None, max_sample: int = 16_384
) -> PivotIndex:
    """Build an index from the ``vec_id`` and integer ``vector`` columns, skipping rows with nulls in either.

    The pivots are k-means centroids fitted on at most ``max_sample`` vectors. By default there is one per 2048 rows,
    up to 1024. They affect performance but not results. Shorter vectors are treated as zero-padded.
    """
    valid_df = stage(_filter_valid_vectors(vectors, "vec_id"))
    row_count, dim = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    sample = (
        hash_sample(valid_df, ["vec_id"], max_sample)
        .toArrow()["vector"]
        .combine_chunks()
    )
    centroids = _fit_k_means(
        _to_padded_matrix(sample, dim or 0).astype(float),
        pivots or min(row_count // _CELL_ROWS + 1, 1024),
    )

    def assign_pivots(batch: pa.ListArray) -> Columns:
        points = _to_padded_matrix(batch, centroids.shape[1]).astype(float)
        nearest = _assign_clusters(points, centroids)
        distances = np.linalg.norm(points - centroids[nearest], axis=1)
        return {
            "pivot": nearest,
            "distance": distances,
            "energy": np.square(points).sum(axis=1),
        }

    schema = "pivot int, distance double, energy double"
    entries = stage(
        with_computed_columns(
            valid_df, F.col("vector"), assign_pivots, schema, _CHUNK_COMPONENTS
        )
    )
    cell_stats = np.zeros((len(centroids), 4))
    stats_df = entries.groupBy("pivot").agg(
        F.count("*"), F.min("distance"), F.max("distance"), F.max("energy")
    )
    for pivot, *values in stats_df.collect():
        cell_stats[pivot] = values
    return PivotIndex(
        entries,
        centroids,
        cell_stats[:, 0].astype(np.int64),
        RingBounds(*cell_stats.T[1:]),
    )


def search(
    index: PivotIndex,
    queries: DataFrame,
    k: int,
    exclude_own: bool = False,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    ``queries`` must have a ``query_id`` and an integer ``vector``. Rows with nulls in either are skipped, and queries
    are deduplicated by id, keeping the smallest vector. ``exclude_own`` excludes indexed rows that have the query's
    id. Ties are broken by ascending ``vec_id``. Each task holds about ``block_rows`` vectors and as many queries,
    regardless of cell size. The job fails if vector norms are large enough for a score to overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    unique_queries = stage(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.min("vector").alias("vector"))
    )
    pivots = index.pivots
    cells = index.cells
    nonempty_cells = np.flatnonzero(index.sizes)

    def select_nearest_cell(points: np.ndarray, _: np.ndarray) -> np.ndarray:
        cell_mask = np.zeros((len(points), len(pivots)), bool)
        if len(nonempty_cells):
            cell_mask[
                np.arange(len(points)),
                nonempty_cells[_assign_clusters(points, pivots[nonempty_cells])],
            ] = True
        return cell_mask

    def select_candidate_cells(
        points: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        return (
            _score_bounds(points, pivots, cells) >= thresholds[:, None]
        ) & ~select_nearest_cell(points, thresholds)

    def probe_cells(
        query_df: DataFrame,
        select_cells: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> DataFrame:
        query_blocks, entry_blocks = _build_block_pairs(
            index, _route_queries(query_df, select_cells, pivots.shape[1]), block_rows
        )

        def search_cogroup(
            query_batch: pa.RecordBatch, entry_batch: pa.RecordBatch
        ) -> Columns:
            return _search_block(
                query_batch,
                entry_batch,
                pivots[entry_batch["pivot"][0].as_py()],
                k,
                exclude_own,
            )

        keys = ["pivot", "entry_block", "query_block"]
        schema = "query_id long, vec_id long, score long"
        return map_cogroups(query_blocks, entry_blocks, keys, search_cogroup, schema)

    initial_matches = stage(
        _select_top_k(
            probe_cells(
                unique_queries.withColumn("floor", F.lit(_NO_SCORE_THRESHOLD)),
                select_nearest_cell,
            ),
            k,
        )
    )
    thresholds_df = initial_matches.filter(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    bounded_queries = shuffle_join(unique_queries, thresholds_df, ["query_id"], "left")
    additional_matches = probe_cells(
        bounded_queries.withColumn(
            "floor", F.coalesce("floor", F.lit(_NO_SCORE_THRESHOLD))
        ),
        select_candidate_cells,
    )
    return _select_top_k(
        initial_matches.drop("rank").unionByName(additional_matches), k
    )


def _filter_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    non_null_df = vectors.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    return non_null_df.filter(~F.exists("vector", F.isnull))


def _route_queries(
    queries: DataFrame,
    select_cells: Callable[[np.ndarray, np.ndarray], np.ndarray],
    dim: int,
) -> DataFrame:
    """Add a ``pivots`` column listing the cells ``select_cells`` picks for each query's vector and score threshold."""

    def route_batch(batch: pa.RecordBatch) -> Columns:
        cell_mask = select_cells(
            _to_padded_matrix(batch["vector"], dim).astype(float),
            batch["floor"].to_numpy(),
        )
        pivots = list_array(
            np.nonzero(cell_mask)[1], counts_to_offsets(cell_mask.sum(axis=1))
        )
        return {
            "query_id": batch["query_id"],
            "vector": batch["vector"],
            "floor": batch["floor"],
            "pivots": pivots,
        }

    schema = "query_id long, vector array<long>, floor long, pivots array<int>"
    return stage(map_chunks(queries, route_batch, schema, _CHUNK_COMPONENTS))


def _build_block_pairs(
    index: PivotIndex, routed_queries: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split each cell's entries and queries into blocks, and replicate each block once per block on the other side."""
    probes = routed_queries.select(
        "query_id", "vector", "floor", F.explode("pivots").alias("pivot")
    )
    probe_counts = np.zeros_like(index.sizes)
    for pivot, count in probes.groupBy("pivot").count().collect():
        probe_counts[pivot] = count

    def assign_blocks(
        df: DataFrame,
        block_col: str,
        row_counts: np.ndarray,
        other_block_col: str,
        other_row_counts: np.ndarray,
    ) -> DataFrame:
        num_blocks, num_other_blocks = (
            F.lit((-(-sizes // block_rows)).tolist())[F.col("pivot")]
            for sizes in (row_counts, other_row_counts)
        )
        # Staged rows have a stable order, so the generated ids are deterministic across task retries.
        df = df.withColumn(
            block_col, F.pmod(F.hash(F.monotonically_increasing_id()), num_blocks)
        )
        return df.filter(num_other_blocks > 0).withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), num_other_blocks - 1))
        )

    return (
        assign_blocks(probes, "query_block", probe_counts, "entry_block", index.sizes),
        assign_blocks(
            index.entries, "entry_block", index.sizes, "query_block", probe_counts
        ),
    )


def _search_block(
    queries: pa.RecordBatch,
    entries: pa.RecordBatch,
    pivot: np.ndarray,
    k: int,
    exclude_own: bool,
) -> Columns:
    """For each query, scan annuli by descending score bound until the bound falls below its k-th best score."""
    entries = entries.sort_by([("distance", "ascending"), ("vec_id", "ascending")])
    vec_ids, distances, sq_norms = numpy_columns(
        entries, "vec_id", "distance", "energy"
    )
    query_ids, thresholds = (
        values.copy() for values in numpy_columns(queries, "query_id", "floor")
    )
    query_vectors = _to_padded_matrix(queries["vector"], len(pivot))
    entry_vectors = _to_padded_matrix(entries["vector"], len(pivot))
    offsets = np.arange(0, len(vec_ids), _ANNULUS_ROWS)
    annuli = RingBounds(
        distances[offsets],
        np.maximum.reduceat(distances, offsets),
        np.maximum.reduceat(sq_norms, offsets),
    )
    bounds = _score_bounds(query_vectors.astype(float), pivot[None], annuli)

    max_abs_score = math.sqrt(
        np.square(query_vectors.astype(float)).sum(axis=1).max() * sq_norms.max()
    )
    if max_abs_score >= 0.999 * 2**63:
        raise OverflowError("the vectors are too long for 64-bit scores")
    if max_abs_score < 2**52:
        # In this range doubles represent every partial sum exactly, and multiply much faster than integers.
        query_vectors = query_vectors.astype(float)
        entry_vectors = entry_vectors.astype(float)

    # Track the query index, score and vector id of each match so far, and the id that breaks ties at each threshold.
    top_matches = np.empty((3, 0), np.int64)
    tiebreak_ids = np.full(len(query_vectors), np.iinfo(np.int64).max)
    for next_annuli in np.argsort(-bounds, axis=1, kind="stable").T:
        active_queries = np.flatnonzero(
            bounds[np.arange(len(query_vectors)), next_annuli] >= thresholds
        )
        if not len(active_queries):
            break
        candidates = [top_matches]
        for annulus in np.unique(next_annuli[active_queries]):
            query_indices = active_queries[next_annuli[active_queries] == annulus]
            entry_slice = slice(offsets[annulus], offsets[annulus] + _ANNULUS_ROWS)
            scores = (
                query_vectors[query_indices] @ entry_vectors[entry_slice].T
            ).astype(np.int64)
            if exclude_own:
                scores[query_ids[query_indices, None] == vec_ids[entry_slice]] = (
                    _NO_SCORE_THRESHOLD
                )
            cutoffs = np.maximum(thresholds[query_indices], _NO_SCORE_THRESHOLD + 1)
            if (
                scores.shape[1] > k
                and (thresholds[query_indices] == _NO_SCORE_THRESHOLD).any()
            ):
                cutoffs = np.maximum(cutoffs, np.partition(scores, -k, axis=1)[:, -k])
            loses_tiebreak = (scores == thresholds[query_indices, None]) & (
                vec_ids[entry_slice] > tiebreak_ids[query_indices, None]
            )
            query_pos, entry_pos = np.nonzero(
                (scores >= cutoffs[:, None]) & ~loses_tiebreak
            )
            candidates.append(
                np.stack(
                    [
                        query_indices[query_pos],
                        scores[query_pos, entry_pos],
                        vec_ids[entry_slice][entry_pos],
                    ]
                )
            )
        top_matches = np.concatenate(candidates, axis=1)
        top_matches = top_matches[
            :, np.lexsort((top_matches[2], -top_matches[1], top_matches[0]))
        ]
        ranks = concat_ranges(1, find_runs(top_matches[0])[1])
        queries_with_k_matches, kth_scores, kth_ids = top_matches[:, ranks == k]
        thresholds[queries_with_k_matches], tiebreak_ids[queries_with_k_matches] = (
            kth_scores,
            kth_ids,
        )
        top_matches = top_matches[:, ranks <= k]
    return {
        "query_id": query_ids[top_matches[0]],
        "vec_id": top_matches[2],
        "score": top_matches[1],
    }


def _score_bounds(
    points: np.ndarray, pivots: np.ndarray, rings: RingBounds
) -> np.ndarray:
    """Return an inner product upper bound per point and ring. Pass one pivot per ring or a single shared pivot."""
    sq_norms = np.square(points).sum(axis=1, keepdims=True)
    pivot_scores = points @ pivots.T
    pivot_sq_norms = np.square(pivots).sum(axis=1)
    pivot_distance = np.sqrt(
        np.maximum(sq_norms - 2 * pivot_scores + pivot_sq_norms, 0)
    )
    min_distance = np.maximum(
        np.maximum(pivot_distance - rings.outer, rings.inner - pivot_distance), 0
    )
    bounds = np.minimum(
        (sq_norms + rings.energy - min_distance**2) / 2,
        pivot_scores + np.sqrt(sq_norms) * rings.outer,
    )
    # Add a tolerance so that rounding error never prunes a tied score.
    return bounds + 1e-6 * (sq_norms + rings.energy + pivot_sq_norms)


def _select_top_k(scored_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _fit_k_means(
    points: np.ndarray, num_clusters: int, iterations: int = 8
) -> np.ndarray:
    if not points.size:
        return np.zeros((1, points.shape[1]))
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[:num_clusters].copy()
    for _ in range(iterations):
        labels = np.concatenate(
            [
                _assign_clusters(points[i : i + 2048], centroids)
                for i in range(0, len(points), 2048)
            ]
        )
        order = np.argsort(labels, kind="stable")
        starts, sizes = find_runs(labels[order])
        centroids[labels[order[starts]]] = (
            np.add.reduceat(points[order], starts) / sizes[:, None]
        )
    return centroids


def _assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)


def _to_padded_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack integer vectors, zero-padded or truncated to ``dim``. Truncation is safe as no indexed vector is longer."""
    values, offsets = flatten_lists(vectors)
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[counts_to_group_ids(lengths), concat_ranges(0, lengths)] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix
