import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import vector_search
from tallyhouse.llm.vector_search import build_index, quantize, search
from tests.support import evaluate, make_df, collect_sorted_rows

SCHEMA = "vec_id long, vector array<long>"


def top_k_by_brute_force(rows, queries, k):
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in rows
            if id_ != query_id
        )
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(scored[:k], 1)
        )


def run_search(rows, queries, k, pivots=None, **options):
    index = build_index(make_df(SCHEMA, rows), pivots, max_sample=300)
    return collect_sorted_rows(
        search(
            index,
            make_df(SCHEMA, queries).toDF("query_id", "vector"),
            k,
            exclude_own=True,
            **options
        )
    )


def make_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 8))
    centroids *= 300 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return (centroids[rng.integers(0, 12, 2400)] + rng.normal(0, 4, (2400, 8))).astype(
        int
    )


VECTOR_DATASETS = {
    "clusters": make_clustered_vectors(),
    "ties": np.random.default_rng(1).integers(-1, 2, (1500, 3)),
    "uneven lengths": np.random.default_rng(2).integers(-9, 9, (1500, 2))
    * np.arange(1500)[:, None],
    "one hot vector": np.where(
        np.arange(2400)[:, None] % 3 == 0, 200, make_clustered_vectors()
    ),
    "beyond doubles": 10**9 + np.random.default_rng(3).integers(0, 3, (600, 4)),
}


@pytest.mark.parametrize("name", VECTOR_DATASETS)
def test_search_matches_brute_force(name):
    rows = list(enumerate(VECTOR_DATASETS[name].tolist()))
    pivots, block_rows = (20, 70) if "cluster" in name or "hot" in name else (2, 8192)
    actual = run_search(rows, rows[::20], 5, pivots, block_rows=block_rows)
    assert actual == list(top_k_by_brute_force(rows, rows[::20], 5))


def test_score_bounds_prune_most_cells_for_clustered_vectors():
    vectors = make_clustered_vectors()
    index = build_index(make_df(SCHEMA, list(enumerate(vectors.tolist()))), pivots=24)
    fifth_best = np.sort(vectors[:100] @ vectors.T)[:, -5]
    assert (
        np.mean(
            vector_search._score_bounds(vectors[:100], index.pivots, index.cells)
            >= fifth_best[:, None]
        )
        < 0.25
    )


def test_search_handles_edge_case_vectors():
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, -1, 5])]
    rows = [*valid_rows, (5, None), (6, [1, None]), (None, [9, 9])]
    expected = top_k_by_brute_force(valid_rows, dict(valid_rows).items(), 9)
    assert run_search(rows, rows, 9) == list(expected)


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])]
)
def test_search_returns_empty_without_candidates_or_queries(rows, queries):
    assert run_search(rows, queries, 5) == []


def test_quantize_floors_values_and_returns_null_for_non_finite_vectors():
    embeddings = [[0.999, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    assert evaluate(quantize(F.col("x"), 256), "array<float>", embeddings) == [
        [255, -1],
        [],
        None,
        None,
        None,
        None,
    ]
