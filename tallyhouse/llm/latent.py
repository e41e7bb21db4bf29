"""Latent semantic analysis of passage TF-IDF vectors using a distributed randomised SVD (Halko et al. 2011).

Words are hashed into ``NUM_TERMS`` term ids. A passage is a row of ``PASSAGE_WORDS`` terms, with ``NO_TERM`` marking
duplicates and padding. Its vector holds the inverse passage frequency of each term it contains.
Full texts are vectorised the same way.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from tallyhouse.llm.common.arrays import (
    flatten_lists,
    list_array,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from tallyhouse.llm.common.tasks import Columns, map_chunks, sum_arrays
from tallyhouse.llm.common.words import Words, split_words

PASSAGE_WORDS = 32
STRIDE = PASSAGE_WORDS // 2
NUM_TERMS = NO_TERM = 1 << 14
_OVERSAMPLING = 16
_ROW_BATCH_SIZE = 512


class Passages(NamedTuple):
    """The term ids of each passage, with the index of its source text and its starting word offset in that text."""

    terms: np.ndarray
    owners: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class LatentSpace:
    """IDF weights and right singular vectors, indexed by term id. Both end with a zero entry for ``NO_TERM``."""

    idf: np.ndarray
    basis: np.ndarray

    def embed(self, terms: np.ndarray) -> np.ndarray:
        """Project L2-normalised passage TF-IDF vectors. Dot products of the results approximate cosine similarity."""
        vectors = _sum_rows(self.basis * self.idf[:, None], terms)
        vectors /= self.norms(terms)[:, None]
        return vectors

    def norms(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        return np.sqrt(np.square(self.idf).take(terms).sum(axis=1))


def split_passages(words: Words) -> Passages:
    """Split each text into half-overlapping passages, aligning the last to its end. Texts with no words yield none."""
    word_counts = words.counts
    passage_counts = np.where(
        word_counts > 0, 1 - (-np.maximum(word_counts - PASSAGE_WORDS, 0) // STRIDE), 0
    )
    text_indices = counts_to_group_ids(passage_counts)
    starts = np.minimum(
        concat_ranges(0, passage_counts) * STRIDE,
        np.maximum(word_counts - PASSAGE_WORDS, 0)[text_indices],
    )
    padded_terms = np.pad(_to_term_ids(words), (0, PASSAGE_WORDS))
    terms = sliding_window_view(padded_terms, PASSAGE_WORDS)[
        words.offsets[text_indices] + starts
    ]
    terms[np.arange(PASSAGE_WORDS) >= word_counts[text_indices][:, None]] = NO_TERM
    terms.sort(axis=1)
    terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = NO_TERM
    return Passages(terms, text_indices, starts)


def extract_passage_terms(texts: DataFrame) -> DataFrame:
    """Return one row of ``terms`` for each passage in the ``text`` column."""

    def extract_terms(chunk: pa.RecordBatch) -> Columns:
        terms = split_passages(split_words(chunk["text"])).terms
        return {
            "terms": list_array(
                terms.ravel().astype(np.int16),
                np.arange(len(terms) + 1) * PASSAGE_WORDS,
            )
        }

    return map_chunks(texts.select("text"), extract_terms, "terms array<smallint>")


def extract_text_terms(texts: DataFrame) -> DataFrame:
    """Return the distinct ``terms`` of each full ``text``, skipping texts with no words."""

    def extract_distinct_terms(chunk: pa.RecordBatch) -> Columns:
        words = split_words(chunk["text"])
        text_term_keys = np.sort(
            counts_to_group_ids(words.counts) * NUM_TERMS + _to_term_ids(words)
        )
        text_term_keys = text_term_keys[find_runs(text_term_keys)[0]]
        return {
            "terms": list_array(
                (text_term_keys & NUM_TERMS - 1).astype(np.int16),
                counts_to_offsets(find_runs(text_term_keys // NUM_TERMS)[1]),
            )
        }

    return map_chunks(
        texts.select("text"), extract_distinct_terms, "terms array<smallint>"
    )


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Return the smoothed IDF of each term, treating every passage in the ``text`` column as a document."""

    def count_terms(chunk: pa.RecordBatch) -> np.ndarray:
        terms = split_passages(split_words(chunk["text"])).terms
        return np.append(
            np.bincount(terms.ravel(), minlength=NUM_TERMS)[:NUM_TERMS], len(terms)
        )

    counts = sum_arrays(texts, count_terms, NUM_TERMS + 1, np.int64)
    return np.append(np.log((counts[-1] + 2) / (counts[:-1] + 1)), 0).astype(np.float32)


def randomised_svd(
    rows: DataFrame, idf: np.ndarray, rank: int, power_iterations: int = 1
) -> LatentSpace:
    """Compute the top right singular vectors of ``A``, whose rows are unit TF-IDF vectors scaled by ``weight``.

    Each pass computes ``A.T @ A @ Q`` on the executors, and only that fixed-size product is collected to the driver.
    """
    sketch_size = min(rank + _OVERSAMPLING, NUM_TERMS)
    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, sketch_size), np.float32
    )
    product = _gram_product(rows, idf, basis)
    for _ in range(power_iterations):
        basis = _orthonormalize(product)
        product = _gram_product(rows, idf, basis)
    # The Nyström method (Halko et al., algorithm 5.5) ranks the components of the last product without another pass.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T.astype(np.float64) @ product)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-6
    singular_vectors = _orthonormalize(
        product
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
    )
    return LatentSpace(
        idf, np.pad(singular_vectors[:, ::-1][:, :rank], ((0, 1), (0, 0)))
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return an orthonormal basis of the column space, by ascending singular value. It may have fewer columns."""
    matrix = matrix.astype(np.float64)
    eigenvalues, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-11
    return (
        matrix
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant]))
    ).astype(np.float32)


def _gram_product(rows: DataFrame, idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    weighted_basis = np.pad(basis, ((0, 1), (0, 0))) * idf[:, None]

    def compute_partial_product(chunk: pa.RecordBatch) -> np.ndarray:
        terms, offsets = flatten_lists(chunk["terms"])
        row_lengths = np.diff(offsets)
        squared_norms = np.add.reduceat(np.square(idf).take(terms), offsets[:-1])
        projections = _sum_groups(weighted_basis, terms, row_lengths)
        projections *= (chunk["weight"].to_numpy() ** 2 / squared_norms)[:, None]
        rows_by_term = counts_to_group_ids(row_lengths)[stable_argsort(terms)]
        return (
            _sum_groups(
                projections,
                rows_by_term,
                np.bincount(terms, minlength=NUM_TERMS)[:NUM_TERMS],
            )
            * idf[:NUM_TERMS, None]
        )

    return sum_arrays(rows, compute_partial_product, basis.size, np.float32).reshape(
        basis.shape
    )


def _to_term_ids(words: Words) -> np.ndarray:
    return (words.hashes & np.uint64(NUM_TERMS - 1)).astype(np.int32)


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each row of ``indices``, in batches that fit in the CPU cache."""
    sums = np.empty((len(indices), matrix.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    batch_size = max(_ROW_BATCH_SIZE // len(ones), 1)
    for start in range(0, len(indices), batch_size):
        np.matmul(
            ones,
            matrix.take(indices[start : start + batch_size], axis=0),
            out=sums[start : start + batch_size],
        )
    return sums


def _sum_groups(
    matrix: np.ndarray, indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Like :func:`_sum_rows`, for consecutive variable-length groups of ``indices``. Groups are batched by size."""
    starts = counts_to_offsets(group_sizes)
    sums = np.zeros((len(group_sizes), matrix.shape[1]), np.float32)
    for size in np.unique(group_sizes[group_sizes > 0]):
        group_ids = np.flatnonzero(group_sizes == size)
        sums[group_ids] = _sum_rows(
            matrix, indices[starts[group_ids, None] + np.arange(size)]
        )
    return sums
