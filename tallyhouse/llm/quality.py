"""A quality classifier trained on trusted positive documents and an unlabelled corpus, with no negative examples.

It minimises the non-negative positive-unlabelled risk (Kiryo et al. 2017) of a linear model over surface features.
The class prior, the fraction of positives in the corpus, is found by best-bin estimation (Garg et al. 2021).
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.adam import Adam
from tallyhouse.llm.common.arrays import (
    flatten_binary,
    flatten_lists,
    list_array,
    counts_to_group_ids,
)
from tallyhouse.llm.common.frames import hash_sample, sanitize_text, spread, stage
from tallyhouse.llm.common.hashing import PrefixHashes
from tallyhouse.llm.common.tasks import Columns, sum_arrays, with_computed_columns
from tallyhouse.llm.common.words import split_words
from tallyhouse.operators.joins import shuffle_join

_SYMBOLS = "#$%&*+/<=>@[\\]^_`{|}~"
# Character classes whose ratios are used as features. Lower-case letters and non-ASCII bytes fall in a default class.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,",
    "!?",
    "'\"()-:;",
    _SYMBOLS,
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_CHARACTER_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_REPEAT_NGRAM_SIZES = (1, 3)
_NUM_FEATURES = len(_CHARACTER_CLASSES) + len(_REPEAT_NGRAM_SIZES) + 4
_SCORE_BINS = 1024
_SCORE_RANGE = 32
_WEIGHT_DECAY = 1e-3
_BOUND_FAILURE_PROB = 1e-6
_MAX_COVERAGE = 0.95
_UNTRUSTED = -1

# Maps weights to a risk and its gradient.
RiskFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class QualityModel:
    """A linear model over each feature's deviation above and below ``centre``, its mean among trusted documents."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """Return the design matrix: an intercept and the positive and negative parts of each arcsinh-scaled deviation."""
        deviation = np.arcsinh((features - self.centre) / self.scale)
        return np.column_stack(
            [np.ones(len(features)), deviation.clip(min=0), (-deviation).clip(min=0)]
        )


def fit_quality_model(
    documents: DataFrame, trusted: DataFrame, max_sample: int = 20_000, passes: int = 3
) -> QualityModel:
    """Fit a model using documents whose ``doc_id`` is in ``trusted`` as positives and all documents as unlabelled data.

    The positive risk is computed over at most ``max_sample`` trusted documents. The unlabelled risk and the prior cover
    the whole corpus: each of the ``passes`` computes that risk and its gradient in Spark, and the optimiser steps in
    between use a sample of ``max_sample`` documents, corrected to match the full-corpus values. Texts without words
    are excluded. With no trusted documents, the model scores all other texts 0.5.
    """

    def featurise(texts: pa.Array) -> Columns:
        features = extract_text_features(texts).astype(np.float32)
        return {
            "features": list_array(
                features.ravel(), np.arange(len(texts) + 1) * _NUM_FEATURES
            )
        }

    texts = spread(documents.select("doc_id", "text"))
    featurised = with_computed_columns(
        texts, sanitize_text(), featurise, "features array<float>"
    ).drop("text")
    labelled = shuffle_join(
        featurised,
        trusted.select("doc_id", F.lit(True).alias("good")).distinct(),
        ["doc_id"],
        "left",
    )
    fold_col = F.when(
        F.col("good"), F.pmod(F.hash("features"), F.lit(max(passes, 2)))
    ).otherwise(_UNTRUSTED)
    corpus = stage(
        labelled.select("doc_id", "features", fold_col.alias("fold"))
    ).filter(F.col("features")[0] > 0)
    positives, folds = _sample_features(
        corpus.filter(F.col("fold") != _UNTRUSTED), max_sample
    )
    unlabelled, _ = _sample_features(corpus, max_sample)
    if not (len(positives) and len(unlabelled)):
        return QualityModel(
            np.zeros(_NUM_FEATURES),
            np.ones(_NUM_FEATURES),
            np.zeros(2 * _NUM_FEATURES + 1),
            0.5,
        )

    model = QualityModel(
        positives.mean(axis=0),
        3 * positives.std(axis=0) + 0.05,
        np.zeros(2 * _NUM_FEATURES + 1),
        0.5,
    )
    positives = model.inputs(positives)
    unlabelled = model.inputs(unlabelled)
    unlabelled_risk_fn = partial(_logistic_risk, unlabelled, label=-1)
    prior_estimates = []
    # Training positives score higher than unseen ones, so each pass holds out a fold to estimate the prior.
    for fold in np.unique(folds)[:passes] if np.ptp(folds) else ():
        model = _minimise_risk(model, positives[folds != fold], unlabelled_risk_fn)
        unlabelled_risk_fn, histograms = _evaluate_corpus(
            corpus.drop("doc_id"), model, unlabelled, fold
        )
        prior_estimates.append(estimate_prior(*histograms))
        model = replace(model, prior=float(np.mean(prior_estimates)))
    return _minimise_risk(model, positives, unlabelled_risk_fn)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1; higher means more likely to be good. Texts without words score 0."""

    def score_batch(texts: pa.Array) -> Columns:
        features = extract_text_features(texts)
        return {
            "score": np.where(
                features[:, 0] > 0,
                _sigmoid(model.inputs(features) @ model.weights),
                0.0,
            )
        }

    return with_computed_columns(
        spread(documents), sanitize_text(), score_batch, "score double"
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return each text's log word count, log mean word length, and the square roots of several ratios.

    The ratios cover each character class, short words, consecutive duplicate words, and repeated word n-grams.
    """
    data, offsets = flatten_binary(texts)
    text_sizes = np.diff(offsets)
    num_classes = len(_CHARACTER_CLASSES) + 1
    bin_ids = np.repeat(
        np.arange(len(texts)) * num_classes, text_sizes
    ) + _BYTE_TO_CLASS.take(data)
    class_counts = np.bincount(bin_ids, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )[:, 1:]

    words = split_words(texts)
    text_ids = counts_to_group_ids(words.counts)
    word_lengths = words.ends - words.starts

    def average_per_word(
        group_ids: np.ndarray, values: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(group_ids, values, len(texts)) / np.maximum(words.counts, 1)

    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    ratios = [
        class_counts / np.maximum(text_sizes, 1)[:, None],
        average_per_word(text_ids[word_lengths <= 3]),
        average_per_word(text_ids[1:][repeats_previous]),
    ]
    prefix_hashes = PrefixHashes(words.hashes)
    for ngram_size in _REPEAT_NGRAM_SIZES:
        hashes = prefix_hashes.sliding(ngram_size)
        start_text_ids = text_ids[: len(hashes)]
        end_text_ids = text_ids[ngram_size - 1 :]
        keys = np.sort(
            (start_text_ids << 40 | (hashes >> np.uint64(24)).view(np.int64))[
                start_text_ids == end_text_ids
            ]
        )
        ratios.append(average_per_word(keys[1:][keys[1:] == keys[:-1]] >> 40))
    log_features = [
        np.log1p(words.counts),
        np.log1p(average_per_word(text_ids, word_lengths)),
    ]
    return np.column_stack([*log_features, np.sqrt(np.column_stack(ratios))])


def estimate_prior(positive_counts: np.ndarray, unlabelled_counts: np.ndarray) -> float:
    """Estimate the fraction of positives among unlabelled rows from two score histograms.

    Above a threshold that almost no negatives reach, the fraction of unlabelled rows is the prior times the fraction
    of positives. The threshold is chosen to minimise an upper confidence bound on that ratio.
    """
    # In expectation, k / (n + 1) of all positives score at least as high as the k-th highest of n samples.
    positive_tail = np.cumsum(positive_counts[::-1]) / (positive_counts.sum() + 1)
    unlabelled_tail = np.cumsum(unlabelled_counts[::-1]) / unlabelled_counts.sum()
    margin = sum(
        math.sqrt(-math.log(_BOUND_FAILURE_PROB) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    # Ignore the lowest-scoring positives, which may be outliers that overlap with the negatives.
    valid_bins = (positive_tail > 0) & (
        positive_tail <= max(_MAX_COVERAGE, positive_tail[positive_tail > 0].min())
    )
    positive_tail = positive_tail[valid_bins]
    unlabelled_tail = unlabelled_tail[valid_bins]
    best_bin = np.argmin((unlabelled_tail + margin) / positive_tail)
    return float(min(unlabelled_tail[best_bin] / positive_tail[best_bin], 1))


def _minimise_risk(
    model: QualityModel,
    positives: np.ndarray,
    unlabelled_risk_fn: RiskFunction,
    steps: int = 200,
) -> QualityModel:
    """Minimise ``prior * R(positives, +1) + max(0, R(unlabelled, -1) - prior * R(positives, -1))``."""
    weights = model.weights.copy()
    optimizer = Adam([weights])
    for step in range(steps):
        _, positive_gradient = _logistic_risk(positives, weights, 1)
        correction_risk, correction_gradient = _logistic_risk(positives, weights, -1)
        unlabelled_risk, unlabelled_gradient = unlabelled_risk_fn(weights)
        negative_gradient = unlabelled_gradient - model.prior * correction_gradient
        # A negative-class risk estimate below zero indicates overfitting, so use gradient ascent to raise it.
        is_overfitting = unlabelled_risk < model.prior * correction_risk
        gradient = (
            -negative_gradient
            if is_overfitting
            else model.prior * positive_gradient + negative_gradient
        )
        gradient[1:] += _WEIGHT_DECAY * weights[1:]
        optimizer.descend([gradient], rate=0.1 * (1 - step / steps))
    return replace(model, weights=weights)


def _evaluate_corpus(
    corpus: DataFrame, model: QualityModel, sample: np.ndarray, fold: int
) -> tuple[RiskFunction, np.ndarray]:
    """Return the risk function for the corpus labelled as negative, exact to first order at the model's weights.

    Also returns score histograms for the held-out fold of trusted documents and for all documents.
    """

    def summarise(chunk: pa.RecordBatch) -> np.ndarray:
        inputs = model.inputs(_to_feature_matrix(chunk["features"]))
        logits = inputs @ model.weights
        is_held_out = chunk["fold"].to_numpy() == fold
        risk_sums = np.append(*_logistic_risk(inputs, model.weights, -1)) * len(inputs)
        return np.concatenate(
            [_score_histogram(logits[is_held_out]), _score_histogram(logits), risk_sums]
        )

    totals = sum_arrays(corpus, summarise, 2 * _SCORE_BINS + 1 + len(model.weights))
    histograms = totals[: 2 * _SCORE_BINS].reshape(2, -1)
    sums = totals[2 * _SCORE_BINS :]
    # Round so that the model does not depend on task completion order.
    sampling_error = np.round(
        sums / histograms[1].sum()
        - np.append(*_logistic_risk(sample, model.weights, -1)),
        8,
    )

    def compute_corrected_risk(weights: np.ndarray) -> tuple[float, np.ndarray]:
        risk, gradient = _logistic_risk(sample, weights, -1)
        return (
            risk + sampling_error[0] + sampling_error[1:] @ (weights - model.weights),
            gradient + sampling_error[1:],
        )

    return compute_corrected_risk, histograms


def _logistic_risk(
    inputs: np.ndarray, weights: np.ndarray, label: int
) -> tuple[float, np.ndarray]:
    margins = label * (inputs @ weights)
    return np.logaddexp(0, -margins).mean(), -label * (
        _sigmoid(-margins) @ inputs
    ) / len(inputs)


def _score_histogram(logits: np.ndarray) -> np.ndarray:
    return np.histogram(
        logits.clip(-_SCORE_RANGE, _SCORE_RANGE),
        _SCORE_BINS,
        (-_SCORE_RANGE, _SCORE_RANGE),
    )[0]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-700, 700)))


def _sample_features(corpus: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sample features and folds. Sampling uses the id so duplicates are drawn independently; ordering does not."""
    sample = hash_sample(corpus, ["doc_id", "features"], size).withColumn(
        "rank", F.xxhash64("features")
    )
    sample = sample.toArrow().sort_by("rank")
    return (
        _to_feature_matrix(sample["features"].combine_chunks()),
        sample["fold"].to_numpy(),
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return flatten_lists(features)[0].reshape(-1, _NUM_FEATURES).astype(np.float64)
