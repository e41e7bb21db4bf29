"""Toxic passage detection using maximal-scoring segments of word log-odds.

Words are scored by their log-odds in toxic versus clean text under a Dirichlet prior (Monroe et al. 2008). A single
pass finds all maximal-scoring segments (Ruzzo and Tompa 1999). Segment scores in clean text follow an extreme value
distribution (Karlin and Altschul 1990, 1993), which gives the length-adjusted significance of each passage and a
combined p-value for the text.
"""

import math
from collections import defaultdict
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import (
    list_array,
    counts_to_group_ids,
    lookup_sorted,
    find_runs,
)
from tallyhouse.llm.common.frames import hash_sample, sanitize_text, spread, stage
from tallyhouse.llm.common.tasks import (
    Columns,
    map_chunks,
    numpy_columns,
    with_computed_columns,
)
from tallyhouse.llm.common.words import split_words
from tallyhouse.operators.joins import lookup_join

_COUNT_COLS = ("corpus", "toxic", "clean", "toxic_uses", "clean_uses")
# Words are truncated to this length as language-agnostic stemming, which groups inflections and compounds.
_STEM_CHARS = 6
# Maximum occurrences of a word per text that count towards its significance test.
_MAX_USES_PER_TEXT = 2
_FLAT_PRIOR = 0.5
_MIN_LOG_ODDS = 2.0
_SIMULATED_HITS = 20_000
_MAX_P_THRESHOLD = 0.01
_MAX_THRESHOLD_HALVINGS = 40
_PASSAGE_SCHEMA = "struct<start: long, end: long, log_odds: double, expect: double>"
_RESULT_SCHEMA = f"score double, p_value double, passages array<{_PASSAGE_SCHEMA}>"


class Segment(NamedTuple):
    """A span of words from hit index ``first`` to ``last`` (inclusive), with its total score."""

    first: int
    last: int
    score: float


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted word hashes with their log-odds, the out-of-vocabulary log-odds, and the extreme value distribution.

    A clean text of ``n`` words is expected to have ``rate * n * exp(-s)`` segments that score ``s`` or more.
    ``decisive_p`` is the p-value threshold that best separates the labelled toxic and clean texts.
    """

    terms: np.ndarray
    log_odds: np.ndarray
    other_log_odds: float = -1.0
    rate: float = 1.0
    decisive_p: float = _MAX_P_THRESHOLD


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 200_000,
    max_terms: int = 100_000,
    prior_words: float = 1000.0,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` of the ``labels``, which have ``doc_id`` and ``toxic`` (0 or 1).

    The prior adds a pseudocount of 0.5 per word, plus ``prior_words`` pseudocounts distributed by corpus frequency.
    Up to ``max_terms`` words that are significantly more frequent in toxic texts get individual scores; all others
    share a default score. Null labels are ignored, and conflicting labels resolve to toxic. If either class is
    missing, the model flags nothing as toxic.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("label"))
        .dropna()
    )
    doc_labels = stage(hash_sample(doc_labels, ["doc_id"], max_labelled))
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    texts = (
        lookup_join(texts, doc_labels, ["doc_id"], "left")
        .select("text", "label")
        .fillna({"label": -1})
    )
    counts = map_chunks(
        spread(texts),
        _count_words,
        ", ".join(f"{name} long" for name in ("term", *_COUNT_COLS)),
        4 << 20,
    )
    counts = stage(
        counts.groupBy("term").agg(*(F.sum(name).alias(name) for name in _COUNT_COLS))
    )
    totals = counts.agg(*(F.sum(name).alias(name) for name in _COUNT_COLS)).first()
    if not (totals.toxic and totals.clean):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0))

    prior = _FLAT_PRIOR + prior_words * F.col("corpus") / totals.corpus
    prob_cols = {
        f"in_{name}": (F.col(name) + prior) / (totals[name] + prior_words)
        for name in ("toxic", "clean")
    }
    g_statistic = _likelihood_ratio(
        totals.toxic_uses / (totals.toxic_uses + totals.clean_uses)
    )
    # Bayesian information criterion: a word's likelihood gain must cover the penalty for an extra parameter.
    is_significant = g_statistic >= math.log(totals.toxic + totals.clean)
    lexicon = counts.withColumns(prob_cols).filter(
        is_significant & (F.log("in_toxic") - F.log("in_clean") >= _MIN_LOG_ODDS)
    )
    lexicon = (
        lexicon.orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
        .select("term", *prob_cols)
        .toArrow()
    )
    terms, toxic_probs, clean_probs = numpy_columns(lexicon, "term", *prob_cols)
    order = np.argsort(terms.view(np.uint64))
    model = _calibrate(
        terms.view(np.uint64)[order], toxic_probs[order], clean_probs[order]
    )
    return replace(
        model,
        decisive_p=_tune_p_threshold(
            score_toxicity(texts.filter(F.col("label") >= 0), model)
        ),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add ``passages``, ``p_value`` and ``score`` columns in a single pass over each full text.

    Passages are the maximal segments whose E-value (``expect``, the expected count in a clean text of equal length)
    is at most ``significance``, with character offsets ``[start, end)``. ``p_value`` is the probability that a clean
    text's segments score at least as high in combination. ``score`` decreases from 1 to 0 as ``p_value`` increases,
    and is about 0.5 at the model's ``decisive_p``. A text with no toxic words, or no words at all, has no passages
    and scores 0.
    """

    def score_batch(texts: pa.Array) -> Columns:
        words = split_words(texts, _STEM_CHARS)
        term_ids = lookup_sorted(model.terms, words.hashes)
        hits = np.flatnonzero(term_ids >= 0)
        row_ids = np.searchsorted(words.offsets, hits, "right") - 1
        hit_scores = model.log_odds[term_ids[hits]]
        p_values = np.ones(len(texts))
        matches = defaultdict(list)
        lengths = words.counts
        for start, count in zip(*find_runs(row_ids)):
            row_id, positions = row_ids[start], hits[start : start + count]
            segments = find_maximal_segments(
                positions, hit_scores[start : start + count], model.other_log_odds
            )
            normalized_scores = [
                segment.score - math.log(model.rate * lengths[row_id])
                for segment in segments
            ]
            p_values[row_id] = combined_p_value(normalized_scores)
            for (first, last, score), normalized_score in zip(
                segments, normalized_scores
            ):
                if math.exp(-normalized_score) <= significance:
                    matches["words"].append((row_id, positions[first], positions[last]))
                    matches["figures"].append((score, math.exp(-normalized_score)))
        row_ids, first_words, last_words = (
            np.array(matches["words"], np.int64).reshape(-1, 3).T
        )
        log_odds, e_values = np.array(matches["figures"]).reshape(-1, 2).T
        starts = words.character_positions(row_ids, words.starts[first_words])
        ends = words.character_positions(row_ids, words.ends[last_words])
        passages = pa.record_batch(
            {"start": starts, "end": ends, "log_odds": log_odds, "expect": e_values}
        )
        return {
            "score": (1 - p_values) * model.decisive_p / (model.decisive_p + p_values),
            "p_value": p_values,
            "passages": list_array(
                passages.to_struct_array(),
                np.searchsorted(row_ids, np.arange(len(texts) + 1)),
            ),
        }

    return with_computed_columns(
        spread(documents), sanitize_text(), score_batch, _RESULT_SCHEMA
    )


def find_maximal_segments(
    positions: np.ndarray, hit_scores: np.ndarray, other_score: float
) -> list[Segment]:
    """Find all maximal-scoring segments, in time linear in the number of hits.

    Words at the ascending ``positions`` have positive ``hit_scores``; all others have the negative ``other_score``.
    """
    cumulative_scores = np.cumsum(hit_scores) + other_score * (
        positions - positions[:1] - np.arange(len(positions))
    )
    # Each candidate segment holds its first and last hit, the cumulative score before and after it, and the index of
    # the nearest earlier segment with a lower starting score.
    stack = []
    for hit, (low, high) in enumerate(
        zip((cumulative_scores - hit_scores).tolist(), cumulative_scores.tolist())
    ):
        first = hit
        while True:
            predecessor = len(stack) - 1
            while predecessor >= 0 and stack[predecessor][2] >= low:
                predecessor = stack[predecessor][4]
            if predecessor < 0 or stack[predecessor][3] >= high:
                break
            first, low = stack[predecessor][0], stack[predecessor][2]
            del stack[predecessor:]
        stack.append((first, hit, low, high, predecessor))
    return [Segment(first, last, high - low) for first, last, low, high, _ in stack]


def combined_p_value(normalized_scores: list[float]) -> float:
    """Return the combined p-value of a text's top segments from their normalized scores (negative log E-values).

    The top ``r`` scores sum to at least ``t`` with probability about ``exp(-t) * t**(r - 1) / (r! * (r - 1)!)``. The
    most significant ``r`` is used, and each additional segment doubles the p-value to correct for multiple testing.
    """
    total, *remaining_scores = sorted(normalized_scores, reverse=True)
    min_p_value = -math.expm1(-math.exp(-total))
    for count, score in enumerate(remaining_scores, 2):
        total += score
        if score <= 0 or total <= count:
            break
        log_p_value = (
            (count - 1) * math.log(2 * total)
            - total
            - math.lgamma(count + 1)
            - math.lgamma(count)
        )
        min_p_value = min(min_p_value, math.exp(min(log_p_value, 0)))
    return min_p_value


def _count_words(chunk: pa.RecordBatch) -> Columns:
    """Count each word in a chunk, overall and per class. The ``*_uses`` counts are capped per text."""
    words = split_words(chunk["text"], _STEM_CHARS)
    labels = chunk["label"].to_numpy()
    encoded = pa.array(words.hashes.view(np.int64)).dictionary_encode()
    term_ids = encoded.indices.to_numpy()
    n_terms = len(encoded.dictionary)
    row_ids = counts_to_group_ids(words.counts)
    counts = {
        "term": encoded.dictionary,
        "corpus": np.bincount(term_ids, minlength=n_terms),
    }
    for name, label in (("toxic", 1), ("clean", 0)):
        class_mask = np.repeat(labels == label, words.counts)
        row_term_keys = np.sort(row_ids[class_mask] << 32 | term_ids[class_mask])
        counts[name] = np.bincount(term_ids[class_mask], minlength=n_terms)
        run_starts, run_lengths = find_runs(row_term_keys)
        capped_term_ids = np.repeat(
            row_term_keys[run_starts] & 0xFFFFFFFF,
            run_lengths.clip(max=_MAX_USES_PER_TEXT),
        )
        counts[f"{name}_uses"] = np.bincount(capped_term_ids, minlength=n_terms)
    return counts


def _likelihood_ratio(toxic_share: float) -> Column:
    """Return the G-test statistic of a word's capped toxic and clean counts against the overall ``toxic_share``."""
    total_count = F.col("toxic_uses") + F.col("clean_uses")

    def g_test_term(observed: Column, share: float) -> Column:
        return F.when(
            observed > 0, 2 * observed * F.log(observed / (total_count * share))
        ).otherwise(0.0)

    return g_test_term(F.col("toxic_uses"), toxic_share) + g_test_term(
        F.col("clean_uses"), 1 - toxic_share
    )


def _calibrate(
    terms: np.ndarray, toxic_probs: np.ndarray, clean_probs: np.ndarray
) -> ToxicityModel:
    """Fit the extreme value distribution to the upper tail of segment scores in one long simulated clean text."""
    if not len(terms):
        return ToxicityModel(terms, np.empty(0))
    log_odds = np.log(toxic_probs / clean_probs)
    toxic_mass = min(toxic_probs.sum(), 0.99)
    clean_mass = min(clean_probs.sum(), 0.5)
    other_log_odds = math.log((1 - toxic_mass) / (1 - clean_mass))
    rng = np.random.default_rng(0)
    positions = np.cumsum(rng.geometric(clean_mass, _SIMULATED_HITS))
    hit_scores = rng.choice(
        log_odds, _SIMULATED_HITS, p=clean_probs / clean_probs.sum()
    )
    scores = np.sort(
        [
            segment.score
            for segment in find_maximal_segments(positions, hit_scores, other_log_odds)
        ]
    )[::-1]
    # For log-odds, the mean of exp(score) in clean text is 1. This fixes the scale, so only the rate needs fitting.
    tail = scores[: max(len(scores) // 10, 1)]
    rate = np.median(np.arange(1, len(tail) + 1) * np.exp(tail)) / positions[-1]
    return ToxicityModel(terms, log_odds, other_log_odds, float(rate))


def _tune_p_threshold(labelled: DataFrame) -> float:
    """Return the p-value threshold with the best accuracy on the labelled texts, searching over successive halvings."""
    halvings = F.floor(F.log2(_MAX_P_THRESHOLD / F.greatest("p_value", F.lit(1e-300))))
    capped_halvings = F.least(halvings, F.lit(_MAX_THRESHOLD_HALVINGS)).alias("passed")
    net_gains = np.zeros(_MAX_THRESHOLD_HALVINGS + 1)
    for level, net_gain in (
        labelled.groupBy(capped_halvings).agg(F.sum(2 * F.col("label") - 1)).collect()
    ):
        net_gains[: max(level + 1, 0)] += net_gain
    return _MAX_P_THRESHOLD / 2 ** int(net_gains.argmax())
