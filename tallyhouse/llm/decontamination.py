"""Benchmark decontamination: detect documents that contain a benchmark item, verbatim or paraphrased.

Every document passage is compared with the benchmark passages by cosine similarity in a latent semantic space. This
can miss short quotes that cover only a small part of a passage, so word n-grams are also looked up by hash. The
context around each candidate is then verified against the full item using the longest common subsequence, the longest
contiguous match and the item's answer. The benchmark is sent to the executors, so the search does not shuffle documents.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import (
    counts_to_group_ids,
    lookup_sorted,
    concat_ranges,
    find_runs,
    slices_by_weight,
)
from tallyhouse.llm.common.frames import (
    document_key_columns,
    filter_by_operator,
    sanitize_text,
    spread,
    stage,
    join_findings,
)
from tallyhouse.llm.common.hashing import PrefixHashes
from tallyhouse.llm.common.tasks import Columns, map_chunks
from tallyhouse.llm.common.words import Words, split_words
from tallyhouse.llm.latent import (
    PASSAGE_WORDS,
    STRIDE,
    LatentSpace,
    Passages,
    split_passages,
    compute_idf,
    extract_passage_terms,
    randomised_svd,
    extract_text_terms,
)
from tallyhouse.operators.reshape import union_all

_LEAK_FIELDS = {
    "item_id": "long",
    "cosine": "double",
    "overlap": "double",
    "quoted": "boolean",
    "answer_found": "boolean",
}
_COSINE_BATCH_SIZE = 1 << 18
_QUOTE_BATCH_SIZE = 1 << 13
_MIN_TERMS_PER_TASK = 1 << 18
_MAX_TERMS_PER_TASK = 1 << 23
_ITEM_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class LeakRule:
    """Settings for detecting leaked benchmark items. ``overlap`` is the fraction of an item's words matched in order.

    A span is a leak if its overlap reaches ``copy_overlap``, if it reaches ``paraphrase_overlap`` and contains the
    answer, or if it quotes ``excerpt_words`` consecutive words of the item. An item with no ``answer`` falls back to
    its last ``answer_words`` words. Matches shorter than ``min_common_words`` count only if they are the entire item,
    verbatim. Items shorter than ``min_item_words`` are skipped because they could match by chance.

    All quotes are verified, as are passages whose similarity reaches ``min_cosine``. The latent space has ``rank``
    dimensions and is fitted on all benchmark passages and the full text of every document. The benchmark is processed
    in blocks of about ``block_bytes``, with one corpus scan per block.
    """

    copy_overlap: float = 0.75
    paraphrase_overlap: float = 0.5
    excerpt_words: int = 13
    answer_words: int = 3
    min_common_words: int = 8
    min_item_words: int = 5
    min_cosine: float = 0.3
    rank: int = 128
    block_bytes: int = 4 << 20


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` column with the evidence for each benchmark item in a document.

    ``benchmark`` has ``item_id``, ``text`` and an optional ``answer``. Case and punctuation are ignored. Each row is
    evaluated on its own full text. Null or empty texts are never flagged, and an empty benchmark flags no rows.
    """
    texts = spread(documents.select("doc_id", "text")).select(
        *document_key_columns(), sanitize_text().alias("text")
    )
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.alias("answer")
    )
    items = stage(
        items.withColumns(
            {name: sanitize_text(name) for name in ("text", "answer")}
        ).distinct()
    )
    schema = ", ".join(
        ["doc_id long", "text_hash long", *map(" ".join, _LEAK_FIELDS.items())]
    )

    leak_dfs = [documents.sparkSession.createDataFrame([], schema).limit(0)]
    if space := _fit_latent_space(texts, items, rule):
        total_bytes = F.sum(
            F.octet_length("text") + F.octet_length("answer") + _ITEM_OVERHEAD_BYTES
        )
        num_blocks = math.ceil(items.agg(total_bytes).first()[0] / rule.block_bytes)
        for block in range(num_blocks):
            block_items = items.filter(
                F.pmod(F.xxhash64(*items.columns), F.lit(num_blocks)) == block
            )
            index = _BenchmarkIndex(block_items.toArrow(), space, rule)
            leak_dfs.append(stage(map_chunks(texts, index.search, schema).distinct()))
    annotated = join_findings(
        documents, union_all(leak_dfs), lambda findings: {"leaks": findings}, rare=True
    )
    return annotated.withColumn("contaminated", F.size("leaks") > 0)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop rows that leak a benchmark item and return the rest unchanged."""
    return filter_by_operator(
        documents,
        lambda texts: find_contamination(texts, benchmark, rule),
        ~F.col("contaminated"),
    )


def longest_common_lengths(
    item_words: list[int], words: list[int], max_run: int
) -> tuple[int, int]:
    """Return the lengths of the longest common subsequence and contiguous run, capping the latter at ``max_run``.

    Both algorithms are bit-parallel, with one bit per item word (Crochemore et al. 2001).
    """
    word_masks = {}
    for pos, word in enumerate(item_words):
        word_masks[word] = word_masks.get(word, 0) | 1 << pos
    match_masks = [word_masks.get(word, 0) for word in words]
    unmatched = full_mask = (1 << len(item_words)) - 1
    for mask in filter(None, match_masks):
        new_matches = unmatched & mask
        unmatched = (unmatched + new_matches | unmatched - new_matches) & full_mask
    # Each iteration extends the common runs by one word and drops those that no longer match.
    run_length, run_ends = 0, {
        pos: mask for pos, mask in enumerate(match_masks) if mask
    }
    match_masks.append(0)
    while run_ends and run_length < max_run:
        run_length, run_ends = run_length + 1, {
            pos + 1: extended
            for pos, mask in run_ends.items()
            if (extended := mask << 1 & match_masks[pos + 1])
        }
    return len(item_words) - unmatched.bit_count(), run_length


def _fit_latent_space(
    texts: DataFrame, items: DataFrame, rule: LeakRule
) -> LatentSpace | None:
    """Fit the latent space, capping the corpus weight at the benchmark's. Return None if the benchmark has no words."""
    passage_terms = stage(extract_passage_terms(items))
    num_passages = passage_terms.count()
    if not num_passages:
        return None
    doc_terms = stage(extract_text_terms(texts))
    num_docs, num_doc_terms = doc_terms.agg(
        F.count("*"), F.sum(F.size("terms"))
    ).first()
    doc_weight = min(1.0, math.sqrt(num_passages / max(num_docs, 1)))
    matrix = union_all(
        df.withColumn("weight", F.lit(weight).cast("float"))
        for df, weight in ((passage_terms, 1), (doc_terms, doc_weight))
    )
    # Coalesce small partitions: each task returns a matrix product of several megabytes regardless of its input size.
    total_terms = num_passages * PASSAGE_WORDS + (num_doc_terms or 0)
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(total_terms / _MIN_TERMS_PER_TASK),
        parallelism * math.ceil(total_terms / parallelism / _MAX_TERMS_PER_TASK),
    )
    idf = compute_idf(texts.select("text").union(items.select("text")))
    return randomised_svd(matrix.coalesce(num_partitions), idf, rule.rank)


def _locate_passages(
    passages: Passages, text_indices: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return the index of the passage covering at least ``STRIDE`` words from each start, or else the text's last one."""
    first = np.searchsorted(passages.owners, text_indices)
    end = np.searchsorted(passages.owners, text_indices, "right")
    return np.minimum(first + starts // STRIDE, end - 1)


class _QuoteIndex:
    """Hash index of the items' n-grams of length ``excerpt_words``. Shorter items are indexed as a single n-gram."""

    def __init__(self, words: Words, rule: LeakRule):
        item_lengths = words.counts
        hashes = PrefixHashes(words.hashes)
        ngram_lengths = np.minimum(item_lengths, rule.excerpt_words)
        ngram_counts = np.where(
            item_lengths >= max(rule.min_item_words, 1),
            item_lengths - ngram_lengths + 1,
            0,
        )
        item_indices = counts_to_group_ids(ngram_counts)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        keys = hashes.of(starts, ngram_lengths[item_indices])
        # Deduplicate n-grams per item: one occurrence proves the quote, and the cost stays linear on repetitive text.
        order = np.argsort(keys, kind="stable")
        order = order[find_runs(keys[order], item_indices[order])[0]]
        self._keys = keys[order]
        self._items = item_indices[order]
        self._starts = concat_ranges(0, ngram_counts)[order]
        self._lengths = np.unique(ngram_lengths[item_indices]).tolist()
        self._shortest = min(self._lengths, default=rule.excerpt_words)
        self._openings = np.unique(hashes.of(starts, self._shortest))

    def find(
        self, words: Words
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches as (text indices, word offsets in text, item indices, word offsets in item)."""
        hashes = PrefixHashes(words.hashes)
        ngram_counts = np.maximum(words.counts - self._shortest + 1, 0)
        text_indices = counts_to_group_ids(ngram_counts)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        # Prefilter on the prefix hash so that only a few positions are looked up at each n-gram length.
        candidates = np.flatnonzero(
            lookup_sorted(self._openings, hashes.of(starts, self._shortest)) >= 0
        )
        for length in self._lengths:
            in_bounds = candidates[
                starts[candidates] + length
                <= words.offsets[text_indices[candidates] + 1]
            ]
            keys = hashes.of(starts[in_bounds], length)
            first_hits = np.searchsorted(self._keys, keys)
            hit_counts = np.searchsorted(self._keys, keys, "right") - first_hits
            for batch in slices_by_weight(hit_counts, _QUOTE_BATCH_SIZE):
                text_ngrams = np.repeat(in_bounds[batch], hit_counts[batch])
                item_ngrams = concat_ranges(first_hits[batch], hit_counts[batch])
                yield text_indices[text_ngrams], starts[text_ngrams] - words.offsets[
                    text_indices[text_ngrams]
                ], self._items[item_ngrams], self._starts[item_ngrams]


class _BenchmarkIndex:
    """Search index over one block of benchmark items, queried with chunks of documents."""

    def __init__(self, items: pa.Table, space: LatentSpace, rule: LeakRule):
        self._space, self._rule = space, rule
        self._ids = items["item_id"].to_pylist()
        self._words, self._answers = (
            split_words(items[name].combine_chunks()) for name in ("text", "answer")
        )
        self._passages, self._quotes = split_passages(self._words), _QuoteIndex(
            self._words, rule
        )
        vectors = space.embed(self._passages.terms)
        # The projection is lossy. Divide by the squared norm so that an exact copy still has a cosine of 1.
        self._vectors = vectors / np.maximum(
            np.square(vectors).sum(axis=1, keepdims=True), 1e-12
        )
        # Lower the threshold for short items: they cover only part of a document passage, which limits their cosine.
        item_lengths = self._words.counts[self._passages.owners]
        thresholds = np.minimum(
            rule.min_cosine, 0.45 * np.sqrt(item_lengths / PASSAGE_WORDS)
        )
        self._thresholds = np.where(
            item_lengths >= rule.min_item_words, thresholds, np.inf
        ).astype(np.float32)

    def search(self, documents: pa.RecordBatch) -> Columns:
        """Return the highest-scoring leak for each (document, item) pair."""
        words = split_words(documents["text"])
        item_lengths = self._words.counts.tolist()
        best_candidates = {}
        best_leaks = {}
        # The passages of a long item yield many nearly identical offsets, so bucket them and verify each bucket once.
        for doc_idx, item_idx, offset, cosine in self._candidates(words):
            bucket = doc_idx, item_idx, offset // (1 + item_lengths[item_idx] // 8)
            best_candidates[bucket] = max(
                best_candidates.get(bucket, ()), (cosine, offset)
            )
        for (doc_idx, item_idx, _), (cosine, offset) in best_candidates.items():
            margin = PASSAGE_WORDS + item_lengths[item_idx] // 4
            context = words.of_text(doc_idx)[
                max(offset - margin, 0) : offset + item_lengths[item_idx] + margin
            ]
            if evidence := self._check(item_idx, context.tolist()):
                best_leaks[doc_idx, item_idx] = max(
                    best_leaks.get((doc_idx, item_idx), ()), (*evidence, cosine)
                )
        matched_docs = documents.take(
            pa.array([doc_idx for doc_idx, _ in best_leaks], pa.int64())
        )
        leaks = [
            (self._ids[item_idx], min(metrics[-1], 1.0), *metrics[:-1])
            for (_, item_idx), metrics in best_leaks.items()
        ]
        fields = {
            name: [leak[index] for leak in leaks]
            for index, name in enumerate(_LEAK_FIELDS)
        }
        return {
            "doc_id": matched_docs["doc_id"],
            "text_hash": matched_docs["text_hash"],
            **fields,
        }

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (document index, item index, estimated word offset of the item in the document, cosine similarity)."""
        passages = split_passages(words)
        vectors = self._space.embed(passages.terms)
        batch_size = max(_COSINE_BATCH_SIZE // max(len(self._vectors), 1), 1)
        for batch_start in range(0, len(vectors), batch_size):
            cosines = vectors[batch_start : batch_start + batch_size] @ self._vectors.T
            doc_passages, item_passages = np.unravel_index(
                np.flatnonzero(cosines >= self._thresholds), cosines.shape
            )
            offsets = (
                passages.starts[batch_start + doc_passages]
                - self._passages.starts[item_passages]
            )
            columns = (
                passages.owners[batch_start + doc_passages],
                self._passages.owners[item_passages],
                offsets,
                cosines[doc_passages, item_passages],
            )
            yield from zip(*(values.tolist() for values in columns))
        for doc_indices, doc_starts, item_indices, item_starts in self._quotes.find(
            words
        ):
            doc_passages = _locate_passages(passages, doc_indices, doc_starts)
            item_passages = _locate_passages(self._passages, item_indices, item_starts)
            columns = (
                doc_indices,
                item_indices,
                doc_starts - item_starts,
                np.vecdot(vectors[doc_passages], self._vectors[item_passages]),
            )
            yield from zip(*(values.tolist() for values in columns))

    def _check(
        self, item_idx: int, words: list[int]
    ) -> tuple[float, bool, bool] | None:
        """Return ``(overlap, quoted, answer_found)`` if ``words`` leak the item, otherwise None."""
        rule = self._rule
        item_words = self._words.of_text(item_idx).tolist()
        lcs_length, run_length = longest_common_lengths(
            item_words, words, rule.excerpt_words
        )
        quoted = run_length == min(rule.excerpt_words, len(item_words))
        if lcs_length < rule.min_common_words and not quoted:
            return None
        answer = (
            self._answers.of_text(item_idx).tolist() or item_words[-rule.answer_words :]
        )
        answer_found = any(
            word == answer[0] and words[pos : pos + len(answer)] == answer
            for pos, word in enumerate(words)
        )
        overlap = lcs_length / len(item_words)
        is_leak = quoted or overlap >= (
            rule.paraphrase_overlap if answer_found else rule.copy_overlap
        )
        return (overlap, quoted, answer_found) if is_leak else None
