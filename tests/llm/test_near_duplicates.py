import itertools
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.common.tiles import remaining_tiles
from tallyhouse.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tallyhouse.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    similarity_bounds,
    weighted_shingles,
)
from tallyhouse.session import SKEW_THRESHOLD_ROWS, MAX_BROADCAST_BYTES
from tests.llm.corpora import TextGenerator, documents, make_edge_case_documents
from tests.support import collect_sorted_rows, settings


def weights_by_hand(text):
    words = text.split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_similarity(first, second):
    x, y = (
        np.array([weights.get(shingle, 0) for shingle in first | second])
        for weights in (first, second)
    )
    common = (x > 0) & (y > 0)
    return (1 / np.maximum(x / x[common, None], y / y[common, None]).sum(axis=1)).sum()


def cluster_by_brute_force(texts):
    weights, classes = list(map(weights_by_hand, texts)), list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if classes[a] != classes[b] and not weights[a].keys().isdisjoint(weights[b]):
            if reference_similarity(weights[a], weights[b]) >= 0.8 - 1e-9:
                low, high = sorted((classes[a], classes[b]))
                classes = [
                    low if class_id == high else class_id for class_id in classes
                ]
    return list(enumerate(classes))


@pytest.fixture(scope="module")
def related_texts():
    generator = TextGenerator(1)
    base = generator.text(120)
    phrase = generator.text(12)
    with_repeats = [" ".join([base, *[phrase] * repeats]) for repeats in (1, 3, 40)]
    return [
        base,
        generator.reworded(base, 2),
        generator.reworded(base, 12),
        *with_repeats,
        phrase,
        "two words",
    ]


def test_similarity_matches_reference_and_respects_upper_bound(related_texts):
    shingles = weighted_shingles(pa.array(related_texts), 5)
    bounds = similarity_bounds(shingles, columns=50)
    for a, b in itertools.combinations(range(len(related_texts)), 2):
        exact = reference_similarity(
            weights_by_hand(related_texts[a]), weights_by_hand(related_texts[b])
        )
        assert probability_jaccard(
            shingles.of_text(a), shingles.of_text(b)
        ) == pytest.approx(exact)
        assert bounds[a, b] >= exact


def test_signatures_estimate_weighted_similarity(related_texts):
    shingles = weighted_shingles(pa.array(related_texts), 5)
    signatures = compute_signatures(shingles, 4096)
    for a, b in itertools.combinations(range(len(related_texts)), 2):
        exact = probability_jaccard(shingles.of_text(a), shingles.of_text(b))
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(exact, abs=0.03)
    assert (
        compute_signatures(weighted_shingles(pa.array(related_texts[1:2]), 5), 4096)
        == signatures[1]
    ).all()


def test_lower_threshold_uses_fewer_rows_per_band():
    assert Similarity.at(0.8) == Similarity()
    assert Similarity.at(0.6).rows_per_band == 2
    with pytest.raises(ValueError, match="bands cannot"):
        Similarity.at(0.1)


@pytest.fixture(scope="module")
def corpus():
    """Return texts and their expected near-duplicate classes.

    Covers exact duplicates, variants near the similarity threshold, a chain of incremental edits,
    texts that share only a passage, and unrelated texts.
    """
    generator = TextGenerator(2)
    base = generator.text(100)
    passage = generator.text(70)
    chain = itertools.accumulate(
        [1] * 25, generator.reworded, initial=generator.text(80)
    )
    texts = (
        [generator.text(30)] * 60
        + [generator.reworded(base, 1 + i % 4) for i in range(80)]
        + list(chain)
    )
    texts += [f"{passage} {generator.text(i)}" for i in range(4, 44)] + [
        generator.text(1 + i) for i in range(40)
    ]
    generator.pick.shuffle(texts)
    return texts, cluster_by_brute_force(texts)


def test_classes_match_brute_force(corpus):
    texts, expected = corpus
    assert (
        collect_sorted_rows(
            near_duplicate_classes(documents(texts)), "doc_id", "class_id"
        )
        == expected
    )


def test_classes_match_brute_force_with_skew_splitting_and_no_broadcast(spark, corpus):
    texts, expected = corpus
    with settings(spark, {SKEW_THRESHOLD_ROWS: 30, MAX_BROADCAST_BYTES: 0}):
        classes = near_duplicate_classes(
            documents(texts), Similarity(block_bytes=12_000)
        )
    assert collect_sorted_rows(classes, "doc_id", "class_id") == expected


def test_texts_sharing_only_boilerplate_skip_cross_block_comparison(monkeypatch):
    generator, compared = TextGenerator(3), []
    passage = generator.text(100)
    texts = [f"{passage} {generator.text(30)}" for _ in range(300)]

    def spy_remaining_tiles(members, capacity):
        compared.extend(collect_sorted_rows(members.select("member").distinct()))
        return remaining_tiles(members, capacity)

    monkeypatch.setattr(near_duplicates, "remaining_tiles", spy_remaining_tiles)
    classes = near_duplicate_classes(
        documents([*texts, f"{texts[7]} more"]), Similarity(block_bytes=12_000)
    )
    assert collect_sorted_rows(
        classes.filter("doc_id != class_id"), "doc_id", "class_id"
    ) == [(300, 7)]
    assert compared == [(7,), (300,)]


def test_dedup_keeps_one_unmodified_row_per_class():
    docs = make_edge_case_documents()
    deduplicated = drop_near_duplicates(docs)
    assert [doc_id for doc_id, in collect_sorted_rows(deduplicated, "doc_id")] == [
        -7,
        0,
        2,
        3,
        4,
        6,
        8,
        2**62,
        None,
        None,
    ]
    assert deduplicated.schema.names == docs.schema.names
    assert deduplicated.exceptAll(docs).isEmpty()
