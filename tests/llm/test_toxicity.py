import random

import numpy as np
import pytest

from tallyhouse.llm.toxicity import (
    combined_p_value,
    fit_toxicity_model,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpora import TextGenerator, documents
from tests.support import make_df, collect_sorted_rows

# Made-up words that stand in for toxic terms.
INSULTS = ["grobnik", "snarfel", "Шмырь"]


def reference_segments(scores, start, stop):
    """Find the highest-scoring positive segment by brute force, then recurse on either side of it."""
    sums = [
        (sum(scores[a:b]), a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    max_score, a, b = max(sums, default=(0, 0, 0))
    if max_score <= 0:
        return []
    return [
        *reference_segments(scores, start, a),
        (a, b - 1, max_score),
        *reference_segments(scores, b, stop),
    ]


def test_maximal_segments_match_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        gap_score = -rng.uniform(0.1, 2)
        scores = np.array(
            [
                rng.uniform(0.1, 3) if rng.random() < 0.35 else gap_score
                for _ in range(rng.randrange(40))
            ]
        )
        positions = np.flatnonzero(scores > 0)
        actual = [
            (positions[a], positions[b], score)
            for a, b, score in find_maximal_segments(
                positions, scores[positions], gap_score
            )
        ]
        np.testing.assert_allclose(actual, reference_segments(scores, 0, len(scores)))


def test_multiple_high_scoring_passages_lower_combined_p_value():
    assert (
        combined_p_value([6.0, 6.0, 6.0])
        < combined_p_value([6.0, 6.0])
        < combined_p_value([6.0])
    )
    assert (
        combined_p_value([6.0, -1.0])
        == combined_p_value([6.0])
        == pytest.approx(np.exp(-6), rel=0.01)
    )


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus in which every fifth document contains a few insults."""
    generator, texts = TextGenerator(3), []
    for i in range(1000):
        words = generator.words(generator.pick.randrange(60, 300))
        words += generator.pick.choices(INSULTS, k=0 if i % 5 else 2 + len(words) // 60)
        generator.pick.shuffle(words)
        texts.append(" ".join(words))
    return documents(texts)


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity_model(
        corpus,
        make_df("doc_id long, toxic int", [(i, int(i % 5 == 0)) for i in range(400)]),
    )


def test_classifies_unlabeled_documents(corpus, model):
    scores = collect_sorted_rows(
        score_toxicity(corpus.filter("doc_id >= 400"), model), "doc_id", "score"
    )
    assert (
        np.mean([(score >= 0.7) == (doc_id % 5 == 0) for doc_id, score in scores])
        > 0.99
    )


def test_locates_all_toxic_passages_in_long_text(model):
    generator = TextGenerator(4, "east")
    first = "GROBNIK, ка Шмырь snarfel"
    second = "Шмырь grobnik"
    text = f"{generator.text(100)} {first} {generator.text(200_000)} {second}"
    row = score_toxicity(documents([text]), model).first()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        first,
        second,
    ]
    assert row.score > 0.99


def test_texts_without_insults_score_zero(model):
    scored = score_toxicity(documents([None, "", "?", "plain words"]), model)
    assert (
        collect_sorted_rows(scored, "score", "p_value", "passages")
        == [(0.0, 1.0, [])] * 4
    )
