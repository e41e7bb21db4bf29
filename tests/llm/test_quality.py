import numpy as np
import pytest

from tallyhouse.llm.quality import estimate_prior, fit_quality_model, score_quality
from tests.llm.corpora import TextGenerator, documents
from tests.support import make_df, collect_sorted_rows

TEXT_CORRUPTIONS = [
    lambda words: "!! ".join(words).upper(),
    " | ".join,
    lambda words: " ".join(words[:3] * 30),
    lambda words: " ".join(
        str(len(word) * 1234567 + i) for i, word in enumerate(words)
    ),
]


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus in which every fourth document is low quality."""
    generator = TextGenerator(1)
    word_lists = (
        generator.words(generator.pick.randrange(40, 300)) for _ in range(1200)
    )
    return documents(
        [
            (" ".join if i % 4 else TEXT_CORRUPTIONS[i // 4 % 4])(words)
            for i, words in enumerate(word_lists)
        ]
    )


@pytest.mark.parametrize("max_sample", [20_000, 150], ids=["whole", "sampled"])
def test_detects_low_quality_documents_without_negative_labels(corpus, max_sample):
    model = fit_quality_model(corpus, corpus.filter("doc_id % 4 = 1"), max_sample)
    scores = np.array(
        [
            score
            for _, score in collect_sorted_rows(
                score_quality(corpus, model), "doc_id", "score"
            )
        ]
    )
    assert model.prior == pytest.approx(0.75, abs=0.04)
    assert np.mean((scores >= 0.5) == (np.arange(1200) % 4 > 0)) > 0.97


def test_prior_is_estimated_from_positive_only_score_bins():
    positives = np.array([0, 1, 4, 5])
    negatives = np.array([6, 4, 0, 0])
    assert estimate_prior(
        positives * 10_000, positives * 3000 + negatives * 7000
    ) == pytest.approx(0.3, rel=1e-4)


def test_score_depends_only_on_word_presence_without_trusted_documents():
    docs = documents([None, "", "?!", "some words"])
    scored = score_quality(docs, fit_quality_model(docs, make_df("doc_id long", [])))
    assert collect_sorted_rows(scored, "doc_id", "score") == [
        (0, 0.0),
        (1, 0.0),
        (2, 0.0),
        (3, 0.5),
    ]
