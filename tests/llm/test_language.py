import numpy as np
import pytest

from tallyhouse.llm import gru
from tallyhouse.llm.language import (
    filter_languages,
    fit_language_model,
    identify_languages,
    language_spans,
)
from tests.llm.corpora import SYLLABLES, TextGenerator, documents
from tests.support import make_df, collect_sorted_rows


def make_multilingual_texts(seed):
    generators = {lang: TextGenerator(seed, lang) for lang in SYLLABLES}
    return [
        (lang, gen.text(gen.pick.randrange(5, 80)))
        for lang, gen in generators.items()
        for _ in range(40)
    ]


@pytest.fixture(scope="module")
def model():
    return fit_language_model(
        make_df("lang string, text string", make_multilingual_texts(1)), steps=60
    )


def make_small_gru():
    return gru.BiGru(
        *(
            weights.astype(float)
            for weights in gru.BiGru.random(4, 3, np.random.default_rng(0))
        )
    )


def test_gradients_match_finite_differences():
    network = make_small_gru()
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 5, (4, 7))
    labels = np.array([0, 1, 2, 1])
    windows[0, 4:] = gru.PADDING
    _, gradients = network.loss_and_gradients(windows, labels)
    for name, weights in network._asdict().items():
        perturbation = rng.normal(0, 1e-6, weights.shape)
        if name == "inputs":
            perturbation[:, :, gru.PADDING] = 0
        net_plus, net_minus = (
            network._replace(**{name: weights + sign * perturbation})
            for sign in (1, -1)
        )
        loss_delta = (
            net_plus.loss_and_gradients(windows, labels)[0]
            - net_minus.loss_and_gradients(windows, labels)[0]
        )
        assert loss_delta / 2 == pytest.approx(
            (getattr(gradients, name) * perturbation).sum(), rel=1e-4, abs=0
        )


def test_probabilities_ignore_padding_but_depend_on_later_bytes():
    unpadded, padded, extended = (
        make_small_gru().probabilities(np.array([[1, 2, 3, *suffix]]))[:, :3]
        for suffix in ([], [gru.PADDING] * 2, [4, 4])
    )
    np.testing.assert_allclose(padded, unpadded)
    assert not np.allclose(extended, unpadded)


def test_identifies_language_of_unseen_texts(model):
    predictions = identify_languages(
        make_df("lang string, text string", make_multilingual_texts(2)), model
    ).collect()
    assert all(row.lang_pred == row.lang and row.score > 0.6 for row in predictions)


def test_predicts_from_full_text_and_labels_each_span(model):
    prefix = TextGenerator(3, "east").text(1500)
    body = TextGenerator(3, "south").text(9000)
    docs = documents([f"{prefix} {body}"])
    assert identify_languages(docs, model).first().lang_pred == "south"
    spans = language_spans(docs, model).first().spans
    assert (spans[0].lang, spans[-1].end) == ("east", len(f"{prefix} {body}".encode()))
    east_bytes = sum(span.end - span.start for span in spans if span.lang == "east")
    assert east_bytes == pytest.approx(len(prefix.encode()), 0.02)


def test_texts_without_letters_are_undetermined_and_filtered_out(model):
    docs = documents(
        [
            None,
            "",
            "12 + 3 😀",
            TextGenerator(4).text(20),
            TextGenerator(4, "east").text(20),
        ]
    )
    assert (
        collect_sorted_rows(
            identify_languages(docs, model).filter("doc_id < 3"), "lang_pred", "score"
        )
        == [("und", 0.0)] * 3
    )
    assert collect_sorted_rows(filter_languages(docs, model), "doc_id") == [(3,), (4,)]
    assert collect_sorted_rows(filter_languages(docs, model, ["east"]), "doc_id") == [
        (4,)
    ]


def test_learns_languages_with_only_duplicate_examples():
    examples = make_df(
        "lang string, text string", [("north", "ka lo"), ("east", "ба ве")] * 500
    )
    predictions = identify_languages(
        examples.distinct(), fit_language_model(examples, max_windows=4, steps=20)
    )
    assert collect_sorted_rows(predictions, "lang", "lang_pred") == [
        ("east", "east"),
        ("north", "north"),
    ]
