import difflib
import random

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import decontamination, latent
from tallyhouse.llm.common.words import split_words
from tallyhouse.llm.decontamination import (
    LeakRule,
    longest_common_lengths,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import make_df, collect_sorted_rows


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(500):
        item, words = (rng.choices(range(4), k=rng.randrange(80)) for _ in range(2))
        dp = np.zeros((len(item) + 1, len(words) + 1), int)
        for i, j in np.ndindex(len(item), len(words)):
            dp[i + 1, j + 1] = max(
                dp[i, j] + (item[i] == words[j]), dp[i, j + 1], dp[i + 1, j]
            )
        longest_run = (
            difflib.SequenceMatcher(None, item, words, autojunk=False)
            .find_longest_match()
            .size
        )
        assert longest_common_lengths(item, words, 6) == (
            dp[-1, -1],
            min(longest_run, 6),
        )


def test_randomised_svd_approximates_exact_svd():
    text_gen = TextGenerator(2)
    topics = [text_gen.text(32) for _ in range(12)]
    texts = [text_gen.reworded(text_gen.pick.choice(topics), 6) for _ in range(300)]
    terms = latent.split_passages(split_words(pa.array(texts))).terms
    idf = latent.compute_idf(documents(texts))
    passages = make_df(
        "terms array<int>, weight float", [(row, 1.0) for row in terms.tolist()]
    )
    space = latent.randomised_svd(passages, idf, 12)

    matrix = np.zeros((len(terms), latent.NUM_TERMS + 1))
    np.put_along_axis(matrix, terms, idf[terms], axis=1)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    np.testing.assert_allclose(space.embed(terms), matrix @ space.basis, atol=1e-5)
    np.testing.assert_allclose(space.basis.T @ space.basis, np.eye(12), atol=1e-4)
    exact_singular_values = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[::-1][:12])
    np.testing.assert_allclose(
        np.linalg.norm(space.embed(terms), axis=0), exact_singular_values, rtol=0.01
    )


def test_latent_space_is_fitted_on_full_text_of_every_document(monkeypatch):
    text_gen, spaces = TextGenerator(8), []
    item = text_gen.text(32)
    boilerplate = text_gen.text(8)
    rare_texts = [text_gen.text(150) for _ in range(12)]

    def spy_randomised_svd(*args):
        spaces.append(latent.randomised_svd(*args))
        return spaces[-1]

    monkeypatch.setattr(decontamination, "randomised_svd", spy_randomised_svd)
    docs = documents([boilerplate] * 10_000 + rare_texts + ["", None])
    find_contamination(docs, make_df("item_id long, text string", [(1, item)]))
    # There are fewer distinct texts than dimensions, so each vector must lie in the span of the basis.
    (space,) = spaces
    for text in [item, boilerplate, *rare_texts]:
        terms = np.unique(latent.split_passages(split_words(pa.array([text]))).terms)
        vector = space.idf[terms] / np.linalg.norm(space.idf[terms])
        assert np.linalg.norm(vector @ space.basis[terms]) == pytest.approx(1, abs=0.01)


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(rank=32, block_bytes=30_000)],
    ids=["default", "cramped"],
)
def test_detects_injected_items_without_false_positives(rule):
    text_gen = TextGenerator(3)
    items = [text_gen.text(text_gen.pick.randrange(15, 90)) for _ in range(300)]
    perturbations = [
        lambda item: item,
        lambda item: item.upper().replace(" ", ",\n"),
        lambda item: text_gen.reworded(item, len(item.split()) // 5),
        lambda item: " ".join(item.split()[-20:]),
    ]
    perturbed = [perturbations[i % 4](item) for i, item in enumerate(items)]
    contaminated = [
        f"{text_gen.text(i % 50)} {item} {text_gen.text(i % 7 * 40)}"
        for i, item in enumerate(perturbed)
    ]
    reordered = [" ".join(sorted(item.split())) for item in items[:100]]
    docs = documents(
        contaminated + reordered + [text_gen.text(400) for _ in range(200)]
    )
    result = find_contamination(
        docs, make_df("item_id long, text string", list(enumerate(items))), rule
    )
    matches = {
        (row.doc_id, leak.item_id) for row in result.collect() for leak in row.leaks
    }
    assert (
        {(i, i) for i in range(300) if i % 4 < 2}
        <= matches
        <= {(i, i) for i in range(300)}
    )
    assert len(matches) >= 0.97 * 300


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(rank=32, block_bytes=30_000)],
    ids=["default", "cramped"],
)
def test_detects_quotes_of_13_to_16_words_but_not_12(rule):
    text_gen = TextGenerator(6)
    items = [text_gen.words(text_gen.pick.randrange(40, 90)) for _ in range(300)]
    starts = [text_gen.pick.randrange(5, len(item) - 20) for item in items]
    quotes = [
        " ".join(items[i][start : start + 12 + i % 5]) for i, start in enumerate(starts)
    ]
    docs = documents(
        [
            f"{text_gen.text(i % 47)} x {quote} x {text_gen.text(i % 61)}"
            for i, quote in enumerate(quotes)
        ]
    )
    benchmark = make_df(
        "item_id long, text string", list(enumerate(map(" ".join, items)))
    )
    rows = find_contamination(docs, benchmark, rule).collect()
    matches = {
        (row.doc_id, leak.item_id, leak.quoted) for row in rows for leak in row.leaks
    }
    assert matches == {(i, i, True) for i in range(300) if i % 5}


def test_detects_quotes_regardless_of_cosine_similarity():
    text_gen = TextGenerator(7)
    shared = text_gen.text(13)
    short = text_gen.text(5)
    too_short = text_gen.text(4)
    repetitive = "la " * 3000
    items = [
        f"a {shared} {text_gen.text(30)}",
        f"{text_gen.text(30)} {shared} b",
        short,
        too_short,
        repetitive,
    ]
    texts = [
        f"{text_gen.text(70)} {shared}",
        f"{short} {text_gen.text(70)}",
        too_short,
        f"{text_gen.text(20)} {'la ' * 13}x",
    ]
    benchmark = make_df("item_id long, text string", list(enumerate(items)))
    rows = find_contamination(
        documents(texts), benchmark, LeakRule(min_cosine=0.99)
    ).collect()
    assert {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks} == {
        (0, 0),
        (0, 1),
        (1, 2),
        (3, 4),
    }


def test_flags_loose_paraphrase_only_when_answer_is_present():
    text_gen = TextGenerator(4)
    question = text_gen.words(40)
    paraphrase = " ".join(
        f"other{i}" if i % 3 == 0 else word for i, word in enumerate(question)
    )
    docs = documents(
        [
            f"{paraphrase}? It is Forty-Two.",
            f"{paraphrase}? It is seven.",
            *map(text_gen.text, [200] * 30),
        ]
    )
    benchmark = make_df(
        "item_id long, text string, answer string",
        [(7, " ".join(question), "forty two")],
    )
    (row,) = find_contamination(docs, benchmark).filter("contaminated").collect()
    assert (
        row.doc_id,
        row.leaks[0].item_id,
        row.leaks[0].overlap,
        row.leaks[0].answer_found,
    ) == (0, 7, 0.65, True)


def test_detects_full_and_partial_matches_of_very_long_item():
    text_gen = TextGenerator(5)
    item = text_gen.words(20_000)
    docs = documents([" ".join(item), " ".join(item[9000:9200]), text_gen.text(5000)])
    rows = find_contamination(
        docs, make_df("item_id long, text string", [(1, " ".join(item))])
    ).collect()
    assert {(row.doc_id, leak.overlap) for row in rows for leak in row.leaks} == {
        (0, 1.0),
        (1, 0.01),
    }


def test_drop_contaminated_checks_full_text_of_each_row_independently():
    rows = make_edge_case_rows()
    docs = make_edge_case_documents()
    items = [
        (1, rows[7][1]),
        (1, rows[7][1]),
        (None, rows[9][1]),
        (2, rows[11][1][-200:]),
        (3, None),
        (4, "12 34"),
    ]
    dropped = docs.exceptAll(
        drop_contaminated(docs, make_df("item_id long, text string", items))
    )
    assert collect_sorted_rows(dropped, "doc_id", "text") == [
        rows[11][:2],
        rows[7][:2],
        rows[9][:2],
    ]
    assert drop_contaminated(
        docs, make_df("item_id long, text string", [])
    ).count() == len(rows)
