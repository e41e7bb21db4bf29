"""Validate the built-in reports on sample data against brute-force results or held-out labels."""

import hashlib
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from tallyhouse.llm import queries, sql
from tallyhouse.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.test_near_duplicates import cluster_by_brute_force
from tests.llm.test_substring_dedup import dedup_by_brute_force
from tests.llm.test_tokens import reference_token_ids
from tests.support import area_under_roc, assert_matches_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def folder(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def texts(folder):
    table = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    assert list(table.doc_id) == list(range(len(table)))
    return list(table.text)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def plain_words(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))


@pytest.mark.parametrize(
    ("report", "label", "threshold"),
    [(queries.quality_scores, "quality", 0.5), (queries.toxicity_scores, "toxic", 0.7)],
)
def test_scores_predict_held_out_labels_without_leakage(
    spark, folder, tmp_path, report, label, threshold
):
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    scored = report(spark, folder).toPandas().sort_values("doc_id")
    assert list(scored.held_out) == list(map(is_held_out, scored.doc_id))
    assert list(scored.predicted) == list(scored.score >= threshold)
    held_out = scored[scored.held_out].merge(labels, on="doc_id")
    assert area_under_roc(held_out[label], held_out.score) > 0.9
    assert np.mean(held_out[label] == held_out.predicted) > 0.95

    labels.loc[labels.doc_id.map(is_held_out), label] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(f"{folder}/documents.parquet")[["doc_id", "text"]].to_parquet(
        tmp_path / "documents.parquet"
    )
    np.testing.assert_allclose(
        report(spark, str(tmp_path)).toPandas().sort_values("doc_id").score,
        scored.score,
    )


def test_identifies_languages_of_held_out_documents(spark, folder):
    result = (
        queries.document_languages(spark, folder)
        .toPandas()
        .merge(pd.read_parquet(f"{folder}/documents.parquet"))
    )
    assert np.mean((result.lang == result.lang_pred)[result.held_out]) > 0.98


def test_near_duplicates(spark, folder, texts):
    expected = cluster_by_brute_force(list(map(plain_words, texts)))
    assert (
        collect_sorted_rows(
            queries.near_duplicates(spark, folder), "doc_id", "class_id"
        )
        == expected
    )


def test_long_lines_are_deduplicated(spark, folder, texts):
    cleaned = queries.deduplicated_lines(spark, folder).orderBy("doc_id").collect()
    for text, row in zip(texts, cleaned, strict=True):
        assert row.text == "\n".join(
            line
            for i, line in enumerate(text.split("\n"))
            if i not in row.removed_lines
        )
    before, after = (
        re.findall(".{20,}", "\n".join(corpus))
        for corpus in (texts, [row.text for row in cleaned])
    )
    assert (
        len(after)
        == len(set(after))
        == len(set(before)) - sum(row.n_near for row in cleaned)
    )


def test_bpe_round_trip(spark, folder, texts):
    expected = [
        (doc_id, len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
        for doc_id, (text, ids) in enumerate(
            zip(texts, reference_token_ids(BYTE_TOKENIZER, texts))
        )
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, folder)) == expected


def test_stored_tokens(spark, folder, texts):
    tokens = [
        np.array([*ids, 1], "<u4") for ids in reference_token_ids(WORD_TOKENIZER, texts)
    ]
    offsets = np.cumsum([0, *map(len, tokens)])
    expected = [
        (doc_id, offsets[doc_id], len(ids), zlib.crc32(ids))
        for doc_id, ids in enumerate(tokens)
    ]
    assert collect_sorted_rows(queries.stored_tokens(spark, folder)) == expected


def test_nearest_vectors(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    assert_matches_sql(
        queries.nearest_vectors(spark, folder), sql.NEAREST_VECTORS, folder
    )


def test_benchmark_leaks(spark, folder, texts):
    items = (
        pd.read_parquet(f"{folder}/benchmark.parquet")
        .set_index("item_id")
        .text.map(plain_words)
    )
    rows = queries.benchmark_leaks(spark, folder).collect()
    actual = {(row.doc_id, leak.item_id) for row in rows for leak in row.leaks}
    # Drop each item's first and last word, which may be concatenated with adjacent words in the document.
    trimmed_items = items.map(lambda item: " ".join(item.split()[1:-1]))
    normalized_docs = enumerate(map(plain_words, texts))
    assert actual == {
        (doc_id, item_id)
        for doc_id, text in normalized_docs
        for item_id, item in trimmed_items.items()
        if item in text
    }


def test_repeated_substrings(spark, folder, texts):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes),
        )
        for text, (doc_id, spans, remaining_bytes) in zip(
            texts, dedup_by_brute_force(texts)
        )
    ]
    assert collect_sorted_rows(queries.repeated_substrings(spark, folder)) == expected
