"""Contract tests for all operators: edge-case rows, empty tables and passthrough columns."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, language, quality, toxicity
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.line_dedup import dedup_lines
from tallyhouse.llm.near_duplicates import near_duplicate_classes
from tallyhouse.llm.substring_dedup import dedup_substrings
from tallyhouse.llm.tables import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import make_df


def labels():
    return make_df(
        "doc_id long, toxic int",
        [(4, 1), (4, 0), (6, 0), (5, None), (None, 1), (404, 1)],
    )


def benchmark():
    return make_df(
        "item_id long, text string",
        [
            (1, make_edge_case_rows()[4][1]),
            (None, make_edge_case_rows()[7][1]),
            (2, None),
            (3, ""),
        ],
    )


# Operator name -> (transform, output columns).
OPERATORS = {
    "quality": (
        lambda docs: quality.score_quality(
            docs, quality.fit_quality_model(docs, labels())
        ),
        ["score"],
    ),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_model(docs, labels())
        ),
        ["score", "p_value", "passages"],
    ),
    "language": (
        lambda docs: language.identify_languages(
            docs, language.fit_language_model(docs, steps=5)
        ),
        ["lang_pred", "score"],
    ),
    "near_duplicates": (near_duplicate_classes, ["class_id"]),
    "lines": (dedup_lines, ["n_lines", "removed_lines", "n_exact", "n_near"]),
    "substrings": (dedup_substrings, ["spans", "kept"]),
    "decontamination": (
        lambda docs: find_contamination(docs, benchmark()),
        ["contaminated", "leaks"],
    ),
    "bpe": (
        lambda docs: bpe.encode(docs, resolve_tokenizer_path(BYTE_TOKENIZER)),
        ["token_ids"],
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_processes_every_row_and_preserves_passthrough_columns(name):
    transform, output_cols = OPERATORS[name]
    # Deliberately corrupt one text with invalid UTF-8 bytes.
    invalid_utf8 = F.concat(F.col("text").cast("binary"), F.lit(b"\xff\xc3")).cast(
        "string"
    )
    docs = make_edge_case_documents().withColumn(
        "text", F.when(F.col("doc_id") == 8, invalid_utf8).otherwise(F.col("text"))
    )
    result = transform(docs)
    assert sorted(result.columns) == sorted({*docs.columns, *output_cols})
    rows = result.drop("text").collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        row[0] for row in make_edge_case_rows()
    )
    assert all(
        row[column] == column
        for row in rows
        for column in CONFLICTING_COLUMN_NAMES
        if column not in output_cols
    )
    assert all(
        row[column] is not None
        for row in rows
        for column in output_cols
        if row.doc_id is not None
    )
    assert "score" not in output_cols or all(0 <= row.score <= 1 for row in rows)


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("kept", ["false", "text IS NULL"], ids=["no rows", "no text"])
def test_operator_handles_empty_table_or_all_null_text(name, kept):
    docs = make_edge_case_documents().filter(kept)
    assert len(OPERATORS[name][0](docs).collect()) == docs.count()
