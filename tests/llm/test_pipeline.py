import pytest

import corpus_pipeline
from tallyhouse.llm.tables import BYTE_TOKENIZER
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    TextGenerator,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.llm.test_tokens import reference_token_ids
from tests.support import collect_sorted_rows, write_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"


def test_pipeline_applies_each_stage_and_resumes_from_saved_output(
    spark, tmp_path, monkeypatch
):
    north = TextGenerator(1)
    east = TextGenerator(1, "east")
    clean_texts = [generator.text(150) for generator in (north, east) * 10]
    footer = north.text(12)
    benchmark_text = north.text(30)
    texts = [
        *clean_texts[:18],
        f"{clean_texts[18]}\n{footer}",
        f"{clean_texts[19]}\n{footer}!",
        "1234 5678",
        east.reworded(clean_texts[1], 2),
        f"{north.text(80)} {benchmark_text} {north.text(80)}",
    ]
    rows = [
        (doc_id, text, ("north", "east")[doc_id % 2], "web", len(text))
        for doc_id, text in enumerate(texts)
    ]
    write_rows(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_rows(tmp_path / "benchmark.parquet", BENCHMARK_SCHEMA, [(0, benchmark_text)])
    work_dir = str(tmp_path / "work")

    result = collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path), work_dir),
        "doc_id",
        "token_ids",
        "round_trip",
    )
    expected_texts = [*texts[:19], clean_texts[19]]
    assert result == [
        (doc_id, ids, True)
        for doc_id, ids in enumerate(
            reference_token_ids(BYTE_TOKENIZER, expected_texts)
        )
    ]
    stage_dfs = [
        spark.read.parquet(f"{work_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert [df.count() for df in stage_dfs] == [22, 22, 21, 20]
    assert collect_sorted_rows(stage_dfs[-1]) == [
        *rows[:19],
        (19, clean_texts[19], "east", "web", len(clean_texts[19])),
    ]

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), work_dir).count() == 20


@pytest.mark.parametrize("count", [0, len(make_edge_case_rows())], ids=["empty", "odd"])
@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", 5),
        ("line_dedup", 1),
        ("near_dedup", 4),
        ("decontamination", 3),
        ("bpe", 0),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, name, dropped, count):
    write_rows(
        tmp_path / "benchmark.parquet",
        BENCHMARK_SCHEMA,
        [(0, make_edge_case_rows()[4][1])],
    )
    docs = make_edge_case_documents().limit(count)
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    rows = result.collect()
    assert len(rows) == max(count - dropped, 0)
    if name != "bpe":
        assert result.dtypes == docs.dtypes
        assert all(
            row[column] == column for row in rows for column in CONFLICTING_COLUMN_NAMES
        )
