import pandas as pd
import pytest

from tallyhouse import cli
from tallyhouse.llm.cli import COMMANDS, main
from tallyhouse.llm.tables import BYTE_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpora import TextGenerator
from tests.support import write_rows

# Maps each command line to a column it adds. IN is a placeholder for a table with all input columns.
COMMAND_CASES = {
    "quality --documents IN --trusted IN": "score",
    "toxicity --documents IN --labels IN": "passages",
    "language --documents IN --examples IN": "lang_pred",
    "near-duplicates --documents IN --threshold 0.5": "class_id",
    "repeated-lines --documents IN --max-edits 1": "n_near",
    "repeated-substrings --documents IN --min-bytes 20": "kept",
    "benchmark-leaks --documents IN --benchmark IN": "leaks",
    "encode --documents IN --tokenizer VOCABULARY": "token_ids",
    "store-tokens --documents IN --tokenizer VOCABULARY --store STORE --end-id 0": "start",
    "search --vectors IN --queries IN --k 1": "rank",
}
ID_FIELDS = "doc_id long, item_id long, vec_id long, query_id long"
SCHEMA = f"{ID_FIELDS}, toxic int, lang string, text string, embedding array<float>"


def test_every_command_has_a_test_case():
    assert len(COMMAND_CASES) == len(COMMANDS)


@pytest.mark.parametrize("line", COMMAND_CASES)
def test_command_writes_one_row_per_input_row(spark, tmp_path, monkeypatch, line):
    monkeypatch.setattr(cli, "build_session", lambda _name: spark)
    rows = [
        (*[i] * 4, i % 2, "north", TextGenerator(i).text(30), [float(i)])
        for i in range(3)
    ]
    paths = {
        "IN": write_rows(tmp_path / "in.parquet", SCHEMA, rows),
        "VOCABULARY": resolve_tokenizer_path(BYTE_TOKENIZER),
        "STORE": str(tmp_path / "store"),
    }
    main(
        [
            *(paths.get(arg, arg) for arg in line.split()),
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert len(pd.read_parquet(tmp_path / "out")[COMMAND_CASES[line]]) == 3
