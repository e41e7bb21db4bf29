import datetime as dt

import pytest

from tallyhouse.sources.files import (
    scan_csv,
    scan_parquet,
    sink_csv,
    sink_parquet,
    sink_tables,
    sink_new_rows,
)
from tallyhouse.sources.tolerant_csv import scan_csv_any_encoding
from tests.support import make_df, collect_sorted_rows, write_rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    schema = "text string, day date, x double"
    texts = [
        " padded ",
        'a, "b"\\',
        "two\nlines",
        "cr\r\nlf\r",
        "#1",
        "null",
        "Österreich",
        None,
    ]
    df = make_df(
        schema,
        [(text, dt.date(2024, 2, 29), 0.1 + 0.2) for text in texts]
        + [(None, None, None)],
    )
    sink_csv(df, str(tmp_path / "export"))
    assert collect_sorted_rows(
        scan_csv(spark, str(tmp_path / "export"), schema=schema, multiline=True)
    ) == collect_sorted_rows(df)


def test_csv_types_are_inferred(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x,name\n1,2.5,a\n")
    assert scan_csv(spark, str(tmp_path)).dtypes == [
        ("n", "int"),
        ("x", "double"),
        ("name", "string"),
    ]


def test_sink_parquet_overwrites_previous_output(tmp_path):
    sink_parquet(make_df("x int", [(1,)]), str(tmp_path / "result"))
    assert collect_sorted_rows(
        sink_parquet(make_df("x int", [(2,)]), str(tmp_path / "result"))
    ) == [(2,)]


@pytest.mark.parametrize("sink", [sink_parquet, sink_csv])
@pytest.mark.parametrize("name", ["notes.txt", ".hidden"])
def test_sink_does_not_overwrite_unrelated_files(tmp_path, sink, name):
    unrelated_file = tmp_path / name
    unrelated_file.write_text("keep")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            sink(make_df("x int", [(1,)]), str(path))
    assert unrelated_file.read_text() == "keep"


def test_sink_tables_raises_if_any_write_fails(spark, tmp_path):
    tables = {
        "good": lambda: spark.range(1),
        "bad": lambda: spark.range(1).selectExpr("1 / id AS x"),
    }
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        sink_tables(spark, str(tmp_path), tables)


def test_sink_new_rows_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "table")
    for batch in ([], [(1, 0)], [(1, 0), (2, 0)], [(2, 0)]):
        sink_new_rows(make_df("x int, part int", batch), path, ["x"], "part")
    assert collect_sorted_rows(scan_parquet(spark, path)) == [(1, 0), (2, 0)]


def test_append_does_not_commit_temp_files_from_interrupted_write(spark, tmp_path):
    write_rows(
        tmp_path / "_temporary/0/task_0_0000_m_000000/part=0/part-0.parquet",
        "x int",
        [(1,)],
    )
    sink_new_rows(make_df("x int, part int", [(1, 0)]), str(tmp_path), ["x"], "part")
    assert collect_sorted_rows(scan_parquet(spark, str(tmp_path))) == [(1, 0)]


def test_mixed_encoding_files_are_unioned_with_inferred_schema(spark, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        "Дата;Город;n;x\n03/04/2024;Омск;1;1\n".encode("utf-8-sig")
    )
    (tmp_path / "b.csv").write_bytes(
        "Дата;Город;n;x\r\nx;Уфа;NA;2.5\r\n".encode("cp1251")
    )
    (tmp_path / "c.csv").write_bytes(b"n;note\n3;\xe9\x98\n")
    df = scan_csv_any_encoding(spark, str(tmp_path))
    assert (
        df.schema.simpleString()
        == "struct<Дата:timestamp_ntz,Город:string,n:bigint,x:double,note:string>"
    )
    assert collect_sorted_rows(df) == [
        (dt.datetime(2024, 3, 4), "Омск", 1, 1.0, None),
        (None, "Уфа", None, 2.5, None),
        (None, None, 3, None, "é\x98"),
    ]


@pytest.mark.parametrize("encoding", ["utf-8-sig", "cp1251"])
def test_quoted_multiline_fields_are_detected(spark, tmp_path, encoding):
    (tmp_path / "a.csv").write_bytes('"Текст";n\r\n"раз\nдва";1\r\n'.encode(encoding))
    assert collect_sorted_rows(
        scan_csv_any_encoding(spark, str(tmp_path)), "Текст", "n"
    ) == [("раз\nдва", 1)]


def test_columns_are_matched_by_name_and_duplicate_headers_are_renamed(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a;b;A;\n1;2;3;x\n")
    (tmp_path / "b.csv").write_text("b;a\n1;2\n")
    df = scan_csv_any_encoding(spark, str(tmp_path))
    assert df.columns == ["a", "b", "A_2", "unnamed"]
    assert collect_sorted_rows(df) == [(1, 2, 3, "x"), (2, 1, None, None)]
