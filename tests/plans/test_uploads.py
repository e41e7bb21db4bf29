"""Test the CSV reports against reference implementations using ``csv`` and NumPy."""

import csv
import datetime as dt
import gzip
import io
import math
import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyhouse.plans.uploads import columns, queries
from tallyhouse.plans.uploads.chosen_charts import Chart, compute_chart_points
from tallyhouse.session import SKEW_THRESHOLD_ROWS
from tallyhouse.sources import csv_chunks, text_pages
from tallyhouse.sources.uploads import Uploads
from tests.awkward import UPLOADS
from tests.support import (
    arrow_table,
    assert_same_table,
    make_df,
    collect_sorted_rows,
    count_rows_per_partition,
    settings,
)

NUMBER_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@dataclass
class Upload:
    file_id: int
    file_name: str
    encoding: str
    header: list[str]
    records: list[list[str]]

    def columns(self):
        """Yield each column's 1-based position, name, inferred type and values."""
        for index, name in enumerate(self.header):
            fields = [
                record[index] if index < len(record) else "" for record in self.records
            ]
            values = [
                None if field in ("", "NA", "N/A", "NaN", "null") else field
                for field in fields
            ]
            if all(NUMBER_PATTERN.fullmatch(value) for value in values if value):
                kind = "numeric"
            else:
                kind = (
                    "datetime"
                    if re.search("date|time|дата|время", name.lower())
                    else "text"
                )
            yield index + 1, name, kind, values


def read_uploads(data_dir):
    for file in pq.read_table(f"{data_dir}/landed_files.parquet").to_pylist():
        if file["folder"] != "uploads":
            continue
        for encoding in ("utf-8", "cp1251", "latin-1"):
            try:
                text = file["content"].decode(encoding).removeprefix("\ufeff")
                break
            except UnicodeDecodeError:
                continue
        # Mask lone CRs: the csv module treats them as record terminators, but our parser treats them as data.
        reader = csv.reader(
            io.StringIO(re.sub("\r(?!\n)", "\ue000", text), newline=""), delimiter=";"
        )
        records = [
            [field.replace("\ue000", "\r") for field in record]
            for record in reader
            if record
        ]
        yield Upload(
            file["file_id"],
            file["file_name"],
            encoding,
            records[0] if records else [],
            records[1:],
        )


def inventory(upload):
    field_counts = [len(record) for record in upload.records]
    n_columns = len(upload.header)
    ragged_counts = sum(count < n_columns for count in field_counts), sum(
        count > n_columns for count in field_counts
    )
    yield upload.file_name, upload.encoding, n_columns, len(
        field_counts
    ), *ragged_counts


def cells(upload):
    for position, name, _, values in upload.columns():
        yield from (
            (record_no, position, name, value)
            for record_no, value in enumerate(values, start=1)
        )


def profile(upload):
    for position, name, kind, values in upload.columns():
        numbers = [float(value) for value in values if value and kind == "numeric"]
        mean_and_median = (
            (np.mean(numbers), np.median(numbers)) if numbers else (None, None)
        )
        stddev = np.std(numbers, ddof=1) if len(numbers) > 1 else None
        yield position, name, kind, len(values), values.count(
            None
        ), *mean_and_median, stddev


def moment(text):
    for date_format in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%m/%d/%Y",
        "%m.%d.%Y",
        "%d.%m.%Y",
    ):
        try:
            parsed = dt.datetime.strptime(text or "", date_format)
        except ValueError:
            continue
        if parsed.strftime(date_format) == text:
            return parsed
    return None


def dates(upload):
    for position, name, kind, values in upload.columns():
        if kind == "datetime":
            yield from (
                (record_no, position, name, moment(value))
                for record_no, value in enumerate(values, start=1)
            )


def histograms(upload):
    for position, _, kind, values in upload.columns():
        numbers = np.array(
            [float(value) for value in values if value and kind == "numeric"]
        )
        n = len(numbers)
        if not n:
            continue
        low, span, iqr = (
            numbers.min(),
            np.ptp(numbers),
            np.ptp(np.percentile(numbers, [25, 75])),
        )
        if span == 0:
            yield position, 1, low - 0.5, low + 0.5, n
            continue
        freedman_diaconis_bins = span * n ** (1 / 3) / (2 * iqr) if iqr else math.inf
        n_bins = math.ceil(
            max(math.log2(n) + 1, min(2 * math.sqrt(n), freedman_diaconis_bins))
        )
        if np.all(numbers == np.floor(numbers)):
            n_bins = min(n_bins, int(span))
        counts = np.bincount(
            np.minimum(np.floor((numbers - low) * n_bins / span), n_bins - 1).astype(
                int
            ),
            minlength=n_bins,
        )
        yield from (
            (
                position,
                i + 1,
                low + i * span / n_bins,
                low + (i + 1) * span / n_bins,
                counts[i],
            )
            for i in range(n_bins)
        )


def parse_columns_of_kind(upload, target_kind, parser):
    raw_columns = [
        values for _, _, kind, values in upload.columns() if kind == target_kind
    ]
    parsed_columns = [
        [parser(value) if value else None for value in values] for values in raw_columns
    ]
    return [values for values in parsed_columns if values.count(None) < len(values)]


def build_chart_points(axes):
    records = enumerate(zip(*axes), start=1) if len(axes) == 2 else []
    points = sorted(
        (x, record_no, y) for record_no, (x, y) in records if None not in (x, y)
    )
    return [
        (point_no, record_no, x, y)
        for point_no, (x, record_no, y) in enumerate(points, start=1)
        if len(points) >= 2
    ]


def line(upload):
    return build_chart_points(parse_columns_of_kind(upload, "numeric", float)[:2])


def timeline(upload):
    return build_chart_points(
        parse_columns_of_kind(upload, "datetime", moment)[:1]
        + parse_columns_of_kind(upload, "numeric", float)[:1]
    )


PARSERS = {"numeric": float, "datetime": moment, "text": str}


def parse_values(kind, values):
    return [value and PARSERS[kind](value) for value in values]


def typed_records(upload):
    parsed_columns = [
        (kind, parse_values(kind, values)) for _, _, kind, values in upload.columns()
    ]
    for i in range(len(upload.records)):
        yield i + 1, *(
            [values[i] for kind, values in parsed_columns if kind == target_kind]
            for target_kind in PARSERS
        )


def chosen_charts(upload):
    def to_coordinate(value):
        return (
            value.replace(tzinfo=dt.timezone.utc).timestamp()
            if isinstance(value, dt.datetime)
            else value
        )

    plottable = (
        (position, kind, values)
        for position, _, kind, values in upload.columns()
        if kind != "text"
    )
    axes = {
        position: list(map(to_coordinate, parse_values(kind, values)))
        for position, kind, values in plottable
    }
    for kind, x, y in [("line", 1, 4), ("line", 3, 2), ("scatter", 5, 4)]:
        points = [
            point[1:]
            for point in build_chart_points(
                [axes[position] for position in (x, y) if position in axes]
            )
        ]
        yield from (
            (kind, x, y, i, *point)
            for i, point in enumerate(points if kind == "line" else sorted(points), 1)
        )


@pytest.mark.parametrize(
    ("report", "by_hand"),
    [
        (queries.csv_file_inventory, inventory),
        (queries.csv_read_cells, cells),
        (queries.csv_profile_report, profile),
        (queries.csv_date_columns, dates),
        (queries.csv_auto_histograms, histograms),
        (queries.csv_line_series, line),
        (queries.csv_time_series, timeline),
        (queries.csv_typed_table, typed_records),
        (queries.csv_chosen_charts, chosen_charts),
    ],
)
def test_report_matches_reference_implementation(spark, data_dir, report, by_hand):
    actual = report(spark, data_dir)
    expected = [
        (upload.file_id, *row)
        for upload in read_uploads(data_dir)
        for row in by_hand(upload)
    ]
    assert_same_table(actual.toArrow(), arrow_table(actual.schema.toDDL(), expected))


def read_cells(files, sep=";"):
    return csv_chunks.chunk_contents(
        make_df("file_id bigint, content binary", files), sep
    ).cells()


@pytest.mark.parametrize("lines_per_page", [1, 3, 2000])
def test_from_folder_matches_from_table(spark, tmp_path, monkeypatch, lines_per_page):
    rng = random.Random(lines_per_page)
    # Deliberately malformed input: a random mix of quotes, line endings and bytes from several encodings.
    tokens = [
        b'"',
        b'"',
        b'""',
        b";",
        b';"',
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        b"1",
        "я".encode(),
        b"\xef\xbb\xbf",
    ]
    fuzzed = [
        b"".join(rng.choices(tokens + [b"\xff"] * (i % 3 == 0), k=i % 60))
        for i in range(300)
    ]
    files = {f"файл [{i}]+%.csv": content for i, content in enumerate(UPLOADS + fuzzed)}
    csv_bytes = b"a;b\n1;2\n3;4\r"
    files |= {
        "_b.csv": csv_bytes,
        ".c.csv": csv_bytes,
        "_в {x}/.e,1.csv": b"",
        "d.csv.gz": gzip.compress(csv_bytes),
        "f.gz": csv_bytes,
    }
    for name, content in (
        files | dict.fromkeys(["_SUCCESS", ".gone.csv.crc", "_temporary/0/x.csv"], b"x")
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)

    def collect_reports(uploads):
        inventory_df = columns.file_inventory(uploads.chunks())
        for report_df in (
            inventory_df.drop("file_name"),
            uploads.chunks().cells(),
            columns.profile_columns(uploads),
        ):
            yield report_df.join(
                inventory_df.select("file_id", "file_name"), "file_id"
            ).drop("file_id").toArrow()

    rows = [
        (file_id, name.rpartition("/")[2], content)
        for file_id, (name, content) in enumerate(files.items())
    ]
    table_uploads = Uploads.from_table(
        make_df("file_id bigint, file_name string, content binary", rows)
    )
    monkeypatch.setattr(text_pages, "LINES_PER_PAGE", lines_per_page)
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 20_000,
        "spark.sql.files.openCostInBytes": 1,
        SKEW_THRESHOLD_ROWS: 1000,
    }
    with settings(spark, split_conf):
        folder_uploads = Uploads.from_folder(spark, str(tmp_path))
    assert folder_uploads.large is not None
    for actual, expected in zip(
        collect_reports(folder_uploads), collect_reports(table_uploads)
    ):
        assert_same_table(actual, expected)


@pytest.mark.parametrize(
    "names",
    [[], ["empty.csv"], ["a#b?c.csv", "day=1/x\\y;.csv", "_${x} %41.csv"]],
    ids=len,
)
def test_from_folder_handles_empty_input_and_special_characters_in_paths(
    spark, tmp_path, names
):
    for name in names:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("" if name == "empty.csv" else "a\n1\n")
    actual = collect_sorted_rows(
        columns.file_inventory(Uploads.from_folder(spark, str(tmp_path)).chunks()),
        "file_name",
        "n_rows",
    )
    assert actual == sorted(
        (name.rpartition("/")[2], int(name != "empty.csv")) for name in names
    )


def test_large_multiline_csv_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "notes.csv").write_bytes(
        b"note;n\n" + b"".join(b'"a\n;b\n";%d\n' % n for n in range(1, 60_001))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        cells_df = Uploads.from_folder(spark, str(tmp_path)).chunks().cells()
    partition_sizes = count_rows_per_partition(
        cells_df.filter(F.col("value") == F.col("record_no").cast("string"))
    )
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 3


def test_invalid_charts_include_rejection_reason():
    content = b"x;y;note;lone\n1;2;a;\n3;4;b;5\n"
    uploads = Uploads.from_table(
        make_df(
            "file_id bigint, file_name string, content binary", [(1, "a.csv", content)]
        )
    )
    points, rejected = compute_chart_points(
        uploads, [Chart("line", "x", y) for y in ("y", 1, "note", "lone", 9, "X")]
    )
    assert collect_sorted_rows(points, "y_position", "x", "y") == [
        (2, 1.0, 2.0),
        (2, 3.0, 4.0),
    ]
    reasons = [
        "same_column",
        "text_axis",
        "under_two_points",
        "absent_column",
        "absent_column",
    ]
    assert collect_sorted_rows(rejected, "y_position", "refusal") == list(
        zip([1, 3, 4, 9, None], reasons)
    )


def test_csv_writer_output_round_trips(monkeypatch):
    monkeypatch.setattr(csv_chunks, "RECORDS_PER_CHUNK", 3)
    rng, files, expected = random.Random(5), [], []
    for file_id in range(300):
        n_columns, text = rng.randint(1, 4), io.StringIO()
        records = [
            [
                "".join(rng.choices('a;"\r\n Я\\', k=rng.randrange(5)))
                for _ in range(n_columns)
            ]
            for _ in range(rng.randrange(12))
        ]
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\r\n", "\n\r\n"])
        csv.writer(
            text, delimiter=";", quoting=quoting, lineterminator=line_ending
        ).writerows(records)
        files.append(
            (
                file_id,
                text.getvalue().encode(rng.choice(["utf-8", "utf-8-sig", "cp1251"])),
            )
        )
        expected += [
            (file_id, record_no, index + 1, records[0][index], field or None)
            for record_no, record in enumerate(records[1:], start=1)
            for index, field in enumerate(record)
        ]
    assert collect_sorted_rows(read_cells(files)) == expected


def test_long_quoted_field_is_not_truncated():
    value = 'say "hi";\r\n' * 50_000
    content = 'note;n\n"{}";1\n'.format(value.replace('"', '""')).encode()
    cells_df = read_cells([(1, content)])
    assert collect_sorted_rows(cells_df, "position", "value") == [(1, value), (2, "1")]


@pytest.mark.parametrize("sep", [",", "\t", "|", "^", "]"])
def test_supports_custom_delimiters(sep):
    content = 'a#b\n"1#2"#3;4\n5\n'.replace("#", sep).encode()
    cells_df = read_cells([(1, content)], sep)
    expected = [(1, 1, f"1{sep}2"), (1, 2, "3;4"), (2, 1, "5"), (2, 2, None)]
    assert collect_sorted_rows(cells_df, "record_no", "position", "value") == expected


def test_large_file_parsing_is_distributed_across_partitions():
    cells_df = read_cells([(1, b"x\n" + b"1\n" * 200_000)])
    partition_sizes = count_rows_per_partition(cells_df)
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 200_000 / 3
