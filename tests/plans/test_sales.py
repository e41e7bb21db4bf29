import datetime as dt

import pytest

from tallyhouse.plans.sales.dashboard import dashboard_panels, export_daily_sales
from tallyhouse.sources.tables import SCHEMAS, read_table
from tests.support import get_physical_plan, collect_sorted_rows, write_rows

FIRST = dt.date(2024, 1, 1)
SECOND = dt.date(2024, 1, 2)


@pytest.fixture
def sales(spark, tmp_path):
    rows = [
        (SECOND, "Moscow", "first", None),
        (FIRST, "Moscow", "economy", 10),
        (FIRST, "Moscow", "economy", 10),
        (None, "Moscow", "first", 5),
        (FIRST, "Kazan", "first", 100),
    ]
    return read_table(
        spark, "sales", write_rows(tmp_path / "sales.parquet", SCHEMAS["sales"], rows)
    )


def test_panels_share_single_filter_and_scan(sales):
    panels = dashboard_panels(sales)
    assert collect_sorted_rows(panels) == [
        ("class", None, "economy", 20),
        ("class", None, "first", 5),
        ("day", FIRST, None, 20),
        ("day", SECOND, None, None),
        ("day", None, None, 5),
        ("total", None, None, 25),
    ]
    assert get_physical_plan(panels).count("FileScan") == 1


def test_returns_total_row_when_no_rows_match(sales):
    assert collect_sorted_rows(dashboard_panels(sales, ["Sochi"])) == [
        ("total", None, None, None)
    ]


def test_export_overwrites_previous_output_and_sorts_by_date(sales, tmp_path):
    export_daily_sales(sales, str(tmp_path / "export"), ["Kazan"])
    exported = export_daily_sales(sales, str(tmp_path / "export"))
    (csv_path,) = (tmp_path / "export").glob("*.csv")
    assert csv_path.read_text() == "date,sales\n2024-01-01,20\n2024-01-02,\n,5\n"
    assert collect_sorted_rows(exported) == [(FIRST, 20), (SECOND, None), (None, 5)]
