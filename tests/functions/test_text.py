import datetime as dt
import math

import pytest
from pyspark.sql.types import StructType

from tallyhouse.functions.dates import parse_timestamp
from tallyhouse.functions.formatting import (
    date_text,
    format_results,
    money_text,
    percent_text,
)
from tallyhouse.functions.labels import bin_labels, map_values
from tallyhouse.functions.strict_json import from_json_strict
from tallyhouse.functions.text import (
    Phrase,
    count_items,
    matches_keywords,
    parse_decimal,
    words,
)
from tests.support import evaluate, make_df, collect_sorted_rows


def assert_evaluates_to(expression, input_type: str, cases: dict):
    assert dict(zip(cases, evaluate(expression, input_type, list(cases)))) == cases


def test_matches_keywords_is_literal_and_case_insensitive():
    keywords = [
        "C++",
        "100%",
        Phrase(("Машинн", "обучен")),
        Phrase(("ml",), unless=("HTML",)),
    ]
    cases = {
        "c++ dev": True,
        "ccc": False,
        "1000": False,
        "МАШИННОЕ\nОБУЧЕНИЕ": True,
        "обучение машинн": False,
    }
    assert_evaluates_to(
        matches_keywords("x", keywords),
        "string",
        cases | {"XML": True, "ml\nhtml": False, None: False},
    )
    assert_evaluates_to(matches_keywords("x", []), "string", {"anything": False})


def test_phrase_parts_do_not_overlap():
    assert_evaluates_to(
        matches_keywords("x", [Phrase(("ab", "bc"))]),
        "string",
        {"abc": False, "abbc": True, "bc ab bc": True},
    )


def test_matches_keywords_does_not_truncate_long_text():
    filler = "машинн " * 100_000
    keywords = [Phrase(("машинн", "обучен"))]
    assert evaluate(
        matches_keywords("x", keywords), "string", [filler, filler + "обучен"]
    ) == [False, True]


def test_words_splits_on_unicode_whitespace():
    assert_evaluates_to(
        words("x"), "string", {" a\xa0b \nc ": ["a", "b", "c"], "": [], None: None}
    )


def test_count_items_includes_empty_items():
    assert_evaluates_to(
        count_items("x"), "string", {"a\tb": 2, "a, b": 1, "a\t": 2, "": 1, None: None}
    )
    assert_evaluates_to(count_items("x", "→ "), "string", {"я→ ты→ он": 3})


def test_parse_decimal_accepts_only_plain_numbers():
    valid = {"+40": 40.0, ".5": 0.5, "7.": 7.0, "2.5E-1": 0.25, "1e999": math.inf}
    invalid = dict.fromkeys(
        ["1,5", "nan", "inf", "1d", "0x1p3", " 1", "1\n", ".", "1e", "١", "", None]
    )
    assert_evaluates_to(parse_decimal("x"), "string", valid | invalid)


def test_parse_timestamp_prefers_month_first_and_returns_null_if_invalid():
    valid = {
        "03/04/2024": dt.datetime(2024, 3, 4),
        "03.04.2024": dt.datetime(2024, 3, 4),
        "13.04.2024": dt.datetime(2024, 4, 13),
        "2024-03-10 02:30:00": dt.datetime(2024, 3, 10, 2, 30),
    }
    invalid = dict.fromkeys(
        [
            "13/04/2024",
            "2023-02-29",
            "2024-01-01 24:00:00",
            "2024-01-01 ",
            "2024-1-1",
            "x",
            None,
        ]
    )
    assert_evaluates_to(parse_timestamp("x"), "string", valid | invalid)


def test_from_json_strict_accepts_only_a_single_valid_object():
    parsed = from_json_strict("x", StructType.fromDDL("a double"))
    valid = {'{"a":1,"b":[]}': (1.0,), " {} ": (None,), '{"a":1,"a":2}': (2.0,)}
    # Intentionally malformed test inputs.
    invalid = [
        '{"a":"1"}',
        '{"a":1} x',
        '{"a":1}]}',
        "{},{}",
        "[{}]",
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1',
        "null",
        "",
        None,
    ]
    assert_evaluates_to(parsed, "string", valid | dict.fromkeys(invalid))


def test_bin_labels_respects_closed_side():
    assert_evaluates_to(
        bin_labels("x", [0, 1, 2], "ab"),
        "int",
        {0: None, 1: "a", 2: "b", 3: None, None: None},
    )
    assert_evaluates_to(
        bin_labels("x", [0, 1, 2], "ab", closed="left"),
        "int",
        {0: "a", 1: "b", 2: None},
    )
    with pytest.raises(ValueError, match="edges"):
        bin_labels("x", [1, 0], "a")


def test_map_values_returns_null_for_unknown_keys():
    assert_evaluates_to(
        map_values("x", {"a": 1}), "string", {"a": 1, "A": None, None: None}
    )
    assert_evaluates_to(map_values("x", {}), "string", {"a": None})


def test_format_results_adds_display_text():
    df = make_df(
        "day date, sum double, share double",
        [(dt.date(2024, 3, 10), 9166.67, 0.256), (None, None, None)],
    )
    formatted = format_results(
        df, {"day": date_text, "sum": money_text, "share": percent_text}
    )
    texts = collect_sorted_rows(formatted, "day_text", "sum_text", "share_text")
    assert texts == [("10.03.2024", "9,166.67", "25.6%"), (None, None, "n/a")]
