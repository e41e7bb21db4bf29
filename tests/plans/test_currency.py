"""Currency conversion tests using synthetic chat messages and rate responses."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.strict_json import from_json_strict
from tallyhouse.plans.currency.conversion import (
    convert_as_of_sent_time,
    convert_currency,
)
from tallyhouse.plans.currency.rates import rate_sheets, scan_rates_json
from tallyhouse.sources.tables import SCHEMAS
from tests.support import evaluate, make_df, collect_sorted_rows


def at(hour):
    return dt.datetime(2024, 3, 1, hour)


def make_responses_df(*responses):
    rows = [
        (file_id, "rates", "USD.json", at(hour), body)
        for file_id, (hour, body) in enumerate(responses)
    ]
    return make_df(SCHEMAS["landed_files"], rows)


def messages(*requests):
    return make_df(
        SCHEMAS["fx_requests"],
        [
            (request_id, 1, at(hour), text)
            for request_id, (hour, text) in enumerate(requests)
        ],
    )


def test_duplicate_json_key_uses_last_value():
    pairs = scan_rates_json(
        make_responses_df((0, b'{"rates":{"EUR":1,"RUB":90,"EUR":0.5,"RUB":null}}'))
    )
    assert collect_sorted_rows(pairs, "quote", "rate", "error") == [
        ("EUR", 0.5, None),
        ("RUB", None, "no_rate"),
    ]


def test_conversion_uses_as_of_response_without_fallback():
    tied_responses = [(1, b'{"rates":{"EUR":0.5}}'), (1, b'{"rates":{"EUR":0.875}}')]
    files = make_responses_df(*tied_responses, (3, b"<html>"), (5, b'{"rates":{}}'))
    converted = convert_as_of_sent_time(
        messages(*((hour, "ДОЛЛАР евро 100") for hour in (0, 1, 3, 5))), files
    )
    assert collect_sorted_rows(converted, "request_id", "result", "error") == [
        (0, None, "bad_payload"),
        (1, 87.5, None),
        (2, None, "bad_payload"),
        (3, None, "no_rate"),
    ]


def test_reports_first_validation_error():
    expected_errors = {
        "доллар евро": "format",
        "фунт фунт 1,5": "not_a_number",
        "фунт фунт 0": "not_positive",
        "фунт фунт 1": "unknown_base",
        "евро фунт 1": "unknown_quote",
    }
    converted = convert_as_of_sent_time(
        messages(*((0, text) for text in expected_errors)), make_responses_df()
    )
    assert collect_sorted_rows(converted, "request_id", "error") == list(
        enumerate(expected_errors.values())
    )


def test_replies_preserve_input_names_and_use_latest_valid_rates():
    rates = rate_sheets(make_responses_df((9, b'{"rates":{"GBP":1}}'), (10, b"")))
    replies = convert_currency(
        messages((0, "BUCK Quid 2.675"), (0, "hello")),
        rates,
        {"Buck": "USD", "quid": "GBP"},
    )
    (_, success_reply), (_, error_reply) = collect_sorted_rows(
        replies, "request_id", "reply"
    )
    assert success_reply == "2.675 BUCK = 2.67 Quid"
    assert error_reply.startswith("Error (format)")


def reference_rate_pairs(body):
    try:
        rates = json.loads(body)["rates"]
    except (ValueError, KeyError, TypeError):
        rates = None
    if not isinstance(rates, dict):
        return [(None, None, "bad_payload")]
    entries = sorted(rates.items()) or [(None, None)]
    return [
        (quote, rate, None) if type(rate) in (int, float) else (quote, None, "no_rate")
        for quote, rate in entries
    ]


def test_parsing_fuzzed_responses_matches_python_json():
    rng = random.Random(3)
    valid_body = (
        '{"base":"USD","rates":{"USD":1,"EUR":0.87501,"RUB":9.65e1,"EURO":null}}'
    )
    edit_spans = [
        (rng.randrange(len(valid_body) + 1), rng.choice([0, 1, 1, 5]))
        for _ in range(3000)
    ]
    bodies = [
        valid_body[:start]
        + rng.choice([*'{}[]",: .-\\', "", "true"])
        + valid_body[start + n :]
        for start, n in edit_spans
    ]
    files = make_responses_df(*((0, body.encode()) for body in bodies))
    actual = collect_sorted_rows(
        scan_rates_json(files), "file_id", "quote", "rate", "error"
    )
    assert actual == [
        (file_id, *pair)
        for file_id, body in enumerate(bodies)
        for pair in reference_rate_pairs(body)
    ]


def test_invalid_rate_does_not_affect_other_entries():
    pairs = scan_rates_json(
        make_responses_df(
            (0, rb'{"rates":{"A":1,"D":{"x":1,"x":2},"\"\u0045\\":"2","F":1e999}}')
        )
    )
    invalid_rows = [(quote, None, "no_rate") for quote in ('"E\\', "D", "F")]
    assert collect_sorted_rows(pairs, "quote", "rate", "error") == [
        invalid_rows[0],
        ("A", 1.0, None),
        *invalid_rows[1:],
    ]


def test_rejects_json_wrapper_injection():
    valid_body = b'{"rates":{"A":1}}'
    # These payloads mimic the wrapper that the parser adds around each response.
    injections = [
        valid_body + b',{"_end_of_text":true}]} junk',
        valid_body + b',{"_text_digest":""}]}',
        b'{}],"items":[{},' + valid_body,
    ]
    assert (
        collect_sorted_rows(
            scan_rates_json(make_responses_df(*((0, body) for body in injections))),
            "error",
        )
        == [("bad_payload",)] * 3
    )
    parsed = from_json_strict(
        F.col("x").cast("string"), StructType().add("rates", "string")
    )
    assert evaluate(parsed.isNull(), "binary", [valid_body, *injections]) == [
        False,
        True,
        True,
        True,
    ]
