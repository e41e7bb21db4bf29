"""Small synthetic test tables with many nulls, NaNs, duplicates, skewed keys and boundary values.

The chat messages, malformed responses and corrupt files in this module are all synthetic.
"""

import datetime as dt
import json
import random
from math import inf, nan
from pathlib import Path

from tallyhouse.sources.tables import SCHEMAS
from tests.support import write_rows

CITIES = ["Hot"] * 4 + ["hot", "Hot ", "", "L'Île", "Ørsk", "😀 Bay"]
# The date on which daylight saving time starts in the test session's time zone.
DST_START = dt.datetime(2024, 3, 10)

UPLOADS = [
    b"",
    b"\r\n\n",
    b"\xef\xbb\xbf",
    b"only;header",
    b"a,b\n1,2\n",
    b'\xef\xbb\xbf"a;b";a;a\r\n\r\n1;2;3;4\r\n5\r\n"";"NA";na\r\n" 6";"x""y";"line\nbreak\r\n"',
    b";\n;\n1;\n \n",
    b'size;n\n5" disk;1\nlone\rreturn;2\n""\n',
    "Дата;ВРЕМЯ;Цена;Вес\n03/04/2024;1;1,5;2\n13.04.2024;2;2;N/A\nx;3;3;1e2\n;4;null;.5\n".encode(
        "cp1251"
    ),
    "Дата;Город\n2024-03-10 02:30:00;Омск\n2023-02-30;Уфа\n 2024-01-01;\n0000-01-01;\n2024-01-01 23:59:60;".encode(),
    b"candidate;r\xe9gion\nK-1;\x98\n04.03.2024;\xe9",
    b"x;y\n" + b"1;ok\n" * 30 + "2;да".encode("cp1251"),
    b"same;empty;hex;y\n" + b"7;;0x1p3;1\n7;NaN;1d;\n7;;inf;-2.\n",
    b"x;y\n1;\n2;3\n",
    b"time;x;y;z\n"
    + b"".join(
        b"t;%d;%.3f;%d\n" % (i * 7 % 501, (i * 31 % 997) ** 2 / 7, i % 3)
        for i in range(4500)
    ),
]

RATE_RESPONSES = [
    b'{"base":"USD","rates":{"USD":1,"EUR":0.875,"RUB":96.5,"GBP":7.5e-1}}',
    b' {"rates":{"USD":1.005,"EUR":1,"RUB":0},"extra":[1,{"a":2}]}\n',
    b'{"rates":{"USD":0.0125,"EUR":2.675}}',
    b'{"rates":{"USD":null,"EUR":"0.9","RUB":true,"CHF":[1],"usd":{"a":1},"":2}}',
    b'{"rates":{}}',
    b'{"rates":null}',
    b'{"rates":[1]}',
    b'{"rates":"{}"}',
    b'[{"rates":{"USD":1}}]',
    b'{"rates":{"USD":1}} trailing',
    b'{"rates":{"USD":1',
    b'{"rates":{"USD":1},"note":"\xff"}',
    b"<html>",
    b"",
]


def make_hourly_response(
    start: dt.datetime,
    temperatures: list,
    precipitation: float | None = 0.1,
    **overrides,
) -> str:
    hourly = {
        "time": [
            f"{start + dt.timedelta(hours=i):%Y-%m-%dT%H:%M}"
            for i in range(len(temperatures))
        ],
        "temperature_2m": temperatures,
        "precipitation": [precipitation] * len(temperatures),
        "wind_speed_10m": [3] * len(temperatures),
    }
    return json.dumps({"timezone": "UTC", "hourly": hourly | overrides})


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    tables = (
        _generate_weather_tables(rng)
        | _generate_job_market_tables(rng)
        | _generate_flow_and_customer_tables(rng)
        | _generate_request_and_file_tables(rng)
    )
    for name, rows in tables.items():
        write_rows(
            output_dir / f"{name}.parquet", SCHEMAS[name], rng.sample(rows, len(rows))
        )
    return str(output_dir)


def _generate_rows(
    rng: random.Random, num_rows: int, *column_values, keyed: bool = False
) -> list[tuple]:
    rows = [
        tuple(rng.choice(values) for values in column_values) for _ in range(num_rows)
    ]
    return [(key, *row) for key, row in enumerate(rows, start=-3)] if keyed else rows


def _generate_weather_tables(rng: random.Random) -> dict:
    days = [
        dt.date(2023, 12, 20) + dt.timedelta(offset)
        for offset in (*range(25), *range(68, 85), 160)
    ]
    temperatures = [
        None,
        nan,
        -100.0,
        5.0,
        15.0,
        20.0,
        25.0,
        50.0,
        50.01,
        *(rng.gauss(12, 9) for _ in range(40)),
    ]
    rain = [None, nan, -0.1, 0.0, 0.0, 0.1, 5.0, 100.0, 101.0, 0.7]
    wind = [None, nan, 0.0, 4.9, 5.0, 12.25]

    hours = [DST_START + dt.timedelta(hours=offset) for offset in range(-48, 72)]
    readings = [
        (
            ts,
            city,
            rng.choice(temperatures),
            rng.choice(rain[:6]),
            None if city == "" else rng.choice(wind),
        )
        + (ts + dt.timedelta(hours=rng.choice([1, 1, 1, 30, 47, 48, 90])),)
        for city in CITIES
        for ts in hours
        if rng.random() < 0.98
    ]

    valid = make_hourly_response(DST_START, [1, 2])
    invalid = [
        None,
        "",
        "<html>",
        valid[:-1],
        valid + "}",
        '{"error":true}',
        make_hourly_response(DST_START, ["1"]),
    ]
    runs = []
    for run_id in range(40):
        run_date = DST_START + dt.timedelta(rng.randrange(6))
        bodies = [
            make_hourly_response(
                start,
                [
                    rng.choice([None, run_id, 1.5])
                    for _ in range(rng.choice([0, 30, 72, 72]))
                ],
            )
            for start in (run_date - dt.timedelta(2), run_date)
        ]
        if run_id % 4 == 0:
            bodies[rng.randrange(2)] = invalid[run_id // 4 % len(invalid)]
        runs.append(
            (
                run_id,
                run_date.date(),
                rng.choice(CITIES),
                1.5,
                rng.choice([0.0, 2.5]),
                *bodies,
            )
        )
    return {
        "weather": _generate_rows(
            rng,
            400,
            days,
            CITIES,
            temperatures,
            rain,
            wind,
            [None, 0, 0, 1],
            keyed=True,
        )
        + [(999, days[0], "Once", 1.0, 1.0, 1.0, 0)],
        "weather_hourly": readings,
        "weather_payloads": runs + runs[:2] * 10,
    }


def _generate_job_market_tables(rng: random.Random) -> dict:
    titles = [
        None,
        "",
        "Data Scientist",
        "JUNIOR ML",
        "XML",
        "ML и HTML",
        "МАШИННОЕ\nобучение",
        "обучение машинн",
    ]
    titles += ["Data science, HTML", "Аналитик ДАННЫХ", "Исследователь данных"]
    salaries = [
        None,
        None,
        0,
        1,
        101,
        50_000,
        10**12,
        *(rng.randrange(10**5) for _ in range(20)),
    ]
    skills = [
        None,
        "",
        "  ",
        "\t",
        "SQL\tsql\t SQL ",
        "Python\tPostgreSQL\t",
        "Excel, Word",
        "Чтение\tЧТЕНИЕ",
    ]
    experience = [None, "Нет опыта", " Нет опыта", "1-3", " 1-3 ", "1-3\t", "", "3-6"]
    employment = [None, "Стажировка", "Стажировка ", "Полная", "Полная", "Полная"]
    employer_ids = [None] * 8 + [1] * 30 + list(range(-3, 70))
    area_ids = [None, 99, *range(-3, 6), 1, 1, 1]
    names = [None, "Яндекс", "яндекс", "Яндекс ", *(f"Firm {i}" for i in range(50))]
    employers = _generate_rows(rng, 65, names, [None, *range(-3, 12)], keyed=True)
    areas = [
        "Москва",
        "Москва",
        "Омск",
        None,
        "Уфа",
        "москва",
        "Пермь",
        "Село",
        "Казань",
        "Уфа",
        None,
        None,
        "Б",
        "А",
    ]
    industries = [
        None,
        "Разработка программного обеспечения",
        "Разработка программного обеспечения ",
        "Ёлки",
    ]
    vacancy_columns = (
        titles,
        employer_ids,
        area_ids,
        salaries,
        salaries,
        experience,
        employment,
        skills,
    )
    return {
        "vacancies": _generate_rows(rng, 600, *vacancy_columns, keyed=True),
        "employers": [
            (key, "Яндекс" if key in (1, 2) else name, area)
            for key, name, area in employers
        ],
        "areas": list(enumerate(areas, start=-3)),
        "employers_industries": _generate_rows(
            rng, 420, employer_ids, [None, *range(9)], industries
        ),
    }


def _generate_flow_and_customer_tables(rng: random.Random) -> dict:
    hosts = ["10.0.0.1"] * 5 + [f"10.0.1.{i}" for i in range(10)]
    inbound = [
        None,
        0,
        10,
        11,
        2**40,
        *(int(rng.lognormvariate(6, 2)) for _ in range(60)),
    ]
    attacks = [None, "", "Benign", "Benign", "scan ", *(f"Type {i}" for i in range(16))]
    endpoints = (hosts, range(-5, 20), hosts, [0, 80, 443, 40_000], [None, 1, 6, 6, 17])
    metrics = (
        inbound,
        [None, -1, 0, 0, 9, 2**63 - 1],
        [None, 1, 10, 11, 60],
        [None, 0, 100, 499, 500, 9000],
    )
    flows = _generate_rows(
        rng, 500, *endpoints, *metrics, [None, 0, 0, 1, 2, -1, 10], attacks
    )

    balances = [
        None,
        nan,
        -9.5,
        0.0,
        0.0,
        2500.0,
        3e6,
        *(round(rng.gauss(9e4, 3e4), 2) for _ in range(40)),
    ]
    scores = [None, 299, 300, 499, 500, 600, 601, 660, 661, 780, 781, 850]
    countries = [
        None,
        "",
        "France",
        " France",
        "germany",
        "Spain",
        'A, "B"\\',
        "Line\nbreak\r\n",
        "#1",
        "null",
    ]
    profiles = (
        scores,
        countries,
        [None, "Female", "Male ", " "],
        [None, *range(18, 80)],
        [None, -1, *range(12)],
    )
    accounts = (balances, [None, -1, 1, 2, 6], [None, 0, 1], [None, nan, 5e4, 7e4])
    customers = _generate_rows(
        rng, 400, *profiles, *accounts, [None, 0, 0, 0, 1, 1, 2], keyed=True
    )

    amounts = [
        None,
        nan,
        inf,
        -1.0,
        0.0,
        0.01,
        2.675,
        1000.25,
        1e5,
        123456.78,
        4.4e7,
    ] + [5e4] * 4
    rates = [None, nan, 0.0, 0.1, 6.0, 10.0, 12.0, 17.3, 55.0]
    terms = [None, -12, 0, 1, 2, 12, 13, 60, 1030]
    payment_types = [None, "аннуитетный"] + ["Аннуитетный", "Дифференцированный"] * 4
    start_dates = [
        None,
        dt.date(2024, 1, 31),
        dt.date(2024, 2, 29),
        dt.date(2023, 12, 1),
        dt.date(2024, 3, 10),
    ]
    loans = _generate_rows(
        rng, 400, amounts, rates, terms, payment_types, start_dates, keyed=True
    )
    return {"flows": flows + flows[:1] * 200, "churn": customers, "loans": loans}


def _generate_request_and_file_tables(rng: random.Random) -> dict:
    timestamps = [DST_START + dt.timedelta(minutes=10 * i) for i in range(30)]
    currencies = ["доллар", "ЕВРО", "Рубль"] * 3 + ["фунт", "USD"]
    amounts = ["1", "+40", ".5", "7.", "2.5E-1", "2.675", "100"] * 3
    amounts += [
        "0",
        "-20",
        "1e-999",
        "1,5",
        "nan",
        "inf",
        "1d",
        "0x1p3",
        "1e999",
        "١",
        ".",
    ]
    parts = _generate_rows(
        rng, 300, ["", "\n"], currencies, " \t\xa0\u2003\x85", currencies, amounts
    )
    texts = [
        f"{padding}{base}{sep}{quote} {amount}{padding}"
        for padding, base, sep, quote, amount in parts
    ]
    other_texts = [
        None,
        "",
        " ",
        "/start",
        " /help me now",
        "/values",
        "/START",
        "/started",
        "евро рубль",
        "евро рубль 1 2",
    ]
    texts += other_texts * 4
    messages = _generate_rows(
        rng, 500, [1, 1, 2], timestamps + timestamps[15:16] * 15, texts, keyed=True
    )

    names = ["USD.json", "EUR.json", "RUB.json"] * 3 + [
        "GBP.json",
        "usd.json",
        "x.json.json",
    ]
    responses = _generate_rows(
        rng,
        90,
        ["rates"],
        names,
        timestamps[3:],
        RATE_RESPONSES + RATE_RESPONSES[:3] * 5,
    )
    uploads = [("uploads", "upload.csv", DST_START, content) for content in UPLOADS]
    return {
        "fx_requests": messages + messages[:1] * 250 + messages[:50],
        "landed_files": [(key, *row) for key, row in enumerate(responses + uploads)],
    }
