"""Small input tables with a high proportion of edge cases.

All data, including the deliberately malformed timestamps and CSV lines, is synthetic.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from riskloom.schema import TRANSACTION_TYPES
from tests.support import make_transaction, write_tables

NAN = float("nan")
HOT_CUSTOMER_ID = 7

EDGE_CASE_TIMES = [
    None,
    "",
    " ",
    "pending",
    "2019-01-05",
    "2019-02-30T09:15:00Z",
    "2019-01-10T24:00:00Z",
    "2019-01-10T10:00:60Z",
    "2019-01-10T10:00:00+18:01",
    "2019-01-10T10:00:00.1234567",
    "2019-01-10T10:00:00Z\n",
    "  2019-01-10 10:00:00-18:00 ",
    "2019-01-10T10:00:00.000001+05:30",
    "2019-01-10T10:00:00-00:30",
    "2019-01-05T00:00:00Z",
    "2019-02-05T00:00:00Z",
    "2019-02-05T00:00:00.000001Z",
    "2019-02-09T00:00:00Z",
    "2019-03-10T02:30:00Z",
    "2019-03-11T00:00:00Z",
    "2018-11-04T01:30:00",
    "1969-12-31T23:59:59.5Z",
]
EDGE_CASE_AMOUNTS = [None, NAN, 0.0, -0.0, 100.0, 100.0, 500.0, -50.0, 0.1, 2_500_000.0]
CATEGORIES = [
    "books",
    "books",
    "books",
    "Books",
    " books",
    "",
    None,
    "(missing)",
    "all",
    'a, "b"',
    "café",
    "雑貨",
    "😀",
]
EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    ",",
    '""',
    "1,2",
    '3,4,"2019-01-01T10:00:00Z,5',
    '5,6,"2019-01-01T10:00:00Z"x,5',
    '7,8,2019-01-01T10:00:00Z,"1,250.00",1,12" record,+901, "V1","a ""b"", c",NA,"NULL", 2 ,-0',
    "99999999999999999999,9,2019-01-01T10:00:00Z,1e999,.5,nan,9.0,n/a,None,#N/A,<NA>,2,0",
    "10,9,2019-01-01 10:00:00, -1.5E2 ,12O0,Infinity,0x10,back\\slash,P1,books,web,2,0",
    "11,9,2019-01-01T10:00:00Z,5d,5.,QRL,901,V1,P1,books,web,2,0,,,,",
]


def _random_payment(rng: Random, start_date: datetime, days: int) -> dict:
    event_time = start_date + timedelta(
        hours=rng.randrange(days * 24), seconds=rng.choice([0, 0, 1, 1800])
    )
    raw_time = (
        rng.choice(EDGE_CASE_TIMES)
        if rng.random() < 0.25
        else f"{event_time.isoformat()}Z"
    )
    amount = (
        rng.choice(EDGE_CASE_AMOUNTS)
        if rng.random() < 0.5
        else round(rng.lognormvariate(5, 2), 2)
    )
    row = make_transaction(
        rng.choice([None, 1, *rng.sample(range(2000), 8)]),
        HOT_CUSTOMER_ID if rng.random() < 0.35 else rng.choice([None, *range(-5, 120)]),
        raw_time,
        amount,
        CountryCode=rng.choice([9, 10, 901, None]),
        ProviderId=rng.choice([None, *(f"V{i}" for i in range(14))]),
        ProductId=f"P{rng.randrange(90)}",
        ProductCategory=rng.choice(CATEGORIES),
        ChannelId=rng.choice(["web", "web", "WEB", "app", "", None]),
        FraudResult=rng.choice([0, 0, 0, 0, 1, -1, None]),
    )
    return {
        **row,
        "Value": rng.choice([row["Value"], row["Value"], NAN, None, 100.004, 100.01]),
    }


def _random_payments(
    rng: Random, count: int, start_date: datetime, days: int
) -> list[dict]:
    rows = [_random_payment(rng, start_date, days) for _ in range(count)]
    hot_key_duplicates = [
        make_transaction(5, HOT_CUSTOMER_ID, f"{start_date.isoformat()}Z")
    ] * 120
    return rows + rng.choices(rows, k=count // 10) + hot_key_duplicates


def _to_csv_line(row: dict, columns: list[str]) -> str:
    def format_field(value) -> str:
        return (
            '"' + value.strip("\n").replace('"', '""') + '"'
            if isinstance(value, str)
            else str(value)
        )

    return ",".join(format_field(row.get(name, "free, text")) for name in columns)


def _generate_transaction_lines(rng: Random) -> list[tuple]:
    default_columns = list(TRANSACTION_TYPES)
    columns_by_file = {
        0: default_columns,
        1: ["Memo", *reversed(default_columns)],
        5: ["CustomerId", "amount", "TransactionStartTime"],
    }
    files = {-3: [",".join(f'"{name}"' for name in default_columns)]}
    for file_id, columns in columns_by_file.items():
        records = [
            _to_csv_line(row, columns)
            for row in _random_payments(rng, 60, datetime(2018, 9, 1), 160)
        ]
        files[file_id] = [
            ",".join(columns),
            *records,
            *EDGE_CASE_LINES,
            ",".join(columns),
            "",
        ]
    numbered_lines = [
        (file_id, line_number, text)
        for file_id, lines in files.items()
        for line_number, text in enumerate(lines, 1)
    ]
    rng.shuffle(numbered_lines)
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


def _generate_transaction_feed(rng: Random) -> list[dict]:
    start = datetime(2019, 2, 11)
    rows = _random_payments(rng, 250, start, 35) + _random_payments(
        rng, 50, datetime(2018, 9, 1), 160
    )
    delivery_ids = rng.sample(range(len(rows)), len(rows))
    arrival_times = (start + timedelta(hours=12 * rng.randrange(56)) for _ in rows)
    return [
        {"delivery_id": i, "received_at": received_at, **row}
        for i, received_at, row in zip(delivery_ids, arrival_times, rows)
    ]


def _generate_score_requests(rng: Random) -> list[tuple]:
    timestamps = [
        datetime(2018, 9, 1),
        datetime(2019, 1, 10, 10),
        datetime(2019, 1, 10, 10, 0, 0, 1),
    ]
    timestamps += [
        datetime(2018, 9, 1) + timedelta(minutes=30 * rng.randrange(9200))
        for _ in range(12)
    ]
    customer_ids = [None, 5000, *[HOT_CUSTOMER_ID] * 60, *range(120)]
    requests = [
        (i, rng.choice(customer_ids), rng.choice(timestamps)) for i in range(200)
    ]
    hot_key_requests = [(1000 + i, HOT_CUSTOMER_ID, timestamps[1]) for i in range(120)]
    return requests + rng.choices(requests, k=40) + hot_key_requests


def _generate_external_rfm(rng: Random) -> list[tuple]:
    def generate_row() -> tuple:
        portfolio = rng.choice(["a", "a", "A", "b", "", None])
        return (
            rng.randrange(-3, 200),
            int(rng.lognormvariate(1, 1.2)),
            round(rng.expovariate(1e-3), 2),
            portfolio,
        )

    rows = [generate_row() for _ in range(600)]
    rows += [
        (None, 1, 1.0, "a"),
        (5, -1, 1.0, "a"),
        (5, 1, -1.0, "b"),
        (5, 1, NAN, "b"),
        (5, 1, float("inf"), "b"),
    ]
    rows += [(10, 2, 50.0, "two points")] * 5 + [(90, 1, 5.0, "two points")]
    rows += [(10, 2, 50.0, "close points")] * 5 + [
        (10, 2, 50.01, "close points"),
        (90, 1, 5.0, "close points"),
    ]
    return [(customer_id, *row) for customer_id, row in enumerate(rows)]


SCORECARD = [
    (1, "base", 5.0, 6.0, "ignored", -100),
    (2, "Recency", None, 30.0, None, -20),
    (3, "Recency", 30.0, None, None, 40),
    (4, "Recency", 0.0, 60.0, "ignored", 40),
    (5, "Frequency", None, None, None, 5),
    (6, "Monetary", 100.0, 600.0, None, 15),
    (7, "ProductCategory", None, None, "books", 40),
    (8, "ProductCategory", 1.0, 2.0, "", 7),
    (9, "ProductCategory", None, None, None, 1000),
    (10, "ChannelId", None, None, "web", 0),
    (11, "ProviderId", None, None, "V1", 1000),
]


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    rng = Random(seed)
    special_cases = [
        make_transaction(9001, 201, "junk"),
        make_transaction(None, 202, amount=None),
        make_transaction(9002, 203, "2019-01-01T10:00:00Z", 0.1),
        make_transaction(9003, 203, "2019-01-01T10:00:00.25Z", 0.1),
        make_transaction(
            9004, 204, "2018-12-01T10:00:00Z", ProductCategory="only once"
        ),
        make_transaction(
            9005, 204, "2018-12-31T10:00:00Z", NAN, ProductCategory="no amount"
        ),
    ]
    return write_tables(
        data_dir,
        transactions=_random_payments(rng, 700, datetime(2018, 9, 1), 162)
        + special_cases,
        transaction_lines=_generate_transaction_lines(rng),
        transaction_feed=_generate_transaction_feed(rng),
        score_requests=_generate_score_requests(rng),
        external_rfm=_generate_external_rfm(rng),
        risk_labels=[
            (customer_id, rng.choice([0, 0, 0, 1, 1, None, 2]))
            for customer_id in range(10, 210)
        ],
        scorecard_terms=SCORECARD,
    )
