"""Small shop datasets for tests. All rows are synthetic, and malformed rows are intentional."""

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillscope.schemas import TABLE_SCHEMAS

RESELLER_ID = 2**40 + 1
LIVE_WEEK_START = datetime(2011, 12, 10)
CENTROIDS = [
    (3, 28.0, 12.0, 6800.0, 180.0, 5.0, 3000.0),
    (0, 380.0, 2.0, 190.0, 180.0, 5.0, 3000.0),
    (2, 65.0, 2.0, 170.0, 180.0, 5.0, 3000.0),
    (1, 44.0, 7.0, 770.0, 180.0, 5.0, 3000.0),
]

_SCHEMAS = {
    **TABLE_SCHEMAS,
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double, o_orderdate timestamp_ntz",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
_COUNTRIES = ["Albermark"] * 6 + [
    "albermark ",
    "Côte Verte",
    "CÔTE VERTE",
    "Ost, Nord",
    " ",
    None,
]
_BAD_DATES = [
    None,
    "",
    "pending",
    "12/31/2010 8:26",
    "29/2/2011 8:26",
    "1/12/10 8:26",
    "1/12/2010 8:26:00",
    " 1/12/2010 8:26",
    "1/12/2010 24:00",
    "001/12/2010 8:26",
    "2010-12-01 08:26",
]
_BAD_MESSAGES = [
    None,
    b"",
    b" ",
    b"heartbeat",
    b"null",
    b"[1,2,3]",
    b'[{"CustomerID":1}]',
    b"\x89\xfe\xc3(frame",
    b'{"CustomerID":1,"Country":"\xff"}',
    b'{"CustomerID":1,"Quantity":"2","Country":"cut of',
    b'{"CustomerID":1} and more',
    b"{'CustomerID':1}",
    b"{}",
    b'{"customerid":1}',
    b'{"Referrer":{"CustomerID":1}}',
    b'{"CustomerID":9223372036854775808}',
]


def write_table(path: Path, schema: str, rows: list[tuple]) -> None:
    fields = [column.split() for column in schema.split(", ")]
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[dtype])
        for index, (name, dtype) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), path)


def write_shop(folder: Path, **tables: list[tuple]) -> str:
    """Write all shop tables as Parquet. Omitted tables are empty, except for default centroids."""
    tables.setdefault("segment_centres", CENTROIDS)
    for name, schema in _SCHEMAS.items():
        write_table(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def make_invoice_line(
    customer=1,
    invoice="A",
    quantity=1,
    price=1.0,
    at="1/12/2011 9:00",
    stock="S",
    country="Albermark",
) -> tuple:
    """Build an invoice line with valid defaults."""
    return invoice, stock, "MUG", quantity, at, price, customer, country


def make_message(message_id: int, arrived_at: datetime, customer=1, **fields) -> tuple:
    """Build an order message, by default a purchase whose event time equals its arrival time."""
    order = {
        "CustomerID": customer,
        "InvoiceNo": f"L{message_id}",
        "Quantity": 1,
        "UnitPrice": 10.0,
        "Country": "Albermark",
        "InvoiceDate": arrived_at.isoformat(),
    }
    return message_id, arrived_at, None, json.dumps(order | fields).encode()


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Build tables with nulls, duplicates, ties, malformed text and skew (1/3 on one customer)."""
    rng = random.Random(seed)
    tables = {
        "retail_lines": _generate_invoice_lines(rng, 900),
        "retail_csv_lines": _generate_csv_lines(rng),
        "order_messages": _generate_messages(rng),
        "lookup_requests": _generate_requests(rng),
        "customer_segments": [
            (RESELLER_ID, 3),
            (12345, 2),
            (61, 9),
            *((c, rng.choice([0, 0, 1, 1, 2, 3, -1, 4])) for c in range(61) if c % 7),
            *((c, 0) for c in range(73, 78)),
        ],
        "segment_releases": _releases(rng),
        "segment_centres": [*CENTROIDS[:3], (1, 44.0, 7.0, 770.0, 0.0, 4.0, 2500.0)],
        "orders": [
            (
                key,
                rng.choice([1, 1, 2, 3, RESELLER_ID, None]),
                rng.choice([10.01, 250.5, 0.0, -3.0, math.nan, math.inf, None]),
                rng.choice(
                    [datetime(2001, 8, 1, 23, 59), datetime(2001, 8, 1 + key % 5), None]
                ),
            )
            for key in range(150)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"campaign_contacts": _generate_contacts(rng)}


def make_boundary_value_tables() -> dict[str, list[tuple]]:
    """Build edge-case tables with added boundary values for IDs, timestamps and names."""
    tables = make_edge_case_tables(seed=11)
    max_long = 2**63 - 1
    min_long = -(2**63)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 5)
    tables["retail_lines"] += [
        make_invoice_line(max_long, at="31/12/9999 23:59"),
        make_invoice_line(max_long, "", 2**31 - 1, 3.5, stock="", country="\tx"),
        make_invoice_line(min_long, at="1/1/0001 0:00"),
        make_invoice_line(min_long, "\x00", at="10/10/1582 1:00"),
        *(
            make_invoice_line(6, stock=stock, price=9999.0)
            for stock in ("\U0001f600", "\uffff")
        ),
    ]
    tables["customer_segments"] += [(max_long, max_long), (min_long, min_long)]
    tables["segment_releases"] += [
        (max_long, pre_epoch, max_long),
        (min_long, pre_epoch, min_long),
        (max_long, datetime.max, 1),
        (min_long, datetime(900, 1, 1), 1),
    ]
    tables["order_messages"] += [
        make_message(
            max_long,
            LIVE_WEEK_START,
            max_long,
            InvoiceDate="9999-12-31T22:59:59.999999",
        ),
        make_message(
            min_long, LIVE_WEEK_START, min_long, InvoiceDate="0001-01-01T00:00"
        ),
        make_message(-1, pre_epoch, min_long, Quantity=2**31 - 1),
        make_message(
            -2, datetime(2500, 1, 1), max_long, InvoiceDate="1582-10-10T10:10"
        ),
        make_message(
            -3, LIVE_WEEK_START, 3, Quantity="", Country=[1], Note="x" * 30_000
        ),
        (-4, LIVE_WEEK_START, None, b'\xef\xbb\xbf{"CustomerID":1}'),
        (
            -5,
            LIVE_WEEK_START,
            None,
            b'{"Cust\\u006fmerID":2,"UnitPrice":1E2,"Quantity":-0}',
        ),
        (-6, LIVE_WEEK_START, None, b"[" * 5_000),
    ]
    tables["lookup_requests"] += [
        (max_long, datetime(9999, 12, 31), str(max_long), "1e99999999999"),
        (min_long, datetime.min, str(min_long), "1e-400"),
        (-1, pre_epoch, str(min_long), "0" * 400 + "1.5"),
    ]
    csv_lines = {
        -5: "  ",
        3: "header",
        10**6: f"I9,\x85ÿ,,1,1/1/2011 9:00,2.5,{min_long},\0",
        max_long: "\xa0",
    }
    file_names = [
        "",
        "a/b*c~d%41 +:[x]{y}?",
        "n" * 200,
        ".hidden.gz",
        "A.d",
        "a.d",
        "x._COPYING_",
    ]
    tables["retail_csv_lines"] += [
        (file_name, line_number, pre_epoch, line.encode("latin-1"))
        for file_name in file_names
        for line_number, line in csv_lines.items()
    ]
    tables["segment_centres"] = [
        (min_long, 0.0, 0.0, 1e7, 1.0, 1.0, 1.0),
        *(
            (7 * n - 20, 40.0 * n, n % 5.0, 300.0 * n, 180.0, -5.0, 3000.0)
            for n in range(11)
        ),
    ]
    return tables


def _random_customer_id(rng: random.Random, num_customers: int) -> int:
    return (
        RESELLER_ID if rng.random() < 1 / 3 else int(num_customers * rng.random() ** 2)
    )


def _maybe_corrupt(rng: random.Random, value, replacements: list):
    return rng.choice(replacements) if rng.random() < 0.06 else value


def _generate_invoice_lines(rng: random.Random, count: int) -> list[tuple]:
    lines = []
    for _ in range(count):
        day = datetime(2010, 1, 1) + timedelta(days=10 * rng.randrange(73))
        invoiced_at = rng.choice(
            [f"{day.day}/{day.month}/{day.year} 9:05", f"{day:%d/%m/%Y} 23:59"]
        )
        lines.append(
            (
                _maybe_corrupt(rng, f"I{rng.randrange(25)}", [None, "I1 ", "i1", "C7"]),
                _maybe_corrupt(
                    rng, f"S{int(14 * rng.random() ** 3)}", [None, "s1", "É1"]
                ),
                rng.choice(["MUG", 'CAFÉ, MUG 9"', " mug\\ ", None]),
                _maybe_corrupt(rng, rng.choice([1, 2, 3, 12, 60, -1, -4]), [0, None]),
                _maybe_corrupt(rng, invoiced_at, _BAD_DATES),
                _maybe_corrupt(
                    rng,
                    rng.choice([0.1, 1.005, 2.675, 19.99]),
                    [0.0, -1.0, 0.004, 0.0000123, math.nan, math.inf, None],
                ),
                _maybe_corrupt(rng, _random_customer_id(rng, 70), [None, -5]),
                rng.choice(_COUNTRIES),
            )
        )
    return [
        *lines,
        *rng.sample(lines, count // 10),
        make_invoice_line(71, invoice=None),
        make_invoice_line(72, quantity=-(2**31)),
        # Timestamps that are skipped or repeated by DST transitions in the session time zone.
        make_invoice_line(1, at="13/3/2011 2:30"),
        make_invoice_line(1, at="6/11/2011 1:30"),
        make_invoice_line(2, at="1/6/2011 0:00"),
        make_invoice_line(3, at="10/6/2011 0:00"),
    ]


def _generate_csv_lines(rng: random.Random) -> list[tuple]:
    def to_csv_line(row: tuple) -> str:
        special_floats = {"nan": "NaN", "inf": "Inf"}
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            special_floats.get(str(cell), cell) for cell in row
        )
        return buffer.getvalue()

    header = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
    malformed_lines = [
        "",
        header,
        ",,,,,,,",
        '"",S,"",1,1/1/2011 9:00,"2.5",1,""',
        "only one cell",
        "#I1,S,MUG,1,1/1/2011 9:00,2.5,1",
        "I1,S,MUG,1,1/1/2011 9:00,2.5,1,Albermark,surplus",
        *(
            f"I1,S,MUG,{q},2/1/2011 9:00,2.5,1,X"
            for q in ("3 pcs", "+3", " 3", "3.0", 2**31)
        ),
        *(
            f"I1,S,MUG,1,1/13/2011 9:00,{p},1,X"
            for p in ("£2.5", "1.5f", "0x1p3", "nan", "-Inf")
        ),
        *(
            f"I2,S,MUG,1,3/1/2011 9:00,{p},80,X"
            for p in (" 2.5 ", "1e1", ".5", "5.", "+Infinity")
        ),
        *(f"I1,S,MUG,1,4/1/2011 9:00,2.5,{c},X" for c in ("104.0", "guest", "+081")),
    ]
    files = {
        "till 1+2 (é) 100%.csv": (
            0,
            [
                header,
                *map(to_csv_line, _generate_invoice_lines(rng, 120)),
                *malformed_lines,
            ],
        ),
        "_till=2.csv": (
            0,
            ["", "Bill,Article", *map(to_csv_line, _generate_invoice_lines(rng, 60))],
        ),
        "till_3.csv": (1, [header, *malformed_lines]),
        "till_3_again.csv": (2, [header, *malformed_lines]),
        "header_only.csv": (2, [header]),
        "blank.csv": (2, ["", ""]),
    }
    return [
        (
            file_name,
            line_number,
            datetime(2011, 1 + batch_index, 1),
            line.encode("latin-1"),
        )
        for file_name, (batch_index, lines) in files.items()
        for line_number, line in enumerate(lines, start=1)
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp on a 10-minute grid, so ties and exact 30/60-minute gaps are common."""
    return LIVE_WEEK_START + timedelta(
        days=rng.choice([0, 1, 2, 4, 6]), minutes=10 * rng.randrange(24)
    )


def _generate_messages(rng: random.Random) -> list[tuple]:
    messages = [(_random_timestamp(rng), payload) for payload in _BAD_MESSAGES]
    messages.append((LIVE_WEEK_START + timedelta(days=5), b"heartbeat"))
    for _ in range(500):
        arrived_at = _random_timestamp(rng) + rng.choice(
            [timedelta(0)] * 4 + [timedelta(microseconds=1)]
        )
        delay = timedelta(minutes=rng.choice([0, 0, 0, 10, 60, 70, 2000, -10.00001]))
        ordered_at = (arrived_at - delay).isoformat(
            timespec=rng.choice(["auto", "minutes"])
        )
        order = {
            "CustomerID": _maybe_corrupt(
                rng, _random_customer_id(rng, 85), [None, "7", 7.0, 12345, 12345]
            ),
            "InvoiceNo": _maybe_corrupt(rng, f"I{rng.randrange(15, 60)}", [None, 17]),
            "Quantity": _maybe_corrupt(
                rng, rng.randint(1, 10), [0, -2, "2", 2.5, 2**31, None]
            ),
            "UnitPrice": _maybe_corrupt(
                rng, rng.choice([0.1, 7, 99.995, 450.5]), [0, -1.5, "2.4", None]
            ),
            "Country": rng.choice(["Albermark", "Πελλαγόρ", 'say "hi"', None]),
            "InvoiceDate": _maybe_corrupt(
                rng,
                ordered_at,
                [
                    "",
                    "12/12/2011 9:41",
                    "2011-02-30T10:00",
                    "2011-03-13T02:30:00.123456789",
                ],
            ),
            **_maybe_corrupt(
                rng, {}, [{"Referrer": {"CustomerID": 0, "Tags": ["gift"]}}]
            ),
        }
        messages.append(
            (arrived_at, json.dumps(order, ensure_ascii=rng.random() < 0.5).encode())
        )
    messages += [
        (_random_timestamp(rng), payload) for _, payload in rng.sample(messages, 40)
    ]
    ids = rng.sample(range(10_000), len(messages))
    return [
        (message_id, ts, None, payload)
        for message_id, (ts, payload) in zip(ids, messages)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    edge_case_ids = [
        None,
        "",
        " ",
        " 7 ",
        "+7",
        "-5",
        "7.0",
        "\t7",
        "٧",
        "1 OR 1=1",
        "9" * 19,
    ]
    amounts = [
        None,
        "",
        "0",
        "-0.0",
        "0.004",
        "1.005",
        "-2.675",
        "1,480.00",
        "20 net",
        "$5",
        " 75",
    ]
    amounts += ["2e3", "2e", ".5", "5.", "1e999", "1e40", "Infinity", "lots", "9000"]
    customer_ids = [
        *edge_case_ids * 2,
        *(str(_random_customer_id(rng, 90)) for _ in range(200)),
    ]
    return [
        (request_id, _random_timestamp(rng), customer_id, rng.choice(amounts))
        for request_id, customer_id in enumerate(customer_ids)
    ]


def _generate_contacts(rng: random.Random) -> list[tuple]:
    return [
        (
            contact_id,
            rng.choice([1, 1, 2, 2, 3]) if contact_id else 4,
            _maybe_corrupt(rng, _random_customer_id(rng, 90), [None]),
            _maybe_corrupt(rng, _random_timestamp(rng), [None]),
            _maybe_corrupt(rng, rng.random() < 0.3, [None]),
        )
        for contact_id in rng.sample(range(400), 400)
    ]


def _releases(rng: random.Random) -> list[tuple]:
    segment_ids_by_hour = {
        1: [0, 1, 2, 3],
        49: [2, 0, 3, 1],
        50: [2, 0],
        97: [5, 4, 3, 2, 1, 0, 8, -1],
    }
    rows = [
        (
            c,
            LIVE_WEEK_START + timedelta(hours=hour),
            segment_ids[_maybe_corrupt(rng, c, [0, 1]) % len(segment_ids)],
        )
        for hour, segment_ids in segment_ids_by_hour.items()
        for c in [*range(80), RESELLER_ID]
        if rng.random() < 0.85
    ]
    return [*rows, (999, LIVE_WEEK_START + timedelta(hours=146), 0)]
