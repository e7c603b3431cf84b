"""Generate a small random shop dataset with malformed rows, ties and skewed keys.

All names, orders and corrupt files are synthetic test data.
"""

import csv
import datetime as dt
import io
import json
import random

NAN = float("nan")
START = dt.datetime(2023, 10, 20)

SKUS = [
    None,
    "",
    " ",
    "007",
    "7",
    "0",
    "a-1",
    "A-1",
    " A-1",
    "A-1\u00a0",
    "é",
    "É",
    "\uff5e",
    "\U0001f9f4",
]
SKUS += ["x,y", "#1", *(f"P{number}" for number in range(25))]
QUANTITIES = [
    *"1112223345",
    "12",
    "40",
    "0",
    "-1",
    "-3",
    "2.5",
    ".5",
    "1e1",
    " 3 ",
    "+2",
    "4.",
    "0.125",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1e999",
    "5d",
    "1,200",
    "two",
    "-",
    ".",
    "0x10",
    "\t3",
    "3\n",
    "٣",
]
PRICES = [
    "9.99",
    "20",
    "0",
    "1.005",
    "-1.005",
    " 15.00",
    "1e2",
    "0.01",
    "1e16",
    "$9.99",
    None,
]
INVALID_TIMESTAMPS = [
    *(
        None,
        "",
        "pending",
        "2023-02-30T10:15:00Z",
        "2024-01-01",
        "2024-01-01 10:00:00",
        "2024-1-1T1:1:1.0000",
    ),
    *("0000-00-00T00:00:00Z", "2025-01-01T25:00:00Z", "2025-13-01T00:00:00"),
]
COSTS = [
    None,
    NAN,
    0.0,
    0.1,
    5.0,
    10.0,
    10.0,
    10.1,
    10.100000000000001,
    12.2,
    20.0,
    45.5,
]
MARKET_PRICES = [None, NAN, 0.0, 10.1, 11.0, 15.0, 20.0, 20.1, 22.2, 55.5, 100.0]
SCORES = [None, NAN, 0.0, 0.3, 0.6, 0.75, 0.75, 0.9, 82.0]
TEXTS = [
    None,
    "",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "two\nlines",
    "dos\r\nline",
    "back\\slash\\",
    "Ünï 香",
    "NULL",
]
SUPPLIERS = [
    "north",
    "North",
    "south & co",
    "b+c 100%",
    "east.v2 (new)",
    "west [x]",
    "Émile",
]
HEADERS = {
    "supplier_lists": (
        ["sku", "AvailableQuantity", "UnitCost"],
        ["product_name", "notes", "Lead Time (days)", "source"],
    ),
    "my_stock": (
        ["sku", "Quantity On Hand"],
        ["available_stock", "Bin No.", "UnitCost"],
    ),
    "trend_data": (
        ["sku", "TrendScore", "avg_market_price"],
        ["Market Area", "Bin No."],
    ),
}
MALFORMED_BODIES = [
    *(
        None,
        "",
        "<html>Back soon</html>",
        "{}",
        '{"orders":null}',
        '{"orders":[]}',
        '{"orders":7}',
        "[]",
        "null",
    ),
    *(
        '{"orders":{"id":1}}',
        '{"orders":[{"id":1}]} x',
        '{"orders":[{"id":1}]}{"orders":[]}',
        "{'orders':[]}",
    ),
]


def _random_sku(rng: random.Random, hot_key: str) -> str | None:
    return hot_key if rng.random() < 0.33 else rng.choice(SKUS)


def _random_quantity(rng: random.Random) -> str | None:
    return rng.choice(INVALID_NUMBERS if rng.random() < 0.15 else QUANTITIES)


def _random_timestamp(rng: random.Random, first_day: int, last_day: int) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(INVALID_TIMESTAMPS)
    if rng.random() < 0.02:
        return "2023-03-12T02:30:00-05:00"
    timestamp = START + dt.timedelta(
        days=rng.randint(first_day, last_day),
        minutes=rng.choice([0, 0, 90, 720, 725, 1439]),
    )
    return timestamp.isoformat() + rng.choice(["-05:00", "Z", "+05:30", ""])


def _generate_order_lines(rng: random.Random) -> list[dict]:
    lines = [
        {
            "order_id": rng.choice(
                [
                    None,
                    1,
                    1,
                    rng.randint(2, 200),
                    rng.randint(2, 200),
                    rng.randint(2, 200),
                ]
            ),
            "created_at": _random_timestamp(rng, 0, 77),
            "customer_name": rng.choice(TEXTS[1:]),
            "product": rng.choice(TEXTS),
            "sku": (
                _random_sku(rng, "P0")
                if rng.random() < 0.95
                else f"rare{rng.randint(0, 15)}"
            ),
            "quantity": _random_quantity(rng),
            "price": rng.choice(PRICES),
            "total": rng.choice(PRICES),
            "loaded_at": START
            + dt.timedelta(days=rng.choice([11, 12, 50, 80]), hours=rng.choice([0, 2])),
        }
        for _ in range(700)
    ]
    basket_lines = [
        {**lines[1], "order_id": 300 + n, "sku": sku, "quantity": "1"}
        for n in range(6)
        for sku in SKUS[: 3 + n]
    ]
    return [
        *lines,
        *lines[:20],
        *basket_lines,
        {**lines[0], "sku": None, "created_at": "2024-01-07T12:00:00Z"},
    ]


def _randomly_drop_or_null_fields(rng: random.Random, fields: dict) -> dict:
    return {
        name: None if rng.random() < 0.06 else value
        for name, value in fields.items()
        if rng.random() > 0.06
    }


def _generate_order_pages(rng: random.Random) -> list[dict]:
    def generate_line_item() -> dict:
        quantity = rng.choice([2, 1.5, _random_quantity(rng)])
        fields = {
            "name": rng.choice(TEXTS),
            "sku": _random_sku(rng, "P1"),
            "quantity": quantity,
            "price": rng.choice(PRICES),
        }
        return _randomly_drop_or_null_fields(rng, fields)

    def generate_order() -> dict:
        fields = {
            "id": rng.choice([5, rng.randint(150, 260), rng.randint(150, 260)]),
            "created_at": _random_timestamp(rng, 70, 90),
            "total_price": rng.choice(PRICES),
            "customer": _randomly_drop_or_null_fields(
                rng, {"first_name": rng.choice(TEXTS), "last_name": rng.choice(TEXTS)}
            ),
            "line_items": [generate_line_item() for _ in range(rng.randint(0, 3))],
            "note": {"orders": [1, "]}"]},
        }
        return _randomly_drop_or_null_fields(rng, fields)

    bodies = [
        json.dumps(
            {"orders": [generate_order() for _ in range(6)]},
            indent=rng.choice([None, 1]),
        )
        for _ in range(25)
    ]
    bodies += [*MALFORMED_BODIES, bodies[0][:-1], bodies[1][:200]]
    rng.shuffle(bodies)
    return [
        {
            "page_id": page_id,
            "fetch_id": rng.choice([0, rng.randint(1, 30)]),
            "fetched_at": START + dt.timedelta(days=rng.randint(88, 91)),
            "status_code": 200 if rng.random() < 0.9 else 429,
            "body": body,
        }
        for page_id, body in enumerate(bodies)
    ]


def _generate_list_body(rng: random.Random, folder: str) -> str:
    required_columns, optional_columns = HEADERS[folder]
    header = [name for name in required_columns if rng.random() < 0.93] + rng.sample(
        optional_columns, 2
    )
    header += [rng.choice(header)] * (rng.random() < 0.2)
    rng.shuffle(header)
    values_by_column = {
        "UnitCost": COSTS,
        "TrendScore": SCORES,
        "avg_market_price": MARKET_PRICES,
    }

    def generate_value(column: str) -> object:
        if column == "sku":
            return _random_sku(rng, "P2")
        if column in (
            "AvailableQuantity",
            "Quantity On Hand",
            "available_stock",
            "Lead Time (days)",
        ):
            return _random_quantity(rng)
        return rng.choice(values_by_column.get(column, TEXTS))

    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    writer = csv.writer(
        buffer,
        lineterminator=line_terminator,
        quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
    )
    buffer.write(
        rng.choice(
            [
                "",
                line_terminator + "\ufeff",
                "\ufeff",
                line_terminator,
                "\ufeff" + line_terminator,
            ]
        )
    )
    writer.writerow(map(rng.choice([str, str.upper, str.lower]), header))
    for _ in range(rng.choice([0, 3, 6, 10, 16])):
        writer.writerow(
            [*map(generate_value, header), "surplus"][
                : len(header) + rng.choice([0, 0, 0, 0, 1, -1, -len(header)])
            ]
        )
    return buffer.getvalue().removesuffix(rng.choice([line_terminator, ""]))


def _generate_list_files(rng: random.Random) -> list[dict]:
    file_names = [f"{supplier}.csv" for supplier in [*SUPPLIERS[1:], "newcomer"]] + [
        "x.CSV",
        "x.csv.bak",
        "old/x.csv",
    ]
    files = [
        {"file_path": f"{folder}/{name}", "body": _generate_list_body(rng, folder)}
        for folder in HEADERS
        for name in file_names
    ]
    misplaced_files = [
        {"file_path": path, "body": "sku\nP3\n"}
        for path in ("loose.csv", "other/x.csv")
    ]
    return [
        *files,
        *misplaced_files,
        {"file_path": "supplier_lists/north.csv", "body": "\n\n"},
        {"file_path": "my_stock/e.csv"},
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    offers = [
        {
            "sku": _random_sku(rng, "P4"),
            "product_name": rng.choice(TEXTS),
            "availablequantity": _random_quantity(rng),
            "unitcost": rng.choice(COSTS),
            "notes": rng.choice(TEXTS),
            "supplier_name": rng.choice(SUPPLIERS),
        }
        for _ in range(130)
    ]
    stock = [
        {
            "sku": _random_sku(rng, rng.choice(["P4", "P5"])),
            "on_hand": _random_quantity(rng),
            "available_stock": rng.choice(COSTS),
        }
        for _ in range(80)
    ]
    stock = [row for row in stock if row["sku"] not in SKUS[-12:]]
    stock += [
        {
            "sku": SKUS[1 + n % 3],
            "stock_source": f"store {n}",
            "on_hand": ("0", "0.1", "-2", "250.3", "90")[n % 5],
        }
        for n in range(45)
    ]
    trends = [
        {
            "sku": _random_sku(rng, rng.choice(["P4", "P6"])),
            "trendscore": rng.choice(SCORES),
            "avg_market_price": rng.choice(MARKET_PRICES),
        }
        for _ in range(90)
    ]
    for sku in SKUS[-6:]:
        offers += [{**offer, "sku": sku} for offer in rng.sample(offers, 6)]
        trends += [{**trend, "sku": sku} for trend in rng.sample(trends, 6)]
    return {
        "order_lines": _generate_order_lines(rng),
        "order_pages": _generate_order_pages(rng),
        "list_files": _generate_list_files(rng),
        "supplier_master": offers + offers[:8],
        "my_stock": stock + stock[:5] + [{"sku": None}] * 12,
        "trend_data": trends + trends[:5],
    }
