"""A small synthetic extract with frequent ties, nulls, duplicates, hot keys and intentionally malformed records."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, day
from tillhouse import schemas

SCHEMAS = {
    "stage_lines": schemas.UPLOAD_LOG,
    "customers_raw": schemas.RAW_DOCUMENTS,
    "orders_raw": schemas.RAW_DOCUMENTS,
    "dim_customers": schemas.DIM_CUSTOMERS,
    "fact_orders": schemas.FACT_ORDERS,
    "old_daily_sales": schemas.DAILY_SALES,
    "old_customer_summary": schemas.CUSTOMER_SUMMARY,
}

_NAMES = [
    None,
    "",
    " ",
    "Ada One",
    "ada one",
    " Bo  van Two ",
    "Émile",
    "\U0001f331 Sprout",
    "￮",
    'Q "R"\n',
]
_EMAILS = [
    None,
    "none",
    "a@example.com",
    " A@example.com",
    *(f"{letter}@example.com" for letter in "bcdefghijklm"),
]
_CITIES = [None, "Aville", "Aville", "aville", "Béville"]
_COUNTRIES = [None, "X", "Y"]
_ITEMS = [None, "", "pen", "Pen", "ink", "pad", "cup", "\U0001f331", "￮"]
_CUSTOMERS = [None, -3, 0, 2**63 - 1, *range(1, 26)]
_TIMES = [
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 4, 1),
    datetime(2025, 4, 1, 6),
    datetime(2025, 6, 1, 6),
    datetime(2025, 6, 11, 6),
    datetime(2025, 6, 11, 6, 0, 0, 1),
    datetime(2025, 7, 1, 6),
]
_FILE_NAMES = [
    "customers.json",
    "a/orders.json",
    "a/b/orders 1+1 100%.json.gz",
    "customers_orders.json",
    "[x]/{orders}*.jsonl",
    "_hidden/.customers.json",
    "orders 06:00.json.bz2",
    "ORDERS.JSON",
    "products.json",
]
_UPLOAD_TIMES = [day(8.9), day(9), day(9) + timedelta(microseconds=1), day(12)]
_MALFORMED_LINES = [
    *("", " \t", "{'a': 1}", '{"a": 1', '{"a": 1} x'),
    *('{"a": 1}{"a": 2}', '{"a": 1, "a": 2}', "[1,]", "1,2", "NaN"),
]


def write_extract(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_customer_id():
        return 7 if rng.random() < 0.35 else choice(_CUSTOMERS)

    def random_order_id():
        return 1 if rng.random() < 0.2 else choice([None, *range(90)])

    def random_timestamp():
        return (
            choice(_TIMES)
            if rng.random() < 0.5
            else datetime(2025, 1, 1) + timedelta(hours=rng.randrange(4300))
        )

    def random_raw_timestamp():
        return choice(
            [
                None,
                "",
                "2025-02-30",
                "2025-07-01",
                "2025-07-01T09:00:00+02:00",
                str(random_timestamp()),
                str(random_timestamp()),
            ]
        )

    def make_json(**fields):
        sampled_fields = {
            name: value for name, value in fields.items() if rng.random() < 0.95
        }
        return json.dumps(
            choice([None, [], "text", 5]) if rng.random() < 0.03 else sampled_fields,
            ensure_ascii=rng.random() < 0.5,
        )

    def make_customer_json():
        location = {"city": choice(_CITIES), "country": choice(_COUNTRIES)}
        return make_json(
            customer_id=choice(
                [random_customer_id()] * 6
                + [rng.randrange(26, 36), "7", 6.5, "guest", True]
            ),
            name=choice([*_NAMES, 12, 1.0, {"z": 1, "a": [None]}]),
            email=choice(_EMAILS[:4]),
            location=choice([location] * 8 + [None, "Aville"]),
            updated_at=random_raw_timestamp(),
        )

    def make_order_item():
        price = choice([2.5, 2.5, 19.995, "7", -0.005, 1e2, 99999999.995, "n/a", None])
        item = {
            "item_name": choice(_ITEMS),
            "price": price,
            "qty": choice([1, 2, 2, "3", 2.5, -1, "x", None]),
        }
        return choice([item] * 9 + [None])

    def make_order_json():
        return make_json(
            order_id=choice([random_order_id()] * 5 + [rng.randrange(90, 110), "W-1"]),
            customer_id=choice([random_customer_id(), rng.randrange(26, 40)]),
            items=choice(
                [[make_order_item() for _ in range(rng.randrange(5))]] * 9
                + [None, {"qty": 1}]
            ),
            order_date=random_raw_timestamp(),
        )

    def make_raw_rows(json_factory):
        return [
            (
                json_factory(),
                choice(["a.json", "A.json"]),
                day(choice([2, 4, 4.5, 8, 12])),
            )
            for _ in range(150)
        ]

    def make_dim_customer_row():
        email = choice(_EMAILS) if rng.random() < 0.15 else None
        valid_to = choice([None, random_timestamp(), random_timestamp()])
        return (
            random_customer_id(),
            choice(_NAMES),
            email,
            choice(_CITIES),
            choice(_COUNTRIES),
            rng.random() < 0.2,
            random_timestamp(),
            valid_to,
        )

    def make_fact_order_row():
        price = choice([None, 2.5, 2.5, 0.1, 20.0])
        qty = choice([None, 1, 2, 2, -1, 0])
        amount = choice([None, 0.0, 0.1, 0.2, -5.0, 19.99, 1234567.89])
        customer_id = choice([random_customer_id()] * 9 + [rng.randrange(26, 40)])
        return (
            random_order_id(),
            customer_id,
            choice(_ITEMS),
            price,
            qty,
            amount,
            choice([None] + [random_timestamp()] * 9),
            choice(_TIMES),
        )

    def make_staged_line():
        return (
            choice(_MALFORMED_LINES)
            if rng.random() < 0.25
            else choice([make_customer_json, make_order_json])()
        )

    def add_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 5)

    return {
        "stage_lines": [
            (
                i * 7 % 401,
                choice(_FILE_NAMES),
                choice(_UPLOAD_TIMES),
                make_staged_line(),
            )
            for i in range(400)
        ],
        "customers_raw": add_duplicates(make_raw_rows(make_customer_json)),
        "orders_raw": add_duplicates(make_raw_rows(make_order_json)),
        "dim_customers": add_duplicates([make_dim_customer_row() for _ in range(400)]),
        "fact_orders": add_duplicates([make_fact_order_row() for _ in range(500)]),
        "old_daily_sales": add_duplicates(
            [
                (
                    choice([None, date(2020, 1, 1), random_timestamp().date()]),
                    rng.randrange(3),
                    choice([None, 1.5]),
                )
                for _ in range(40)
            ]
        ),
        "old_customer_summary": add_duplicates(
            [
                (
                    rng.randrange(45),
                    choice(_NAMES),
                    choice([None, 1.5, 3.0]),
                    1,
                    random_timestamp(),
                    None,
                )
                for _ in range(40)
            ]
        ),
    }
