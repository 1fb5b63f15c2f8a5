"""Tests for parsing JSON documents into typed rows, using synthetic and deliberately malformed input."""

import json
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from tests.support import bag, customer, create_df, order, create_raw_df
from tillhouse.functions import json_text
from tillhouse.operators.documents import is_json
from tillhouse.plans import records

# Raw JSON values mapped to the expected parsed value for each field type.
INTEGER_CASES = {
    "12": 12,
    '"12"': 12,
    '"+12"': 12,
    "2.5": 3,
    "-2.5": -3,
    '"2.49"': 2,
    "1e3": 1000,
    '"1.5E1"': 15,
    "9223372036854775807": 2**63 - 1,
    "9007199254740993.0": 2**53 + 1,
    "2.49999999999999999999": 2,
    "9.007199254740993e15": 2**53 + 1,
    "1234567890123456789e0": 1234567890123456789,
    "9.223372036854775807e18": 2**63 - 1,
    "-92233720368547758075E-1": -(2**63),
    f"2.{'4' + '9' * 1200}": 2,
    f"0.{'0' * 500}7e501": 7,
    '"0e400"': 0,
    '"1e-10000"': 0,
    f'"1e-{"9" * 400}"': 0,
    '".5"': 1,
    '"."': None,
    "1e400": None,
    "9223372036854775808": None,
    '" 12"': None,
    '"1,200"': None,
    '""': None,
    "true": None,
    "[12]": None,
    "null": None,
}
PRICE_CASES = {
    "19.995": 20.0,
    "19.99499999999999999": 19.99,
    "-0.005": -0.01,
    '"7"': 7.0,
    "99999999.99": 99999999.99,
    "99999999.995": None,
    '"12,50"': None,
    '"NaN"': None,
}
TIMESTAMP_CASES = {
    '"2025-07-01"': datetime(2025, 7, 1),
    '"2025-03-09 02:30:00"': datetime(2025, 3, 9, 2, 30),
    '"2025-07-01T09:00:00.1234569Z"': datetime(2025, 7, 1, 9, 0, 0, 123456),
    '"2025-07-01 09:00:00-05:00"': datetime(2025, 7, 1, 9),
    '"2025-02-30 09:00:00"': None,
    '"2025-07-01 24:00:00"': None,
    '"2025-07-01 09:00"': None,
    '"2025-7-1"': None,
    '"01/07/2025"': None,
    "1751360400": None,
}
TEXT_CASES = {
    '" Ada\\t\\u00e9 "': " Ada\té ",
    '""': "",
    '"null"': "null",
    '"007"': "007",
    '"1.5E3"': "1.5E3",
    '"{ not: json }"': "{ not: json }",
    "1.0": "1.0",
    "123456789.5": "123456789.5",
    "0.12345678901234567890123": "0.12345678901234567890123",
    "1e400": "1e400",
    '[1e400, {"a,]": "\\u00e9"}]': '[1e400,{"a,]":"é"}]',
    "false": "false",
    '{"z": 1, "a": [null, "x"]}': '{"z":1,"a":[null,"x"]}',
    "null": None,
}


def parse_values(spark, parse, template, values, column):
    raw_df = create_df(
        spark,
        "raw_data string, sent string",
        [(template % value, value) for value in values],
    )
    return dict(parse(raw_df).select("sent", column).collect())


@pytest.mark.parametrize(
    ("parse", "template", "column", "expected"),
    [
        (records.customer_records, '{"customer_id": %s}', "customer_id", INTEGER_CASES),
        (
            records.customer_records,
            '{"name": [], "customer_id": %s}',
            "customer_id",
            INTEGER_CASES,
        ),
        (records.customer_ids, '{"customer_id": %s}', "customer_id", INTEGER_CASES),
        (records.order_lines, '{"items": [{"qty": %s}]}', "qty", INTEGER_CASES),
        (records.order_lines, '{"items": [{"price": %s}]}', "price", PRICE_CASES),
        (records.order_headers, '{"order_date": %s}', "order_date", TIMESTAMP_CASES),
        (records.customer_records, '{"location": {"city": %s}}', "city", TEXT_CASES),
        (
            records.order_lines,
            '{"items": [{"item_name": %s}]}',
            "item_name",
            TEXT_CASES,
        ),
    ],
)
def test_values_are_cast_or_become_null(spark, parse, template, column, expected):
    assert parse_values(spark, parse, template, expected, column) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**9), 10**9, places=4), min_size=50, max_size=200))
def test_prices_round_half_away_from_zero(spark, prices):
    rounded = {
        f"{price:f}": price.quantize(Decimal("0.01"), ROUND_HALF_UP) for price in prices
    }
    expected = {
        text: float(price) if abs(price) < 10**8 else None
        for text, price in rounded.items()
    }
    assert (
        parse_values(
            spark, records.order_lines, '{"items": [{"price": %s}]}', expected, "price"
        )
        == expected
    )


def test_is_json_accepts_only_single_complete_value(spark):
    valid_lines = ['{"a": 1}', " [1, 2]\t", "null", '"text"', "5", '{"a": {"a": 1}}']
    invalid_lines = [
        "",
        "{'a': 1}",
        '{"a": 1',
        '{"a": 1} x',
        "{}{}",
        '{"a": 1, "a": 2}',
        "[1,]",
        "1,2",
        "1,2]",
        "NaN",
        None,
    ]
    lines_df = create_df(
        spark, "line string", [(line,) for line in valid_lines + invalid_lines]
    )
    assert bag(lines_df.where(is_json("line"))) == bag((line,) for line in valid_lines)


def test_token_based_validation_matches_spark_parser_on_mutated_json(spark):
    valid_json = (
        '{"a": [1, -0.5e3, {"a": null, "b": []}, true], "b": {}, "c\\n": "é\\u0041"}'
    )
    mutations = [
        valid_json[:index] + replacement + valid_json[index + 1 :]
        for index in range(len(valid_json))
        for replacement in ["", *'{}[],:"a0 \\']
    ]
    is_valid_expr = json_text.is_valid_json(json_text.tokenize("line"))
    results_df = create_df(spark, "line string", zip(mutations)).select(
        is_json("line"), expr(is_valid_expr)
    )
    assert set(bag(results_df)) == {(True, True), (False, False)}


def test_documents_without_usable_fields_produce_null_rows(spark):
    documents = [
        customer(1)[:-1],
        f"{customer(1)} x",
        f"[{customer(1)}]",
        '{"Customer_ID": 1, "location": 5}',
    ]
    parsed_df = records.customer_records(create_raw_df(spark, documents)).drop(
        "file_name", "loaded_at"
    )
    assert bag(parsed_df) == {(None,) * 6: 4}


def test_items_array_explodes_to_one_line_per_element(spark):
    pen = {"item_name": "pen", "price": 19.995, "qty": 2}
    items_by_order = {
        1: [pen, pen],
        2: [None, 5, json.dumps(pen), pen],
        3: [],
        4: None,
        5: pen,
        6: json.dumps([pen]),
    }
    raw_df = create_raw_df(
        spark,
        [
            json.dumps({"order_id": order_id, "items": items})
            for order_id, items in items_by_order.items()
        ],
    )
    assert bag(
        records.order_lines(raw_df).select(
            "order_id", "line_no", "item_name", "total_item_cost"
        )
    ) == bag(
        [
            (1, 0, "pen", 40.0),
            (1, 1, "pen", 40.0),
            (2, 3, "pen", 40.0),
            *((2, line_no, None, None) for line_no in range(3)),
        ]
    )
    item_counts = dict(
        records.order_headers(raw_df).select("order_id", "item_count").collect()
    )
    assert item_counts == {1: 2, 2: 4, 3: 0, 4: 0, 5: 0, 6: 0}


def test_strict_mode_raises_on_cast_failures_but_allows_missing_values(spark):
    assert (
        records.customer_records(
            create_raw_df(spark, [customer(None)]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(records.ConversionError, match="customer_id = 'guest'"):
        records.customer_records(
            create_raw_df(spark, [customer(1), customer("guest")]), strict=True
        )
    with pytest.raises(records.ConversionError, match="qty = 'x'"):
        records.order_lines(
            create_raw_df(spark, [order(1, items=[("pen", 1, 1), ("ink", 1, "x")])]),
            strict=True,
        )
