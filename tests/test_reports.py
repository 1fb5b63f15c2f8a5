"""Tests for ties, nulls and boundary conditions in reports, using synthetic rows and hand-computed results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests.awkward import write_extract
from tests.support import bag, customer, day, fact, order, version
from tillhouse import queries

ONE_MICROSECOND = timedelta(microseconds=1)
APRIL_RUN = datetime(2025, 4, 1, 6)
JULY_RUN = datetime(2025, 7, 1, 6)
LAST_REFRESH = datetime(2025, 6, 11, 6)
JAN, FEB, MAR = (datetime(2025, month, 1) for month in (1, 2, 3))
SENT_AT = datetime(2025, 7, 1, 14, 5)


def run_date(day_number):
    return day(day_number).date()


def build_raw_rows(*documents, at=day(2), name="feed.json"):
    return [(document, name, at) for document in documents]


def case(*expected, **tables):
    return tables, expected


UPLOADS = [
    (9, "orders.json", day(8), "{oops"),
    (8, "orders.json", day(9), "{} {}"),
    (2, "orders.json", day(9), " \t"),
    (5, "orders.json", day(9), " 1 "),
    (1, "orders.json", day(9) + ONE_MICROSECOND, ""),
    (3, "customers_orders.json", day(12), '{"a": 1, "a": 1}'),
    (4, "ORDERS.JSON", day(9), "x"),
]

CASES = {
    "stage_load_history": case(
        ("orders.json", day(8), False, True, "overwritten", None, 0, 0, 1),
        ("orders.json", day(9), False, True, "partial", day(9), 1, 1, 1),
        (
            "orders.json",
            day(9) + ONE_MICROSECOND,
            False,
            True,
            "loaded",
            day(10),
            0,
            1,
            0,
        ),
        ("customers_orders.json", day(12), True, True, "failed", day(10), 0, 0, 1),
        ("ORDERS.JSON", day(9), False, False, "ignored", None, 0, 0, 1),
        stage_lines=UPLOADS,
    ),
    "stage_rejected_lines": case(
        (9, "orders.json", day(8), 1, "{oops"),
        (8, "orders.json", day(9), 3, "{} {}"),
        (3, "customers_orders.json", day(12), 1, '{"a": 1, "a": 1}'),
        stage_lines=UPLOADS,
    ),
    "cast_failures": case(
        *2 * [("customers_raw", "feed.json", day(2), "customer_id", None, "")],
        ("orders_raw", "feed.json", day(2), "order_date", None, '{"z":1,"a":2}'),
        ("orders_raw", "feed.json", day(2), "price", 1, "100000000.0"),
        customers_raw=build_raw_rows(
            customer(""), customer(""), customer(None, updated_at=None)
        ),
        orders_raw=build_raw_rows(
            order(1, 1, [], {"z": 1, "a": 2}),
            order(2, 1, [("a", 99999999.99, None), ("b", 1e8, 1)]),
        ),
    ),
    "feed_schema_drift": case(
        ("orders_raw", "$", "object", 3, 3, day(2), day(3), False),
        ("orders_raw", "$.a 1", "array", 2, 2, day(2), day(2), False),
        ("orders_raw", "$.a 1[]", "number", 4, 2, day(2), day(2), False),
        ("orders_raw", "$.a 1[]", "null", 1, 1, day(2), day(2), False),
        ("orders_raw", "$.a 1", "string", 1, 1, day(3), day(3), True),
        ("orders_raw", "$.é", "boolean", 1, 1, day(3), day(3), True),
        ("customers_raw", "$", "null", 1, 1, day(5), day(5), False),
        orders_raw=build_raw_rows('{"a 1": [1, 2e9]}', '{"a 1":[-1,null,0.5]}', "{oops")
        + build_raw_rows('{"a 1": "1", "\\u00e9": true}', at=day(3)),
        customers_raw=build_raw_rows("null", at=day(5)),
    ),
    "order_load_reconciliation": case(
        (day(2), "feed.json", 2, 1, 4, 2, 2, 0.3, 7.0),
        (day(2), "Feed.json", 1, 0, 1, 0, 1, 0.0, 0.0),
        orders_raw=build_raw_rows(
            order(
                1, 1, [("pen", 0.1, 1), ("pen", 0.2, 1), ("Pen", 3, 1), (None, 4, 1)]
            ),
            order(1, 1, []),
        )
        + build_raw_rows(order(None, 1, [("pen", None, 1)]), name="Feed.json"),
        fact_orders=[fact(1), fact(1), fact(1, item=None), fact(None)],
    ),
    "order_resend_conflicts": case(
        *2 * [(1, "pen", None, 5.0, 3, SENT_AT, day(2), 2, 10.0)],
        (2, "pen", 1, 2.5, 2, SENT_AT, day(2), 1, None),
        orders_raw=build_raw_rows(
            order(1, None, [("pen", 5, 2), ("pen", 5, 3), ("pen", 5, 3), (None, 5, 3)]),
            order(2),
        ),
        fact_orders=[
            *(fact(1, None, ordered=SENT_AT, qty=qty) for qty in (1, 2)),
            fact(1, 1, None),
            fact(2, amount=None),
        ],
    ),
    "customer_history": case(
        (1, 1, "Aville", False, day(1), day(2)),
        (2, 1, "Z", True, day(1), None),
        (3, 1, "a", True, day(1), None),
        (4, 1, "a", True, day(1), None),
        (5, 1, None, True, day(1), None),
        (6, None, "Aville", True, day(0), None),
        dim_customers=[
            version(None, day(0)),
            *(version(1, day(1), city=city) for city in (None, "a", "Z", "a")),
            version(1, day(1), day(2)),
        ],
    ),
    "dimension_diff_between_runs": case(
        (1, "added", None, None, "a@example.com", "Aville"),
        (2, "removed", "a@example.com", "Aville", None, None),
        (4, "changed", "a@example.com", None, "b@example.com", "A"),
        dim_customers=[
            version(1, JULY_RUN),
            version(2, APRIL_RUN, JULY_RUN),
            version(3, JAN, APRIL_RUN),
            version(4, JAN, city=None),
            version(4, LAST_REFRESH, city="Z"),
            version(4, LAST_REFRESH, city="A", email="b@example.com"),
            version(5, JAN, LAST_REFRESH),
            version(5, JULY_RUN, name="Renamed"),
            version(None, JULY_RUN),
        ],
    ),
    "customers_by_city_monthly": case(
        (FEB.date(), "X", "Bville", 1),
        (MAR.date(), "X", "Aville", 1),
        *((month.date(), None, None, 1) for month in (FEB, MAR)),
        dim_customers=[
            version(1, JAN),
            version(1, JAN, MAR, city="Bville"),
            version(2, FEB, MAR + ONE_MICROSECOND, city=None, country=None),
            version(None, JAN),
        ],
    ),
    "city_moves": case(
        ("a", "A", 2, 1, day(1), day(5)),
        ("A", "a", 1, 1, day(3), day(3)),
        dim_customers=[
            version(1, day(1), day(1), "a"),
            *(
                version(1, day(start_day), city=city)
                for start_day, city in enumerate(["A", None, "a", "a", "A"], start=1)
            ),
            *(version(None, day(1), city=city) for city in "aA"),
        ],
    ),
    "scd2_interval_audit": case(
        (2, 2, 1, 1, 0, 0, 0),
        (3, 2, 2, 0, 1, 0, 0),
        (4, 1, 1, 0, 0, 1, 1),
        dim_customers=[
            *(version(1, day(1), end) for end in (day(1), None)),
            version(2, day(1), day(2) - ONE_MICROSECOND),
            version(2, day(2)),
            *2 * [version(3, day(1)), version(None, day(1))],
            (*version(4, day(2))[:-1], day(1)),
        ],
    ),
    "top_customers_per_city": case(
        *(("X", "Aville", rank, rank, "Ada One", 5.0) for rank in range(1, 11)),
        ("X", None, 1, 20, "Zed", -1.0),
        dim_customers=[
            *(version(customer_id, day(1)) for customer_id in (*range(1, 12), 20)),
            *(
                version(customer_id, day(1), city=None, name="Zed")
                for customer_id in (20, 21)
            ),
            version(22, day(1), day(2)),
        ],
        fact_orders=[
            *(fact(1, customer_id) for customer_id in (*range(1, 12), 22)),
            fact(1, 20, amount=-1.0),
            fact(1, 21, amount=None),
        ],
    ),
    "cohort_lifetime_value": case(
        (JAN.date(), 0, 2, 2, 1.0, 5.0, 2.5),
        (JAN.date(), 1, 2, 0, 0.0, 0.0, 2.5),
        (JAN.date(), 2, 2, 1, 0.5, -1.0, 2.0),
        fact_orders=[
            fact(1, 1, ordered=JAN),
            fact(2, 2, amount=None, ordered=FEB - ONE_MICROSECOND),
            fact(3, 2, amount=-1.0, ordered=MAR),
            fact(4, None),
            fact(5, 3, ordered=None),
        ],
    ),
    "customer_rfm_scores": case(
        (1, 0, 1, 10.0, 2, 2, 4),
        (2, 0, 1, 5.0, 2, 2, 2),
        (3, 1, 0, 0.0, 1, 1, 1),
        fact_orders=[
            *2 * [fact(1, 1, ordered=FEB)],
            fact(2, 2, ordered=FEB + timedelta(hours=23)),
            fact(None, 3, amount=None, ordered=FEB - ONE_MICROSECOND),
            fact(4, None),
        ],
    ),
    "revenue_concentration": case(
        (9, 1, 10.0, 10.0, 0.5),
        (1, 2, 5.0, 15.0, 0.75),
        (2, 3, 5.0, 20.0, 1.0),
        fact_orders=[
            *(fact(1, customer_id) for customer_id in (2, 1, 9, 9, 3, None)),
            fact(1, 3, amount=-5.0),
            fact(1, 4, amount=None),
        ],
    ),
    "customer_identity_clusters": case(
        *((customer_id, 1, 3, 10.0) for customer_id in (1, 2, 3)),
        (4, 4, 1, 0.0),
        (5, 5, 1, 0.0),
        dim_customers=[
            version(customer_id, day(1), email=email)
            for customer_id, emails in enumerate(
                [[" É@x "], ["b@x"], ["é@x", "b@x", "b@x"], ["no"], ["no", None]],
                start=1,
            )
            for email in emails
        ],
        fact_orders=[fact(1, 3), fact(1, 3), fact(2, 4, amount=None), fact(3, 9)],
    ),
    "sales_timeline": case(
        (1, run_date(1), 1, 9.0),
        (2, run_date(1), 1, None),
        (3, run_date(1), 2, 1.0),
        (4, None, 0, 1.0),
        (5, None, 0, 1.0),
        old_daily_sales=[
            (None, 0, 1.0),
            (run_date(1), 2, 1.0),
            (run_date(1), 1, None),
            (None, 0, 1.0),
            (run_date(1), 1, 9.0),
        ],
    ),
    "order_totals": case(
        (1, 1, day(1), 5, 5, 0.5, 2, False, False, 1),
        (2, 1, day(0), 2, None, None, 1, True, True, 0),
        fact_orders=[
            *(fact(1, 1, item, 0.1) for item in ("pen", "Pen", None, None)),
            fact(1, None, "pen", 0.1, None, day(3)),
            fact(2, 2, "pen", None, day(0), qty=None),
            fact(2, 1, None, None, qty=None),
            fact(None),
        ],
    ),
    "lines_with_customer_at_order_time": case(
        *2 * [(1, 1, "pen", day(1), 5.0, day(1), "Aville", "X")],
        (2, 1, "pen", day(2), 5.0, None, None, None),
        (3, 1, "pen", None, 5.0, None, None, None),
        (4, None, "pen", day(1), 5.0, None, None, None),
        dim_customers=[
            version(1, day(1), day(2)),
            version(1, day(1), day(2), None),
            version(None, day(0)),
        ],
        fact_orders=[
            fact(1),
            fact(1),
            fact(2, ordered=day(2)),
            fact(3, ordered=None),
            fact(4, None),
        ],
    ),
    "mart_reconciliation": case(
        (run_date(1), 7.0, 1.0, 2.0, 4.0, 8.0),
        (None, 0.0, 0.0, 0.0, 0.0, 0.0),
        dim_customers=[
            *3 * [version(1, day(1))],
            version(2, day(1), day(2)),
            version(None, day(1)),
        ],
        fact_orders=[
            fact(1, None, "a", 1.0),
            fact(1, 2, "a", 2.0),
            fact(1, 1, "a", 4.0),
            fact(1, 1, "a", None, None),
        ],
    ),
    "late_order_restatements": case(
        (run_date(1), day(0), 1, -1, 1, 0.0, 1, 0.0),
        (run_date(1), day(9), 2, 8, 3, 15.0, 2, 15.0),
        fact_orders=[
            fact(1, amount=None, loaded=day(0)),
            *(fact(order_id, loaded=day(9)) for order_id in (1, 2, None)),
            fact(3, ordered=None),
        ],
    ),
    "daily_sales_anomalies": case(
        *((run_date(day_number), 1, 10.0, None, "unknown") for day_number in range(49)),
        (run_date(49), 1, 20.0, 10.0, "normal"),
        (run_date(50), 1, 20.01, 10.0, "high"),
        (run_date(51), 0, 0.0, 10.0, "missing"),
        (run_date(52), 1, 5.0, 10.0, "normal"),
        (run_date(53), 1, 4.99, 10.0, "low"),
        fact_orders=[
            fact(1, amount=amount, ordered=day(day_number))
            for day_number, amount in (
                dict.fromkeys(range(49), 10.0)
                | {49: 20.0, 50: 20.01, 52: 5.0, 53: 4.99}
            ).items()
        ],
    ),
    "daily_sales_trend": case(
        (date(2024, 12, 31), 1, 10.0, 10.0, 10.0, 1, 0),
        *(
            (date(2025, 1, day_of_month), 0, 0.0, 10.0, 0.0, 0, 0)
            for day_of_month in range(1, 7)
        ),
        (date(2025, 1, 7), 0, 15.0, 15.0, 15.0, 1, 1),
        fact_orders=[
            *2 * [fact(1, ordered=JAN - ONE_MICROSECOND)],
            *(
                fact(None, customer_id, ordered=datetime(2025, 1, 7))
                for customer_id in (1, 2, None)
            ),
        ],
    ),
    "sales_rollup_by_location": case(
        ("city", "X", "Aville", 1, 1, 5.0),
        ("city", "X", None, 1, 1, None),
        ("country", "X", None, 1, 2, 5.0),
        ("city", None, None, 0, 1, 5.0),
        ("country", None, None, 0, 1, 5.0),
        ("total", None, None, 1, 3, 10.0),
        dim_customers=[
            *2 * [version(1, JAN)],
            version(2, JAN, city=None),
            version(3, JAN, None, None, country=None),
        ],
        fact_orders=[
            fact(1, 1),
            fact(1, 2, amount=None),
            fact(None, 3),
            fact(2, 4),
            fact(3, None),
        ],
    ),
    "item_sales_monthly": case(
        (JAN.date(), "pen", 1, 1, 5.0, 1, None),
        (JAN.date(), "Pen", 0, 1, 5.0, 1, None),
        (JAN.date(), "ink", 1, 0, 0.0, 3, None),
        (FEB.date(), "ink", 1, 1, 5.0, 1, 0.0),
        (MAR.date(), "pen", 1, 1, 5.0, 1, None),
        fact_orders=[
            *(
                fact(1, 1, item, ordered=order_date)
                for item, order_date in (
                    ("pen", JAN),
                    ("ink", FEB),
                    ("pen", MAR),
                    (None, JAN),
                )
            ),
            fact(None, 1, "Pen", ordered=JAN),
            fact(1, 1, "ink", None, FEB - ONE_MICROSECOND, qty=None),
        ],
    ),
    "item_price_history": case(
        ("pen", run_date(1), run_date(6), 1.0, 2),
        ("pen", run_date(6), run_date(7), 2.0, 1),
        ("pen", run_date(7), None, 1.0, 1),
        fact_orders=[
            fact(1, amount=price, ordered=day(day_number))
            for day_number, prices in {
                1: [2.0, 1.0],
                3: [None],
                5: [1.0],
                6: [2.0, 2.0, 1.0],
                7: [1.0],
            }.items()
            for price in prices
        ],
    ),
    "customer_summary_refresh_touched": case(
        *2 * [(1, "Old", 9.0, 9, None, None, False)],
        (2, "Ada One", 10.0, 2, day(1), day(1), True),
        (3, "Ada One", 5.0, 1, day(1), day(1), True),
        (4, "Old", 9.0, 9, None, None, False),
        old_customer_summary=[
            (customer_id, "Old", 9.0, 9, None, None) for customer_id in (1, 1, 2, 2, 4)
        ],
        dim_customers=[
            *(version(customer_id, LAST_REFRESH) for customer_id in (1, 2, 3, 5)),
            version(3, JAN, LAST_REFRESH + ONE_MICROSECOND),
        ],
        fact_orders=[
            *(
                fact(1, customer_id, loaded=LAST_REFRESH)
                for customer_id in (1, 2, 3, 5)
            ),
            *(
                fact(2, customer_id, loaded=LAST_REFRESH + ONE_MICROSECOND)
                for customer_id in (2, 4, None)
            ),
        ],
    ),
    "daily_sales_drift": case(
        (run_date(2), "outdated", 1, 1, None, 1, 5.0),
        (run_date(3), "missing", 0, None, None, 1, 5.0),
        (run_date(4), "unbacked", 1, 1, 5.0, None, None),
        (None, "repeated", 2, 1, 5.0, 1, 5.0),
        old_daily_sales=[
            (run_date(1), 1, 5.0),
            (run_date(2), 1, None),
            (run_date(4), 1, 5.0),
            *2 * [(None, 1, 5.0)],
        ],
        fact_orders=[
            fact(1, ordered=order_date) for order_date in (day(1), day(2), day(3), None)
        ],
    ),
    "stream_new_rows": case(
        ("orders_raw", day(4), "feed.json", "INSERT", 1, 2),
        ("orders_raw", day(4) + ONE_MICROSECOND, "feed.json", "INSERT", 2, 1),
        ("customers_raw", day(5), "Feed.json", "INSERT", 2, 1),
        orders_raw=build_raw_rows("1", "1", at=day(4))
        + build_raw_rows("1", at=day(4) + ONE_MICROSECOND),
        customers_raw=build_raw_rows("1", at=day(5), name="Feed.json"),
    ),
    "stream_latest_customer": case(
        (1, "Ada One", "a@example.com", None, "X", day(2), 2),
        (2, "Ada One", "a@example.com", "B", "X", day(1), 4),
        customers_raw=build_raw_rows(
            customer(1, None), customer(2, "Z", updated_at=str(day(1))), customer(None)
        )
        + build_raw_rows(
            *(
                customer(*id_and_city, updated_at=str(day(1)))
                for id_and_city in zip((1, 2, 2, 2), "ZBAA")
            ),
            at=day(6),
        ),
    ),
    "stream_orders_awaiting_customer": case(
        (2, 2, day(2), day(2), "ready"),
        (3, 3, day(2), day(2) + ONE_MICROSECOND, "released"),
        *2 * [(None, 4, day(2), None, "waiting")],
        dim_customers=[version(1, day(1)), version(2, day(0), day(1))],
        orders_raw=build_raw_rows(
            order(1, 1),
            order(2, 2, []),
            order(3, 3),
            order(None, 4),
            order(None, 4),
            order(5, None),
        ),
        customers_raw=build_raw_rows(customer(2))
        + build_raw_rows(customer(3), at=day(2) + ONE_MICROSECOND)
        + build_raw_rows(customer(2), at=day(7)),
    ),
    "fact_backfill_new_fields": case(
        *2 * [(*fact(1), "", "7")],
        (2, 1, "pen", 2.5, 2, 5.0, SENT_AT, day(8), None, None),
        (*fact(None), None, None),
        orders_raw=build_raw_rows(
            '{"order_id": 1, "channel": "app"}',
            '{"order_id": "1", "channel": "", "coupon": "x"}',
            '{"channel": "web"}',
            order(2),
        )
        + build_raw_rows('{"order_id": 1, "coupon": {"code": 7}}', at=day(3))
        + build_raw_rows('{"order_id": 1, "coupon": {"code": "0"}}', at=day(4)),
        fact_orders=[fact(1), fact(1), fact(None)],
    ),
    "erase_lapsed_customers": case(
        ("dim_customers", True, 1, None, None, "Aville", day(-400), None),
        *(
            (
                "dim_customers",
                False,
                customer_id,
                "Ada One",
                "a@example.com",
                "Aville",
                day(-400),
                None,
            )
            for customer_id in (2, 3, None)
        ),
        ("customer_summary", True, 4, None, None, None, None, 9.0),
        ("customer_summary", False, 5, "Kept", None, None, None, 9.0),
        *(
            (
                "customers_raw",
                False,
                customer_id,
                "Ada One",
                "a@example.com",
                "Aville",
                None,
                None,
            )
            for customer_id in (2, None)
        ),
        dim_customers=[
            version(customer_id, day(-400)) for customer_id in (1, 2, 3, None)
        ],
        fact_orders=[
            fact(1, 1, loaded=datetime(2024, 7, 1) - ONE_MICROSECOND),
            fact(2, 2, loaded=datetime(2024, 7, 1)),
        ],
        orders_raw=build_raw_rows(order(1, "3", [])),
        old_customer_summary=[
            (4, "Gone", 9.0, 1, day(-400), None),
            (5, "Kept", 9.0, 1, datetime(2024, 7, 1), None),
        ],
        customers_raw=build_raw_rows(*map(customer, (1, "4", 2, None))),
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected query. Queries run concurrently because one alone leaves most cores idle."""

    def run_query(name, data_dir):
        return queries.by_name()[name](
            spark, write_extract(data_dir, CASES[name][0])
        ).collect()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(name, results):
    assert bag(results[name].result()) == bag(CASES[name][1])
