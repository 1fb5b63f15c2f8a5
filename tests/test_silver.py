"""Tests for the SCD2 customer dimension and order facts, using synthetic documents and hand-computed results."""

import pytest

from tests.support import bag, customer, day, create_df, order, create_raw_df, version
from tillhouse import schemas
from tillhouse.plans import silver
from tillhouse.plans.records import ConversionError

RESENT_CUSTOMERS = [
    customer(1, city="Bville"),
    customer(2),
    customer(3, name="Ada Two"),
    customer(4, city=None),
    customer(5, city="Cville", updated_at="2025-07-01 10:00:00"),
    customer(5, city="Dville", updated_at="2025-07-01 09:00:00"),
    customer(7),
    customer(None),
]


@pytest.fixture
def known_customers(spark, warehouse):
    warehouse.dim_customers.append(
        create_df(
            spark,
            schemas.DIM_CUSTOMERS,
            [version(customer_id, day(1)) for customer_id in range(1, 7)],
        )
    )
    warehouse.customers_raw.append(create_raw_df(spark, RESENT_CUSTOMERS))


@pytest.mark.usefixtures("known_customers", "either_path")
def test_only_city_or_email_change_creates_new_version(warehouse):
    silver.load_customers(warehouse, day(2))
    silver.load_customers(warehouse, day(3))
    assert bag(warehouse.dim_customers.read()) == bag(
        [
            *(version(customer_id, day(1), day(2)) for customer_id in (1, 4, 5)),
            version(1, day(2), city="Bville"),
            version(2, day(1)),
            version(3, day(1), name="Ada Two"),
            version(4, day(2), city=None),
            version(5, day(2), day(2), city="Dville"),
            version(5, day(2), city="Cville"),
            version(6, day(1)),
            version(7, day(2)),
            version(None, day(2)),
        ]
    )


@pytest.mark.usefixtures("known_customers")
def test_as_written_leaves_duplicate_current_rows(warehouse):
    silver.load_customers(warehouse, day(2), as_written=True)
    current_counts_df = (
        warehouse.dim_customers.read()
        .where("is_current")
        .groupBy("customer_id")
        .count()
    )
    assert dict(current_counts_df.collect()) == {
        1: 1,
        2: 2,
        3: 2,
        4: 2,
        5: 2,
        6: 1,
        7: 1,
        None: 1,
    }


def test_versions_are_contiguous_and_batch_order_overrides_updated_at(spark, warehouse):
    for day_number, city in enumerate(["Aville", "Bville", "Aville"], start=1):
        document = customer(1, city, updated_at=str(day(-day_number)))
        warehouse.customers_raw.append(
            create_raw_df(spark, [document], day(day_number))
        )
        silver.load_customers(warehouse, day(day_number))
    expected = [
        version(1, day(1), day(2)),
        version(1, day(2), day(3), city="Bville"),
        version(1, day(3)),
    ]
    assert bag(warehouse.dim_customers.read()) == bag(expected)


def test_merge_only_inserts_lines_with_unmatched_keys(spark, warehouse):
    original_order = order(1, items=[("pen", 1, 1), ("pen", 1, 1), (None, 1, 1)])
    resent_order = order(1, items=[("pen", 1, 9), ("Pen", 1, 2), (None, 1, 1)])
    for day_number, document in enumerate([original_order, resent_order], start=1):
        warehouse.orders_raw.append(create_raw_df(spark, [document]))
        silver.load_orders(warehouse, day(day_number))
    silver.load_orders(warehouse, day(3))
    assert bag(
        warehouse.fact_orders.read().select("item_name", "qty", "loaded_at")
    ) == bag(
        [
            ("pen", 1, day(1)),
            ("pen", 1, day(1)),
            (None, 1, day(1)),
            ("Pen", 2, day(2)),
            (None, 1, day(2)),
        ]
    )


def test_rejected_batch_stays_pending_until_non_strict_run(spark, warehouse):
    warehouse.orders_raw.append(create_raw_df(spark, [order(1), order("W-2")]))
    with pytest.raises(ConversionError):
        silver.load_orders(warehouse, day(1), strict=True)
    assert warehouse.order_changes.has_data() and warehouse.fact_orders.read().isEmpty()

    silver.load_orders(warehouse, day(2))
    silver.record_positions(warehouse)
    assert not warehouse.order_changes.has_data()
    assert bag(warehouse.fact_orders.read().select("order_id")) == bag([(1,), (None,)])
