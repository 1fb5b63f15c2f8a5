"""Tests for streaming restarts, replays and late-arriving data, using synthetic documents and simulated failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    bag,
    customer,
    day,
    fact,
    create_df,
    order,
    create_raw_df,
    version,
)
from tillhouse import schemas
from tillhouse.plans import silver
from tillhouse.sources.table import Table
from tillhouse.streaming import monitors, upkeep
from tillhouse.streaming.running import await_all

# A null item name never matches on the merge key, so applying a load twice would produce a duplicate row.
ORDER_WITH_NULL_ITEM_NAME = order(1, items=[(None, 1, 1)])


def fail_once_after(method_name, start_job, monkeypatch):
    """Run a streaming job and inject a failure after a table write but before the checkpoint commit."""
    original_write = getattr(Table, method_name)

    def write_and_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, method_name, write_and_fail)
        await_all(start_job())


def test_replayed_micro_batch_is_idempotent_and_updates_mart(
    spark, warehouse, monkeypatch
):
    warehouse.orders_raw.append(create_raw_df(spark, [ORDER_WITH_NULL_ITEM_NAME]))
    fail_once_after(
        "append", lambda: upkeep.maintain_daily_sales(warehouse), monkeypatch
    )
    await_all(upkeep.maintain_daily_sales(warehouse))
    assert bag(warehouse.daily_sales.read()) == bag([(day(1).date(), 1, 1.0)])


def test_replayed_micro_batch_does_not_double_count_metrics(
    spark, warehouse, monkeypatch
):
    monitor = monitors.LoadQuality(warehouse)
    warehouse.orders_raw.append(create_raw_df(spark, [ORDER_WITH_NULL_ITEM_NAME]))
    fail_once_after("revise", monitor.start, monkeypatch)
    warehouse.orders_raw.append(
        create_raw_df(spark, [order(2, items=[("pen", 1, -1)])])
    )
    await_all(monitor.start())
    metrics_df = monitor.read().select(
        "documents", "keyless_lines", "negative_lines", "passed"
    )
    assert bag(metrics_df) == bag([(2, 1, 1, False)])


def test_batch_and_streaming_loads_interleave_without_duplicates(
    spark, warehouse, tmp_path
):
    backlog_path = str(tmp_path / "backlog")
    create_raw_df(spark, [ORDER_WITH_NULL_ITEM_NAME]).write.parquet(backlog_path)
    warehouse.orders_raw.adopt(backlog_path)
    silver.load_orders(warehouse, day(1))

    [query] = upkeep.maintain_facts(warehouse, interval="100 milliseconds")
    try:
        warehouse.orders_raw.append(
            create_raw_df(spark, [ORDER_WITH_NULL_ITEM_NAME], day(2))
        )
        query.processAllAvailable()
        # The first call may return based on a file listing that started before the append.
        query.processAllAvailable()
    finally:
        query.stop()
    silver.load_orders(warehouse, day(3))
    assert bag(warehouse.fact_orders.read().select("loaded_at")) == bag(
        [(day(1),), (day(2),)]
    )


def test_summary_reflects_late_arriving_and_renamed_customers_without_new_orders(
    spark, warehouse
):
    def refresh_and_read_summary():
        await_all(upkeep.maintain_customer_summary(warehouse))
        return bag(
            warehouse.customer_summary.read().select(
                "customer_id", "name", "total_spent"
            )
        )

    warehouse.dim_customers.append(
        create_df(spark, schemas.DIM_CUSTOMERS, [version(1, day(0))])
    )
    warehouse.fact_orders.append(
        create_df(
            spark, schemas.FACT_ORDERS, [fact(1, customer_id=1), fact(2, customer_id=2)]
        )
    )
    assert refresh_and_read_summary() == bag([(1, "Ada One", 5.0)])
    warehouse.customers_raw.append(
        create_raw_df(spark, [customer(1, name="Ada Two"), customer(2, name="Bo Two")])
    )
    assert refresh_and_read_summary() == bag([(1, "Ada Two", 5.0), (2, "Bo Two", 5.0)])
