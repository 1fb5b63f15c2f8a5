"""Tests for incremental updates, column backfills and erasure. All data is synthetic and outages are simulated."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    bag,
    snapshot_tables,
    customer,
    day,
    fact,
    create_df,
    order,
    create_raw_df,
    settings,
)
from tillhouse import schemas
from tillhouse.plans import catch_up, erasure, gold, maintenance, silver
from tillhouse.plans.warehouse import TOTALS, Warehouse
from tillhouse.sources.table import BUCKET_BYTES_SETTING, Table
from tillhouse.streaming import monitors, upkeep
from tillhouse.streaming.running import await_all


@pytest.fixture
def small_buckets(spark):
    with settings(spark, {BUCKET_BYTES_SETTING: "400"}):
        yield


def files_of(table):
    return set(table.read().inputFiles())


def local(location):
    return Path(location.removeprefix("file:"))


def corrupt_parquet_data(location):
    """Corrupt a Parquet file's data but keep its footer, so that it can be skipped but not scanned."""
    path = local(location)
    content = path.read_bytes()
    footer_size = pq.read_metadata(path).serialized_size + 8
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").write_bytes(b"")


def test_incremental_load_skips_unaffected_files(spark, warehouse):
    def load_orders(day_number, orders):
        warehouse.orders_raw.append(create_raw_df(spark, orders))
        silver.load_orders(warehouse, day(day_number))

    eight_file_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    with settings(spark, eight_file_conf):
        load_orders(1, [order(i * 7 % 800) for i in range(800)])
    catch_up.daily_sales(warehouse)
    first_file, *other_files = sorted(files_of(warehouse.fact_orders))
    assert len(other_files) == 7
    for location in other_files:
        corrupt_parquet_data(location)

    load_orders(
        2,
        [
            order(3, items=[("pen", 2.5, 2), ("ink", 1, 1)]),
            *map(order, range(800, 900)),
        ],
    )
    corrupt_parquet_data(first_file)
    catch_up.daily_sales(warehouse)
    assert bag(warehouse.daily_sales.read()) == bag([(day(1).date(), 900, 4501.0)])


@pytest.mark.usefixtures("small_buckets")
def test_single_customer_micro_batch_rewrites_few_files(spark, warehouse):
    monitor = monitors.LatestCustomers(warehouse)
    tables = [
        warehouse.dim_customers,
        warehouse.customer_summary,
        warehouse.table(TOTALS, "customers", schemas.CUSTOMER_TOTALS),
        warehouse.table("monitors", monitor.NAME, schemas.LATEST_CUSTOMERS),
    ]
    for batch, customer_ids in enumerate([range(16), range(16), [5]], start=1):
        files_before = list(map(files_of, tables))
        warehouse.customers_raw.append(
            create_raw_df(
                spark,
                [customer(key, name=f"N{batch}") for key in customer_ids],
                day(batch),
            )
        )
        warehouse.orders_raw.append(
            create_raw_df(
                spark,
                [order(100 * batch + key, key) for key in customer_ids],
                day(batch),
            )
        )
        await_all([*upkeep.maintain_customer_summary(warehouse), *monitor.start()])

    for table, old_files in zip(tables, files_before):
        assert 0 < len(old_files - files_of(table)) < len(old_files) / 2
    summary_df = warehouse.customer_summary.read()
    assert bag(summary_df) == bag(
        gold.customer_summary(
            warehouse.fact_orders.read(), warehouse.dim_customers.read()
        )
    )
    assert bag(summary_df.select("name", "total_spent")) == {
        ("N2", 10.0): 15,
        ("N3", 15.0): 1,
    }
    assert bag(monitor.read().select("name", "documents")) == {
        ("N2", 2): 15,
        ("N3", 3): 1,
    }


@pytest.mark.usefixtures("small_buckets")
def test_single_order_correction_rewrites_one_file(spark, warehouse):
    fact_table = warehouse.fact_orders
    fact_table.append(
        create_df(spark, schemas.FACT_ORDERS, [*map(fact, range(30)), fact(None)])
    )
    for order_id in (1, 2):
        files_before = files_of(fact_table)
        maintenance.apply_corrections(
            warehouse,
            create_raw_df(
                spark, [order(order_id, 1, [("ink", 7, 1)], str(day(1)))], day(3)
            ),
        )
    assert len(files_before - files_of(fact_table)) == 1 < len(files_before) / 4
    corrected = [fact(order_id, 1, "ink", 7.0, loaded=day(3)) for order_id in (1, 2)]
    assert bag(fact_table.read()) == bag(
        [*corrected, *map(fact, [None, 0, *range(3, 30)])]
    )


def test_loads_and_corrections_preserve_backfilled_columns(spark, warehouse):
    warehouse.create()
    warehouse.orders_raw.append(
        create_raw_df(spark, [order(1)[:-1] + ', "coupon": {"code": "TEN"}}'])
    )
    silver.load_orders(warehouse, day(1))
    silver.record_positions(warehouse)
    for _ in range(2):
        maintenance.backfill_order_fields(warehouse, {"coupon_code": "coupon.code"})
    assert not warehouse.order_changes.has_data()

    reopened = Warehouse(spark, warehouse.root)
    reopened.create()
    reopened.orders_raw.append(create_raw_df(spark, [order(1), order(2)]))
    silver.load_orders(reopened, day(2))
    maintenance.apply_corrections(
        reopened, create_raw_df(spark, [order(1, items=[("ink", 1, 1)])], day(3))
    )
    actual_df = reopened.fact_orders.read().select(
        "order_id", "item_name", "coupon_code"
    )
    assert bag(actual_df) == bag([(1, "ink", "TEN"), (2, "pen", None)])
    for invalid_fields in ({"price": "price"}, {"extra": "a.b.c"}):
        with pytest.raises(ValueError):
            maintenance.backfill_order_fields(warehouse, invalid_fields)


@pytest.mark.parametrize("streaming", [False, True])
def test_interrupted_erasure_completes_on_retry_and_preserves_stream_offset(
    spark, warehouse, monkeypatch, streaming
):
    def consume_changes():
        (
            await_all(upkeep.maintain_dimension(warehouse))
            if streaming
            else silver.load_customers(warehouse, day(1))
        )

    def raise_storage_error(*_):
        raise OSError("made-up outage")

    # A record with a null ID adds a row each time it is applied, which exposes any reprocessing.
    warehouse.customers_raw.append(
        create_raw_df(
            spark, [customer(1, name="Secret"), customer(None, name="Consumed")]
        )
    )
    consume_changes()
    warehouse.customers_raw.append(
        create_raw_df(
            spark, [customer(1, name="Secret"), customer(None, name="Pending")]
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "rewrite", raise_storage_error)
        erasure.erase_customers(
            warehouse, erasure.find_lapsed_customers(warehouse, day(9))
        )
    erasure.erase_customers(warehouse, erasure.find_lapsed_customers(warehouse, day(9)))

    stale_files = [
        path
        for folder in erasure.list_stale_copies(warehouse)
        for path in local(folder).rglob("*.parquet")
    ]
    for path in set(local(warehouse.root).rglob("*.parquet")).difference(stale_files):
        assert "Secret" not in str(pq.ParquetFile(path).read().to_pylist())
    consume_changes()
    assert bag(warehouse.dim_customers.read().select("name")) == bag(
        [(None,), ("Consumed",), ("Pending",)]
    )
    assert warehouse.customer_changes.everything().rows.count() == 2

    state_before = snapshot_tables(warehouse), erasure.list_stale_copies(warehouse)
    erasure.erase_customers(warehouse, erasure.find_lapsed_customers(warehouse, day(9)))
    assert (
        snapshot_tables(warehouse),
        erasure.list_stale_copies(warehouse),
    ) == state_before
