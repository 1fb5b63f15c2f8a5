"""The whole daily job on two days of made-up uploads, with made-up outages."""

import threading
from datetime import date, datetime

import pytest

from tests.support import (
    bag,
    snapshot_tables,
    customer,
    day,
    order,
    settings,
    write_landing_file,
    version,
)
from tillhouse.plans import bronze
from tillhouse.plans.daily_run import RetryPolicy, run_daily
from tillhouse.plans.quality import QualityGateError
from tillhouse.plans.records import ConversionError
from tillhouse.plans.warehouse import Warehouse
from tillhouse.sources import files

FIRST = datetime(2025, 7, 1, 14, 5)
SECOND = datetime(2025, 7, 2, 10)

# Day 2 reuses the file names and contains an address change, a late-arriving customer, a re-sent order with an extra
# item, a late-arriving order, and a line item with a null name that would be duplicated without exactly-once delivery.
UPLOADS = {
    1: ([customer(1), customer(2)], [order(10, 1), order(11, 3)]),
    2: (
        [customer(1, city="Bville"), customer(3, name="Cy Three")],
        [
            order(10, 1, [("pen", 2.5, 2), ("ink", 7, 1)]),
            order(12, 2),
            order(13, 1, [(None, 0.1, 3)], str(SECOND)),
        ],
    ),
}


@pytest.fixture
def run(spark, warehouse, tmp_path):
    def run_day(day_number, retry=RetryPolicy(times=0), **options):
        return run_daily(
            spark,
            str(tmp_path / "landing"),
            warehouse.root,
            day(day_number),
            retry=retry,
            **options
        )

    return run_day


def land_feeds(tmp_path, customers, orders):
    write_landing_file(tmp_path / "landing", "customers.json", customers)
    write_landing_file(tmp_path / "landing", "orders.json", orders)


def assert_state_after_two_days(warehouse):
    tables = snapshot_tables(Warehouse(warehouse.spark, warehouse.root))
    assert [
        tables[name].total() for name in ("customers_raw", "orders_raw", "fact_orders")
    ] == [4, 5, 5]
    assert tables["dim_customers"] == bag(
        [
            version(1, day(1), day(2)),
            version(1, day(2), city="Bville"),
            version(2, day(1)),
            version(3, day(2), name="Cy Three"),
        ]
    )
    assert tables["daily_sales"] == bag(
        [(date(2025, 7, 1), 3, 22.0), (date(2025, 7, 2), 1, 0.3)]
    )
    assert tables["customer_summary"] == bag(
        [
            (1, "Ada One", 12.3, 6, FIRST, SECOND),
            (2, "Ada One", 5.0, 2, FIRST, FIRST),
            (3, "Cy Three", 5.0, 2, FIRST, FIRST),
        ]
    )


def test_two_daily_loads_followed_by_run_without_new_data(run, warehouse, tmp_path):
    for day_number in UPLOADS:
        land_feeds(tmp_path, *UPLOADS[day_number])
        assert [check.passed for check in run(day_number)] == [True] * 3
    assert_state_after_two_days(warehouse)

    upstream_tables = (
        warehouse.customers_raw,
        warehouse.orders_raw,
        warehouse.dim_customers,
        warehouse.fact_orders,
    )
    snapshots_before = [table.snapshot() for table in upstream_tables]
    assert len(run(3)) == 3
    assert [table.snapshot() for table in upstream_tables] == snapshots_before
    assert_state_after_two_days(warehouse)
    assert not any(row.has_data for row in warehouse.backlog().collect())


def test_run_without_new_data_refreshes_marts_for_selected_mode(
    run, warehouse, tmp_path
):
    land_feeds(tmp_path, [customer(1), customer(1)], [order(1, order_date=None)])
    for day_number, (as_written, total_spent, null_date_count) in enumerate(
        [(True, 10.0, 1), (True, 10.0, 2), (False, 5.0, 1)]
    ):
        with pytest.raises(QualityGateError):
            run(day_number, as_written=as_written)
        assert bag(warehouse.customer_summary.read().select("total_spent")) == {
            (total_spent,): 1
        }
        assert bag(warehouse.daily_sales.read()) == {(None, 1, 5.0): null_date_count}


def test_truncated_file_is_recorded_and_skipped_until_complete(
    run, warehouse, tmp_path
):
    land_feeds(tmp_path, [customer(1)], [order(0), "", "{oops"])
    truncated_file = tmp_path / "landing/more orders.json.gz"
    orders = list(map(order, range(1, 1001)))
    write_landing_file(truncated_file.parent, truncated_file.name, orders)
    truncated_file.write_bytes(
        truncated_file.read_bytes()[: truncated_file.stat().st_size // 2]
    )
    for day_number in (1, 2):
        run(day_number)
        assert bag(warehouse.daily_sales.read()) == bag([(FIRST.date(), 1, 5.0)])
    write_landing_file(truncated_file.parent, truncated_file.name, orders)
    run(3)
    assert bag(warehouse.daily_sales.read()) == bag([(FIRST.date(), 1001, 5005.0)])
    assert bag(bronze.read_upload_outcomes(warehouse)) == bag(
        [
            (day(1), "customers.json", False, 1, 0),
            (day(1), "orders.json", False, 1, 1),
            (day(1), truncated_file.name, True, 0, 0),
            (day(3), truncated_file.name, False, 1000, 0),
        ]
    )


def test_recovers_from_crash_after_each_write_without_loss_or_duplicates(
    run, warehouse, tmp_path, monkeypatch
):
    land_feeds(tmp_path, *UPLOADS[1])
    run(1)
    land_feeds(tmp_path, *UPLOADS[2])
    original_rename = files.rename
    remaining_writes = threading.Semaphore(0)

    def rename_or_fail(*args):
        if not remaining_writes.acquire(blocking=False):
            raise OSError("made-up outage")
        original_rename(*args)

    monkeypatch.setattr(files, "rename", rename_or_fail)
    for attempt in range(1, 30):
        remaining_writes.release()
        try:
            run(2)
            break
        except OSError:
            assert warehouse.dim_customers.read().count() in (2, 4)
    # One attempt per write: two each for raw tables, silver tables, offsets, running totals and marts.
    assert attempt == 10
    assert_state_after_two_days(warehouse)


def test_small_load_writes_few_files_regardless_of_shuffle_partitions(
    spark, run, warehouse, tmp_path
):
    land_feeds(tmp_path, map(customer, range(300)), (order(i, i) for i in range(300)))
    with settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        run(1)
    assert (
        max(len(table.read().inputFiles()) for table in warehouse.tables.values()) <= 3
    )


def test_failed_quality_checks_fail_run_without_rollback(run, warehouse, tmp_path):
    land_feeds(
        tmp_path,
        [customer(None), customer(1)],
        [order(1, 1, [("pen", 2.5, -1), ("ink", 1, 0), ("pad", 1, None)])],
    )
    with pytest.raises(QualityGateError) as exc_info:
        run(1)
    assert bag(exc_info.value.report) == bag(
        [
            ("no_null_customer_ids", 1, False),
            ("no_duplicate_active_records", 0, True),
            ("no_negative_revenue", 1, False),
        ]
    )
    assert bag(warehouse.daily_sales.read()) == bag([(date(2025, 7, 1), 1, -2.5)])


@pytest.mark.parametrize(
    ("failures", "attempts", "succeeds"),
    [
        ([OSError()] * 2, 3, True),
        ([OSError()] * 3, 3, False),
        ([ConversionError([])], 1, False),
    ],
)
def test_retries_step_twice_except_on_data_errors(failures, attempts, succeeds):
    calls = []

    def step():
        calls.append(None)
        if len(calls) <= len(failures):
            raise failures[len(calls) - 1]
        return "done"

    if succeeds:
        assert RetryPolicy(pause_seconds=0)(step) == "done"
    else:
        with pytest.raises(type(failures[-1])):
            RetryPolicy(pause_seconds=0)(step)
    assert len(calls) == attempts
