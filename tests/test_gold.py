"""Check that incremental refreshes of the gold marts always match a full refresh."""

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import bag, day, fact, create_df, order, create_raw_df, version
from tillhouse import schemas
from tillhouse.plans import catch_up, gold, maintenance
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_in_parallel


def append_facts(warehouse, rows):
    warehouse.fact_orders.append(create_df(warehouse.spark, schemas.FACT_ORDERS, rows))


def refresh_and_read_marts(warehouse, *refresh_fns):
    run_in_parallel(
        warehouse.spark,
        *(lambda refresh=refresh: refresh(warehouse) for refresh in refresh_fns)
    )
    return bag(warehouse.daily_sales.read()), bag(warehouse.customer_summary.read())


def catch_up_and_read_marts(warehouse):
    return refresh_and_read_marts(
        warehouse, catch_up.daily_sales, catch_up.customer_summary
    )


def test_incremental_refresh_matches_full_refresh(spark, warehouse, tmp_path):
    tables = generate_edge_case_tables(seed=2)
    reference_warehouse = Warehouse(spark, str(tmp_path / "twin"))
    existing_marts = {
        "daily_sales": create_df(spark, schemas.DAILY_SALES, tables["old_daily_sales"]),
        "customer_summary": create_df(
            spark, schemas.CUSTOMER_SUMMARY, tables["old_customer_summary"]
        ),
    }
    versions_df = create_df(spark, schemas.DIM_CUSTOMERS, tables["dim_customers"])
    reference_warehouse.take_over(existing_marts | {"dim_customers": versions_df})
    append_facts(reference_warehouse, tables["fact_orders"])

    warehouse.take_over(existing_marts)
    for batch_slice in (slice(20), slice(20, 300)):
        append_facts(warehouse, tables["fact_orders"][batch_slice])
        catch_up_and_read_marts(warehouse)
    maintenance.compact_silver(warehouse)
    append_facts(warehouse, tables["fact_orders"][300:])
    warehouse.dim_customers.append(versions_df)
    assert catch_up_and_read_marts(warehouse) == refresh_and_read_marts(
        reference_warehouse, gold.refresh_daily_sales, gold.refresh_customer_summary
    )


def test_incremental_customer_refresh_does_not_read_processed_facts(
    spark, warehouse, tmp_path
):
    history_dir = tmp_path / "history"
    create_df(spark, schemas.FACT_ORDERS, [fact(1)]).write.parquet(str(history_dir))
    warehouse.fact_orders.adopt(str(history_dir))
    warehouse.dim_customers.append(
        create_df(spark, schemas.DIM_CUSTOMERS, [version(1, day(0))])
    )
    catch_up.customer_summary(warehouse)

    for path in history_dir.glob("*.parquet"):
        path.write_bytes(b"deliberately unreadable")
    append_facts(warehouse, [fact(2, amount=0.1, ordered=day(3))])
    catch_up.customer_summary(warehouse)
    assert bag(warehouse.customer_summary.read()) == bag(
        [(1, "Ada One", 5.1, 2, day(1), day(3))]
    )


def test_totals_are_recomputed_after_corrections_and_rollbacks(spark, warehouse):
    warehouse.dim_customers.append(
        create_df(spark, schemas.DIM_CUSTOMERS, [version(1, day(0))])
    )
    append_facts(warehouse, [fact(1), fact(1, item="ink"), fact(2, amount=1.0)])
    catch_up_and_read_marts(warehouse)

    correction = order(1, items=[("pen", 2, 1)], order_date=str(day(1)))
    maintenance.apply_corrections(warehouse, create_raw_df(spark, [correction], day(5)))
    assert catch_up_and_read_marts(warehouse) == (
        bag([(day(1).date(), 2, 3.0)]),
        bag([(1, "Ada One", 3.0, 2, day(1), day(1))]),
    )

    maintenance.roll_back(warehouse, day(2))
    append_facts(warehouse, [fact(3, amount=7.0)])
    assert catch_up_and_read_marts(warehouse) == (
        bag([(day(1).date(), 3, 18.0)]),
        bag([(1, "Ada One", 18.0, 4, day(1), day(1))]),
    )


def test_rollback_restores_corrected_order_lines_as_of_target_time(spark, warehouse):
    append_facts(warehouse, [fact(1), fact(1)])
    for day_number, item in ((5, "ink"), (5, "ink"), (7, "pad")):
        maintenance.apply_corrections(
            warehouse,
            create_raw_df(spark, [order(1, items=[(item, 2, 1)])], day(day_number)),
        )
    for day_number, expected_items in (
        (6, ["ink"]),
        (6, ["ink"]),
        (2, ["pen", "pen"]),
        (1, []),
        (6, []),
    ):
        maintenance.roll_back(warehouse, day(day_number))
        assert bag(warehouse.fact_orders.read().select("item_name")) == bag(
            zip(expected_items)
        )


def test_refresh_touched_customers_includes_late_arriving_orders(spark, warehouse):
    warehouse.dim_customers.append(
        create_df(spark, schemas.DIM_CUSTOMERS, [version(1, day(5))])
    )
    for day_number in (2, 3):
        append_facts(warehouse, [fact(day_number, loaded=day(day_number))])
        gold.refresh_touched_customers(warehouse)
    assert bag(warehouse.customer_summary.read().select("total_spent")) == bag(
        [(10.0,)]
    )
    assert gold.refresh_touched_customers(warehouse).isEmpty()


def test_refresh_touched_days_advances_watermark_only_on_mart_commit(
    warehouse, monkeypatch
):
    append_facts(
        warehouse,
        [
            fact(1, ordered=day(1), loaded=day(2)),
            fact(2, ordered=day(2), loaded=day(3)),
        ],
    )
    assert gold.refresh_touched_days(warehouse).count() == 2
    append_facts(warehouse, [fact(3, ordered=day(1), loaded=day(9))])

    def raise_storage_error(*_):
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tillhouse.sources.files.rename", raise_storage_error)
        gold.refresh_touched_days(warehouse)
    assert bag(gold.refresh_touched_days(warehouse)) == bag([(day(1).date(),)])
    assert gold.refresh_touched_days(warehouse).isEmpty()
    assert bag(warehouse.daily_sales.read()) == bag(
        [(day(1).date(), 2, 10.0), (day(2).date(), 1, 5.0)]
    )
