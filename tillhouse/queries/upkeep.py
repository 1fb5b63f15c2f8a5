"""Warehouse maintenance: rebuilds, repairs, corrections, data erasure and archiving."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tillhouse.operators.joins import lookup_join
from tillhouse.plans import erasure, maintenance, records, silver
from tillhouse.plans.archive import MonthlyArchive
from tillhouse.queries.extract import BACKLOG_RUN_TIME, read, create_scratch_warehouse
from tillhouse.sources.scratch import create_scratch_folder

LAST_GOOD_RUN = datetime(2025, 6, 1, 6)
LAPSED_BEFORE = datetime(2024, 7, 1)
NEW_ORDER_FIELDS = {"channel": "channel", "coupon_code": "coupon.code"}

log = logging.getLogger(__name__)


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the customer mart from the raw tables alone, adding version and order line counts per customer."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers_raw", "orders_raw")
    for check in maintenance.rebuild_from_bronze(warehouse):
        log.log(
            logging.INFO if check.passed else logging.WARNING,
            "%s: %d violations",
            *check[:2]
        )
    return (
        warehouse.customer_summary.read()
        .join(
            _count_rows_per_customer(warehouse.dim_customers.read(), "versions"),
            "customer_id",
        )
        .join(
            _count_rows_per_customer(warehouse.fact_orders.read(), "line_count"),
            "customer_id",
        )
    )


def scd2_repair_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge redundant SCD2 versions, make intervals contiguous and keep at most one current row per customer."""
    return maintenance.repair_history(
        create_scratch_warehouse(spark, data_dir, "dim_customers")
    )


def scd2_rebuild_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild customer history by event time, using each document's update timestamp."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers_raw")
    maintenance.rebuild_history_by_event_time(warehouse)
    return warehouse.dim_customers.read()


def dimension_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add inferred members for buyers missing from the dimension and return them with their unmatched spend."""
    return maintenance.add_inferred_members(
        create_scratch_warehouse(spark, data_dir, "dim_customers", "fact_orders")
    )


def rollback_to_run(
    spark: SparkSession, data_dir: str, run_time: datetime = LAST_GOOD_RUN
) -> DataFrame:
    """Roll back to an earlier run and return the dimension with each customer's remaining fact row count."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "dim_customers", "fact_orders"
    )
    maintenance.roll_back(warehouse, run_time)
    line_counts = _count_rows_per_customer(warehouse.fact_orders.read(), "kept_lines")
    return lookup_join(
        warehouse.dim_customers.read(), line_counts, ["customer_id"]
    ).fillna({"kept_lines": 0})


def fact_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each resent order's lines with those from its latest document and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_orders")
    maintenance.apply_corrections(warehouse, read(spark, data_dir, "orders_raw"))
    return warehouse.fact_orders.read()


def fact_backfill_new_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, str] = NEW_ORDER_FIELDS,
    run_time: datetime = BACKLOG_RUN_TIME,
) -> DataFrame:
    """Merge pending orders, backfill new columns from the documents' `fields`, and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "orders_raw", "fact_orders")
    silver.load_orders(warehouse, run_time)
    maintenance.backfill_order_fields(warehouse, fields)
    return warehouse.fact_orders.read()


def erase_lapsed_customers(
    spark: SparkSession, data_dir: str, cutoff: datetime = LAPSED_BEFORE
) -> DataFrame:
    """Erase customers with no orders since the cutoff and return the contents of the three tables that hold PII."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, *erasure.ERASED_TABLES, "orders_raw", "fact_orders"
    )
    lapsed = erasure.erase_customers(
        warehouse, erasure.find_lapsed_customers(warehouse, cutoff)
    ).withColumn("lapsed", lit(True))
    tables = {name: warehouse.tables[name].read() for name in erasure.ERASED_TABLES}
    tables["customers_raw"] = records.customer_records(tables["customers_raw"])
    tagged_dfs = (df.withColumn("table_name", lit(name)) for name, df in tables.items())
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)
        .join(lapsed, "customer_id", "left")
        .fillna({"lapsed": False})
        .select(
            "table_name",
            "lapsed",
            "customer_id",
            "name",
            "email",
            "city",
            "start_date",
            "total_spent",
        )
    )


def archive_facts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and verify the facts, then return a summary of each monthly partition."""
    archive = MonthlyArchive(spark, create_scratch_folder(spark))
    archive.write(read(spark, data_dir, "fact_orders"))
    return archive.summary()


def _count_rows_per_customer(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("customer_id").agg(count("*").alias(name))
