"""Individual pipeline steps, from raw documents to validated marts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.checks import evaluate
from tillhouse.operators.joins import lookup_join
from tillhouse.plans import gold, quality, records, silver
from tillhouse.plans.warehouse import LAYERS
from tillhouse.queries.extract import BACKLOG_RUN_TIME, read, create_scratch_warehouse
from tillhouse.session import run_in_parallel

MARTS_REFRESHED_AT = datetime(2025, 6, 11, 6)


def parse_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the raw customer documents into typed columns."""
    return records.customer_records(read(spark, data_dir, "customers_raw"), strict)


def parse_order_lines(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the raw order documents into typed, priced order lines."""
    return records.order_lines(read(spark, data_dir, "orders_raw"), strict)


def backlog_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily orders and revenue directly from the raw order documents, before they are loaded into silver."""
    return gold.daily_sales(parse_order_lines(spark, data_dir))


def silver_customers_scd2(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = BACKLOG_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Apply all raw customer documents as one SCD2 batch and return the dimension."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "customers_raw", "dim_customers"
    )
    silver.load_customers(warehouse, run_time, strict)
    return warehouse.dim_customers.read()


def silver_customers_scd2_as_written(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKLOG_RUN_TIME
) -> DataFrame:
    """Apply the SCD2 batch as a plain UPDATE and INSERT and return the dimension, including duplicate current rows."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "customers_raw", "dim_customers"
    )
    silver.load_customers(warehouse, run_time, as_written=True)
    return warehouse.dim_customers.read()


def silver_orders_merge(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = BACKLOG_RUN_TIME,
    strict: bool = False,
) -> DataFrame:
    """Insert the new lines from all raw order documents as one batch and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "orders_raw", "fact_orders")
    silver.load_orders(warehouse, run_time, strict)
    return warehouse.fact_orders.read()


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert all dates, then return the daily sales mart."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_orders", "daily_sales")
    gold.refresh_daily_sales(warehouse)
    return warehouse.daily_sales.read()


def gold_daily_sales_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily sales mart with a plain SQL MERGE, which is not null-safe and duplicates the null-date row."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_orders", "daily_sales")
    gold.refresh_daily_sales(warehouse, as_written=True)
    return warehouse.daily_sales.read()


def gold_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and upsert all current customers, then return the customer mart."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "fact_orders", "dim_customers", "customer_summary"
    )
    gold.refresh_customer_summary(warehouse)
    return warehouse.customer_summary.read()


def daily_sales_refresh_touched(
    spark: SparkSession, data_dir: str, since: datetime = MARTS_REFRESHED_AT
) -> DataFrame:
    """Refresh only dates with lines loaded after `since`, and return the daily sales mart with a `refreshed` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_orders", "daily_sales")
    refreshed_days = gold.refresh_touched_days(warehouse, since)
    return _with_refreshed_flag(warehouse.daily_sales.read(), refreshed_days)


def customer_summary_refresh_touched(
    spark: SparkSession, data_dir: str, since: datetime = MARTS_REFRESHED_AT
) -> DataFrame:
    """Refresh only customers with lines or versions newer than `since`, and return the mart with a `refreshed` flag."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "fact_orders", "dim_customers", "customer_summary"
    )
    refreshed_customers = gold.refresh_touched_customers(warehouse, since)
    return _with_refreshed_flag(warehouse.customer_summary.read(), refreshed_customers)


def customer_summary_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer summary with a plain join to current rows, which double-counts on duplicates."""
    facts = read(spark, data_dir, "fact_orders")
    versions = read(spark, data_dir, "dim_customers")
    return gold.customer_summary(facts, versions, as_written=True)


def daily_sales_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates that are missing, duplicated, stale or orphaned (no facts) in the stored daily sales mart."""
    return gold.daily_sales_drift(
        read(spark, data_dir, "daily_sales"), read(spark, data_dir, "fact_orders")
    )


def customer_summary_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which customers the next customer mart refresh would update, insert or leave unchanged."""
    recomputed = gold.customer_summary(
        read(spark, data_dir, "fact_orders"), read(spark, data_dir, "dim_customers")
    )
    return gold.preview_merge(read(spark, data_dir, "customer_summary"), recomputed)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the three data quality checks. Use `python -m tillhouse check` to fail on violations."""
    return evaluate(
        quality.CHECKS, {name: read(spark, data_dir, name) for name in LAYERS["silver"]}
    )


def quality_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the silver rows that fail a quality check and return their identifying columns."""
    warehouse = create_scratch_warehouse(spark, data_dir, *LAYERS["silver"])

    def quarantine_violations(table_name: str) -> DataFrame:
        return quality.quarantine_invalid_rows(warehouse, table_name).withColumn(
            "table_name", lit(table_name)
        )

    invalid_versions, invalid_lines = run_in_parallel(
        spark, *(partial(quarantine_violations, name) for name in LAYERS["silver"])
    )
    return invalid_versions.unionByName(invalid_lines, allowMissingColumns=True).select(
        "check_name",
        "table_name",
        "customer_id",
        "name",
        "start_date",
        "order_id",
        "item_name",
        "total_item_cost",
    )


def _with_refreshed_flag(mart: DataFrame, keys: DataFrame) -> DataFrame:
    flagged = lookup_join(
        mart, keys.withColumn("refreshed", lit(True)), keys.columns, null_safe=True
    )
    return flagged.fillna({"refreshed": False})
