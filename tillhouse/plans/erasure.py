"""Erase the personal data (PII) of long-inactive customers without affecting sales metrics."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from tillhouse.functions.times import at
from tillhouse.operators.joins import drop_null_rows
from tillhouse.plans.records import customer_ids
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table

ERASED_TABLES = ("customers_raw", "dim_customers", "customer_summary")


def find_lapsed_customers(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Return IDs of customers known before `cutoff` who have no order lines loaded since then and no raw orders."""
    sources = (
        (warehouse.dim_customers.read().where(col("start_date") < at(cutoff)), False),
        (
            warehouse.customer_summary.read().where(
                col("first_order_date") < at(cutoff)
            ),
            False,
        ),
        (warehouse.fact_orders.read().where(col("loaded_at") >= at(cutoff)), True),
        (customer_ids(warehouse.orders_raw.read()), True),
    )
    flagged_dfs = (
        df.select("customer_id", lit(is_active).alias("is_active"))
        for df, is_active in sources
    )
    activity_df = drop_null_rows(reduce(DataFrame.union, flagged_dfs), ["customer_id"])
    customers = activity_df.groupBy("customer_id").agg(
        bool_or("is_active").alias("is_active")
    )
    return customers.where(~col("is_active")).select("customer_id")


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Delete the customers' raw documents and null out their names and emails in all dimension versions and the mart.

    Returns their IDs. No SCD2 versions are opened or closed, and the customer change stream keeps its position.
    Each table is updated atomically and only if it still has data to erase, so an interrupted erasure can be rerun.
    Streaming jobs must be stopped while this runs. Erasure is complete only once the paths returned by
    `list_stale_copies` have been deleted.
    """
    ids_to_erase = materialize(customers.select("customer_id").distinct())

    def delete_documents() -> None:
        def filter_by_ids(raw_df: DataFrame, how: str) -> DataFrame:
            return (
                customer_ids(raw_df)
                .join(ids_to_erase, "customer_id", how)
                .drop("customer_id")
            )

        if not filter_by_ids(warehouse.customers_raw.read(), "left_semi").isEmpty():
            warehouse.customer_changes.thin_out(
                lambda df: filter_by_ids(df, "left_anti"), warehouse.dim_customers
            )

    run_in_parallel(
        warehouse.spark,
        delete_documents,
        lambda: _redact_columns(warehouse.dim_customers, ids_to_erase, "name", "email"),
        lambda: _redact_columns(warehouse.customer_summary, ids_to_erase, "name"),
    )
    return ids_to_erase


def list_stale_copies(warehouse: Warehouse) -> list[str]:
    """List the superseded and uncommitted table directories that may still contain erased values.

    The library never deletes data written by an earlier run, so the caller must remove these paths.
    """
    tables = [warehouse.tables[name] for name in ERASED_TABLES]
    return [
        path
        for table in tables
        for path in (*table.retired_paths(), *table.draft_paths())
    ]


def _redact_columns(table: Table, ids_to_erase: DataFrame, *columns: str) -> None:
    def find_affected_rows(df: DataFrame) -> DataFrame:
        return df.where(coalesce(*columns).isNotNull()).join(
            ids_to_erase, "customer_id", "left_semi"
        )

    def redact(df: DataFrame) -> DataFrame:
        flagged_df = df.join(
            ids_to_erase.withColumn("is_erased", lit(True)), "customer_id", "left"
        )
        redacted_cols = {
            name: when(col("is_erased").isNull(), col(name)) for name in columns
        }
        return flagged_df.withColumns(redacted_cols).drop("is_erased")

    if not find_affected_rows(table.read()).isEmpty():
        table.rewrite(find_affected_rows, redact)
