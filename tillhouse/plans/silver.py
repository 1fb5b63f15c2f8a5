"""Incrementally load unconsumed raw documents into the SCD2 customer dimension and the order fact table.

With a run time, the whole batch is applied at that time. Without one, each load is applied at its own `loaded_at`.
Both modes take one pass regardless of the number of loads. The batch's progress is committed in the same write as its
result, so retries are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse import schemas
from tillhouse.functions.times import at, truncate_to_day
from tillhouse.operators.joins import prune_to_batch_ids
from tillhouse.operators.merge import keep_first_arrivals, find_rows_to_insert
from tillhouse.plans.records import customer_records, order_lines
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION, LINE_KEY, Warehouse
from tillhouse.sources.scratch import computed_once, materialize
from tillhouse.sources.table import WriteAudit, Table
from tillhouse.streaming.change_stream import Batch

# Audit table for merges: the days on which the batch's orders already had lines.
KNOWN_ORDER_DAYS = "known_order_days"

# Later loads take precedence over earlier ones, regardless of event time.
_ARRIVAL_ORDER = ("loaded_at", "updated_at")


def load_customers(
    warehouse: Warehouse,
    run_time: datetime,
    strict: bool = False,
    as_written: bool = False,
) -> None:
    """Poll the customer stream and apply any pending changes to the dimension as one batch."""
    batch = warehouse.customer_changes.pending(warehouse.dim_customers)
    if not batch.rows.isEmpty():
        apply_customers(warehouse.dim_customers, batch, run_time, strict, as_written)


def load_orders(warehouse: Warehouse, run_time: datetime, strict: bool = False) -> None:
    """Poll the order stream and merge any pending orders into the fact table as one batch."""
    batch = warehouse.order_changes.pending(warehouse.fact_orders)
    if not batch.rows.isEmpty():
        insert_new_lines(warehouse.fact_orders, batch, run_time, strict)


def record_positions(warehouse: Warehouse) -> None:
    """Advance both change stream offsets past the data committed to the silver tables."""
    warehouse.customer_changes.acknowledge(warehouse.dim_customers)
    warehouse.order_changes.acknowledge(warehouse.fact_orders)


def apply_customers(
    dimension: Table,
    batch: Batch,
    run_time: datetime | None = None,
    strict: bool = False,
    as_written: bool = False,
) -> None:
    """Apply a batch as an SCD2 merge. Previously closed versions are archived once and never rewritten.

    `as_written` reproduces a plain update and insert, duplicate current rows included, for parity with an
    existing warehouse.
    """
    with computed_once(
        customer_records(batch.rows.select("raw_data", "loaded_at"), strict)
    ) as records:

        def apply_changes(versions: DataFrame) -> DataFrame:
            if as_written:
                return CUSTOMER_DIMENSION.close_and_insert(
                    versions, records, at(run_time)
                )
            return merge_customer_records(versions, records, run_time)

        dimension.revise(
            apply_changes, ~col("is_current"), batch.progress, touched=records
        )


def insert_new_lines(
    facts: Table, batch: Batch, run_time: datetime | None = None, strict: bool = False
) -> None:
    """Append the lines whose (order, item) key is not yet in the fact table. Existing rows are never rewritten.

    Only existing lines of the batch's orders are read, in one scan shared by this merge and the daily mart's order
    count. New lines are sorted by order id so that later batches can skip their files.
    """
    with computed_once(
        order_lines(batch.rows.select("raw_data", "loaded_at"), strict).drop("line_no")
    ) as lines:
        incoming = (
            lines.drop("loaded_at") if run_time else keep_first_loaded_lines(lines)
        )
        existing = facts.read().select(
            *LINE_KEY, truncate_to_day("order_date").alias("sales_date")
        )
        if facts.snapshot().parts:
            existing = materialize(
                prune_to_batch_ids(existing, lines, "order_id").distinct()
            )
        audit = WriteAudit(KNOWN_ORDER_DAYS, existing.select(*schemas.ORDER_DAYS.names))
        facts.append(
            find_rows_to_insert(existing, incoming, LINE_KEY).orderBy("order_id"),
            run_time,
            batch.progress,
            audit,
        )


def merge_customer_records(
    versions: DataFrame, records: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Merge a batch of customer records into the SCD2 history and return the updated dimension."""
    return CUSTOMER_DIMENSION.apply(
        versions,
        records,
        _ARRIVAL_ORDER,
        at(run_time) if run_time else col("loaded_at"),
    )


def keep_first_loaded_lines(lines: DataFrame) -> DataFrame:
    """Keep the fact rows from the earliest load of each line key, as if merging loads in order into an empty table."""
    return keep_first_arrivals(lines, LINE_KEY, "loaded_at").select(
        *schemas.FACT_ORDERS.names
    )
