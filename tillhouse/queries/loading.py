"""Set up the warehouse layers, ingest landed files and audit the loads."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import bronze, records
from tillhouse.plans.warehouse import LAYER_BY_TABLE, Warehouse
from tillhouse.queries.extract import (
    UPLOAD_LOG,
    UPLOAD_RUN_TIMES,
    is_warehouse,
    read,
    create_scratch_warehouse,
)
from tillhouse.reports import loads
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import FEEDS
from tillhouse.sources.upload_log import replay_uploads
from tillhouse.streaming.change_stream import ConsumerOffset

CONSUMED_THROUGH = {
    "customers_raw": datetime(2025, 7, 8, 6),
    "orders_raw": datetime(2025, 7, 4, 6),
}


def setup_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the six tables, copy the extract into them, and count rows and nulls per stored column."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.create()
    warehouse.take_over({name: read(spark, data_dir, name) for name in LAYER_BY_TABLE})
    return warehouse.inventory()


def ingest_bronze(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = UPLOAD_RUN_TIMES
) -> DataFrame:
    """Replay the uploads into the landing zone, ingest them at each run time, and return both raw tables."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for landing, run_time in replay_uploads(
        read(spark, data_dir, UPLOAD_LOG), run_times
    ):
        bronze.ingest(warehouse, landing, run_time)
    raw_documents = bronze.read_raw_documents(warehouse)
    return records.customer_ids(raw_documents).select(
        "target_table", "file_name", "loaded_at", "customer_id", "raw_data"
    )


def check_streams(
    spark: SparkSession,
    data_dir: str,
    consumed_through: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Return each raw table's backlog relative to its consumer offset (the last processed load).

    A warehouse stores its own offsets. An extract has none, so they default to `CONSUMED_THROUGH`.
    """
    if consumed_through is None and is_warehouse(spark, data_dir):
        return Warehouse(spark, data_dir).backlog()
    consumed_through = {**CONSUMED_THROUGH, **(consumed_through or {})}
    warehouse = create_scratch_warehouse(spark, data_dir, "customers_raw", "orders_raw")
    for stream in (warehouse.customer_changes, warehouse.order_changes):
        stream.move_to(ConsumerOffset(loaded_at=consumed_through[stream.name]))
    return warehouse.backlog()


def stage_load_history(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = UPLOAD_RUN_TIMES
) -> DataFrame:
    """Report each upload's target table, ingestion run and malformed line count."""
    return loads.upload_history(read(spark, data_dir, UPLOAD_LOG), run_times)


def stage_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines that the loader skips, with file and line number for upstream producers."""
    rejected = loads.rejected_lines(read(spark, data_dir, UPLOAD_LOG))
    return create_scratch_warehouse(spark, data_dir).quarantine(
        "rejected_lines", rejected
    )


def cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the documents that would fail a strict load, and list the values that cannot be cast."""
    warehouse = create_scratch_warehouse(spark, data_dir, "customers_raw", "orders_raw")
    failures = run_in_parallel(
        spark,
        *(partial(bronze.quarantine_unconvertible, warehouse, feed) for feed in FEEDS)
    )
    return reduce(DataFrame.unionByName, failures)


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field path and JSON type in the raw tables, and when each was first seen."""
    return loads.schema_drift(
        {feed.table_name: read(spark, data_dir, feed.table_name) for feed in FEEDS}
    )


def order_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ingested order file with the fact table, reporting existing and pending lines and revenue."""
    return loads.order_reconciliation(
        read(spark, data_dir, "orders_raw"), read(spark, data_dir, "fact_orders")
    )


def order_resend_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resent order lines that differ from the stored rows but are dropped by the insert-only merge."""
    return loads.resend_conflicts(
        read(spark, data_dir, "orders_raw"), read(spark, data_dir, "fact_orders")
    )
