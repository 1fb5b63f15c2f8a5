"""Update the silver and gold tables incrementally as loads arrive, instead of once a day.

A load is appended to its raw table atomically, so a micro-batch always contains complete loads. Each is applied as of
its own `loaded_at`, however many are read at once. The tables track progress the same way as in the daily job, so batch
and streaming runs can alternate on one warehouse, and replaying a micro-batch is idempotent. Jobs that write to the
same table must not run concurrently.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.plans import catch_up, silver
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_in_parallel
from tillhouse.streaming.change_stream import ChangeStream
from tillhouse.streaming.running import build_stream_writer

Consumer = Callable[[Warehouse, DataFrame], None]


def maintain_dimension(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Apply the customer change stream to the SCD Type 2 dimension."""
    return _start_consumers(
        warehouse,
        "dim_customers",
        interval,
        {warehouse.customer_changes: _apply_customer_changes},
    )


def maintain_facts(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Insert lines from the order change stream, deduplicated against the fact table and earlier loads."""
    return _start_consumers(
        warehouse,
        "fact_orders",
        interval,
        {warehouse.order_changes: _insert_order_lines},
    )


def maintain_daily_sales(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the fact table and merge each micro-batch's new lines, including late arrivals, into the daily mart."""
    return _start_consumers(
        warehouse,
        "daily_sales",
        interval,
        {warehouse.order_changes: _insert_order_lines},
        catch_up.daily_sales,
    )


def maintain_customer_summary(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain both silver tables, each from its own offset, and refresh the customer mart when either stream has data.

    The mart is always refreshed to the latest state of both tables, so it doesn't matter which stream is ahead.
    """
    return _start_consumers(
        warehouse,
        "customer_summary",
        interval,
        _get_feed_consumers(warehouse),
        catch_up.changed_customers,
    )


def maintain_all(
    warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain both silver tables and both marts."""
    return _start_consumers(
        warehouse,
        "all",
        interval,
        _get_feed_consumers(warehouse),
        catch_up.daily_sales,
        catch_up.changed_customers,
    )


def _get_feed_consumers(warehouse: Warehouse) -> dict[ChangeStream, Consumer]:
    return {
        warehouse.customer_changes: _apply_customer_changes,
        warehouse.order_changes: _insert_order_lines,
    }


def _start_consumers(
    warehouse: Warehouse,
    job_name: str,
    interval: str | None,
    consumers: Mapping[ChangeStream, Consumer],
    *mart_refreshes: Callable[[Warehouse], None],
) -> list[StreamingQuery]:
    def refresh_marts() -> None:
        run_in_parallel(
            warehouse.spark,
            *(partial(refresh, warehouse) for refresh in mart_refreshes),
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        tasks = (
            partial(
                consume,
                warehouse,
                batch_df.where(col("source") == source.name).drop("source"),
            )
            for source, consume in consumers.items()
        )
        run_in_parallel(warehouse.spark, *tasks)
        refresh_marts()

    # With no pending data, a micro-batch might never trigger, so refresh any stale marts up front.
    if mart_refreshes and not any(source.has_data() for source in consumers):
        refresh_marts()
    stream_dfs = (
        source.table.read_stream().withColumn("source", lit(source.name))
        for source in consumers
    )
    documents = reduce(DataFrame.unionByName, stream_dfs).drop("file_name")
    return [
        build_stream_writer(documents, warehouse.checkpoint(job_name), interval)
        .foreachBatch(process_batch)
        .start()
    ]


def _apply_customer_changes(warehouse: Warehouse, documents: DataFrame) -> None:
    if batch := warehouse.customer_changes.pending_among(
        documents, warehouse.dim_customers
    ):
        silver.apply_customers(warehouse.dim_customers, batch)
    warehouse.customer_changes.acknowledge(warehouse.dim_customers)


def _insert_order_lines(warehouse: Warehouse, documents: DataFrame) -> None:
    if batch := warehouse.order_changes.pending_among(documents, warehouse.fact_orders):
        silver.insert_new_lines(warehouse.fact_orders, batch)
    warehouse.order_changes.acknowledge(warehouse.fact_orders)
