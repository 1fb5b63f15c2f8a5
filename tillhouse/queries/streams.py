"""Run the streaming jobs over the extract's raw tables.

Raw rows are replayed in two batches: the loads up to `FIRST_BATCH_CUTOFF`, then the rest. After each batch, the job
starts from its checkpoint and processes all available data, so every query exercises a stop and a restart.
"""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.times import at
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.plans.warehouse import LAYERS, Warehouse
from tillhouse.queries.extract import read, create_scratch_warehouse
from tillhouse.streaming import monitors, upkeep
from tillhouse.streaming.running import await_all

FIRST_BATCH_CUTOFF = datetime(2025, 7, 4, 6)


def stream_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each streaming run delivers from each raw table. A third run finds no new rows."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    change_logs = {
        name: monitors.ChangeLog(warehouse, name) for name in LAYERS["bronze"]
    }
    start_counter = count(1)

    def start_queries() -> list[StreamingQuery]:
        start_no = next(start_counter)
        return [
            query
            for change_log in change_logs.values()
            for query in change_log.start(start_no)
        ]

    _replay_backlog(warehouse, data_dir, list(change_logs), start_queries)
    await_all(start_queries())
    change_dfs = (
        change_log.read().withColumn("table_name", lit(name))
        for name, change_log in change_logs.items()
    )
    return (
        reduce(DataFrame.unionByName, change_dfs)
        .groupBy("table_name", "loaded_at", "file_name", "action", "start_no")
        .agg(F.count("*").alias("row_count"))
    )


def stream_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the customer stream one load at a time and return the SCD2 dimension."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_customers")
    _replay_backlog(
        warehouse,
        data_dir,
        ["customers_raw"],
        partial(upkeep.maintain_dimension, warehouse),
    )
    return warehouse.dim_customers.read()


def stream_orders_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order stream one load at a time and return the fact table."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_orders")
    _replay_backlog(
        warehouse, data_dir, ["orders_raw"], partial(upkeep.maintain_facts, warehouse)
    )
    return warehouse.fact_orders.read()


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily sales mart from the order stream and return it."""
    warehouse = create_scratch_warehouse(spark, data_dir, "fact_orders")
    _replay_backlog(
        warehouse,
        data_dir,
        ["orders_raw"],
        partial(upkeep.maintain_daily_sales, warehouse),
    )
    return warehouse.daily_sales.read()


def stream_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the customer mart from the customer and order streams and return it."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "dim_customers", "fact_orders"
    )
    _replay_backlog(
        warehouse,
        data_dir,
        list(LAYERS["bronze"]),
        partial(upkeep.maintain_customer_summary, warehouse),
    )
    return warehouse.customer_summary.read()


def stream_latest_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest record by update time, regardless of arrival order."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    latest_customers = monitors.LatestCustomers(warehouse)
    _replay_backlog(warehouse, data_dir, ["customers_raw"], latest_customers.start)
    return latest_customers.read().drop("loaded_at")


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspect line counts and pass/fail status for each order load."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    load_quality = monitors.LoadQuality(warehouse)
    _replay_backlog(warehouse, data_dir, ["orders_raw"], load_quality.start)
    return load_quality.read()


def stream_orders_awaiting_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with no current customer row and flag whether the customer record has since arrived."""
    warehouse = create_scratch_warehouse(spark, data_dir, "dim_customers")
    late_customers = monitors.LateArrivingCustomers(warehouse)
    _replay_backlog(warehouse, data_dir, list(LAYERS["bronze"]), late_customers.start)
    return late_customers.read()


def _replay_backlog(
    warehouse: Warehouse,
    data_dir: str,
    raw_tables: Sequence[str],
    start: Callable[[], list[StreamingQuery]],
) -> None:
    is_first_batch = col("loaded_at") <= at(FIRST_BATCH_CUTOFF)
    backlog = {name: read(warehouse.spark, data_dir, name) for name in raw_tables}
    for batch_filter in (is_first_batch, ~is_first_batch):
        warehouse.take_over(
            {
                name: repartition_if_small(df.where(batch_filter))
                for name, df in backlog.items()
            }
        )
        await_all(start())
