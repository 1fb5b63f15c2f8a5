"""Streaming monitors that read the raw tables and write to their own tables, without modifying silver or gold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse import schemas
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.joins import drop_null_rows, lookup_join
from tillhouse.plans.records import (
    customer_ids,
    customer_records,
    order_headers,
    order_lines,
)
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION, MONITORS, Warehouse
from tillhouse.sources import files
from tillhouse.streaming.running import (
    make_aggregate_handler,
    make_append_handler,
    build_stream_writer,
)


class ChangeLog:
    """Logs each row appended to a raw table exactly once, with its `action` and the `start_no` that captured it."""

    def __init__(self, warehouse: Warehouse, table_name: str):
        self._warehouse = warehouse
        self._source = warehouse.tables[table_name]
        self._name = f"{table_name}_changes"
        self._path = f"{warehouse.root}/{MONITORS}/{self._name}"

    def start(self, start_no: int, interval: str | None = None) -> list[StreamingQuery]:
        """Start capturing the rows appended since the previous run."""
        changes_df = self._as_changes(self._source.read_stream(), start_no)
        return [
            build_stream_writer(
                changes_df, self._warehouse.checkpoint(self._name), interval
            )
            .format("parquet")
            .start(self._path)
        ]

    def read(self) -> DataFrame:
        """Return all changes captured so far."""
        empty_df = self._as_changes(self._source.read().limit(0), start_no=0)
        if not files.exists(self._warehouse.spark, self._path):
            return empty_df
        return self._warehouse.spark.read.schema(empty_df.schema).parquet(self._path)

    def _as_changes(self, df: DataFrame, start_no: int) -> DataFrame:
        source_df = df.select(*self._source.schema.names)
        return source_df.withColumns(
            {"action": lit("INSERT"), "start_no": lit(start_no)}
        )


class LatestCustomers:
    """Maintains the latest record for each customer by update time, regardless of arrival order."""

    NAME = "latest_customers"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.table(
            MONITORS, self.NAME, schemas.LATEST_CUSTOMERS, "customer_id"
        )

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start processing new customer documents."""
        candidates_df = self._candidates(self._warehouse.customers_raw.read_stream())
        handler = make_aggregate_handler(self._table, self._winners)
        return [
            build_stream_writer(
                candidates_df, self._warehouse.checkpoint(self.NAME), interval
            )
            .foreachBatch(handler)
            .start()
        ]

    def read(self) -> DataFrame:
        """Return each customer's latest attributes, their `as_of` timestamp and the number of `documents` seen."""
        return self._table.read()

    @staticmethod
    def _candidates(raw_df: DataFrame) -> DataFrame:
        return drop_null_rows(customer_records(raw_df), ["customer_id"]).select(
            "customer_id",
            *CUSTOMER_DIMENSION.attributes,
            coalesce("updated_at", "loaded_at").alias("as_of"),
            "loaded_at",
            lit(1).cast("long").alias("documents"),
        )

    @staticmethod
    def _winners(candidates_df: DataFrame) -> DataFrame:
        latest_record = F.max(
            struct("as_of", "loaded_at", *CUSTOMER_DIMENSION.attributes)
        )
        return (
            candidates_df.groupBy("customer_id")
            .agg(latest_record.alias("winner"), F.sum("documents").alias("documents"))
            .select("customer_id", "winner.*", "documents")
        )


class LoadQuality:
    """Computes document and line data quality metrics for each load of orders before it reaches silver."""

    NAME = "load_quality"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._table = warehouse.table(MONITORS, self.NAME, schemas.LOAD_QUALITY)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start computing metrics for new order documents."""
        metrics_df = self._tallies(self._warehouse.orders_raw.read_stream())
        handler = make_aggregate_handler(self._table, self._totals)
        return [
            build_stream_writer(
                metrics_df, self._warehouse.checkpoint(self.NAME), interval
            )
            .foreachBatch(handler)
            .start()
        ]

    def read(self) -> DataFrame:
        """Return one row of metrics per load. `passed` is true if no line has a negative total cost."""
        return self._table.read().withColumn("passed", col("negative_lines") == 0)

    @staticmethod
    def _tallies(raw_df: DataFrame) -> DataFrame:
        is_line = col("line_no").isNotNull()
        conditions = {
            "documents": ~is_line | (col("line_no") == 0),
            "empty_documents": ~is_line,
            "line_count": is_line,
            "keyless_lines": is_line
            & (col("order_id").isNull() | col("item_name").isNull()),
            "anonymous_lines": is_line & col("customer_id").isNull(),
            "unpriced_lines": is_line & col("total_item_cost").isNull(),
            "negative_lines": col("total_item_cost") < 0,
            "late_lines": is_line
            & (
                datediff(truncate_to_day("loaded_at"), truncate_to_day("order_date"))
                > 1
            ),
        }
        flags = (
            when(condition, 1).otherwise(0).cast("long").alias(name)
            for name, condition in conditions.items()
        )
        return order_lines(raw_df, keep_empty=True).select("loaded_at", *flags)

    @staticmethod
    def _totals(metrics_df: DataFrame) -> DataFrame:
        metric_columns = metrics_df.drop("loaded_at").columns
        return metrics_df.groupBy("loaded_at").agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )


class LateArrivingCustomers:
    """Matches orders whose customer has no current dimension row with that customer's first arrival.

    Each stream writes to its own table, and the tables are joined at read time. Neither stream blocks the other, and
    orders can wait indefinitely without the unbounded executor state that a stream-stream join would need.
    """

    HELD = "held_orders"
    ARRIVALS = "customer_arrivals"

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._held = warehouse.table(MONITORS, self.HELD, schemas.HELD_ORDERS)
        self._arrivals = warehouse.table(
            MONITORS, self.ARRIVALS, schemas.CUSTOMER_ARRIVALS, "customer_id"
        )

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start processing new order and customer documents."""
        warehouse = self._warehouse
        append_orders = make_append_handler(self._held)

        def append_unmatched(orders_df: DataFrame, batch_id: int) -> None:
            current_customers_df = (
                warehouse.dim_customers.read()
                .where("is_current")
                .select("customer_id")
                .distinct()
            )
            append_orders(
                lookup_join(
                    orders_df, current_customers_df, ["customer_id"], "left_anti"
                ),
                batch_id,
            )

        upsert_arrivals = make_aggregate_handler(self._arrivals, self._first_arrivals)
        orders_df = self._orders(warehouse.orders_raw.read_stream())
        customers_df = self._customers(warehouse.customers_raw.read_stream())
        return [
            build_stream_writer(orders_df, warehouse.checkpoint(self.HELD), interval)
            .foreachBatch(append_unmatched)
            .start(),
            build_stream_writer(
                customers_df, warehouse.checkpoint(self.ARRIVALS), interval
            )
            .foreachBatch(upsert_arrivals)
            .start(),
        ]

    def read(self) -> DataFrame:
        """Return held orders with a `status`: `ready` (customer loaded no later), `released` (later) or `waiting`."""
        status = (
            when(col("customer_loaded_at").isNull(), "waiting")
            .when(col("customer_loaded_at") <= col("order_loaded_at"), "ready")
            .otherwise("released")
        )
        return lookup_join(
            self._held.read(), self._arrivals.read(), ["customer_id"]
        ).withColumn("status", status)

    @staticmethod
    def _orders(raw_df: DataFrame) -> DataFrame:
        orders_df = drop_null_rows(order_headers(raw_df), ["customer_id"])
        return orders_df.select(
            "order_id", "customer_id", col("loaded_at").alias("order_loaded_at")
        )

    @staticmethod
    def _customers(raw_df: DataFrame) -> DataFrame:
        customers_df = drop_null_rows(customer_ids(raw_df), ["customer_id"])
        return customers_df.select(
            "customer_id", col("loaded_at").alias("customer_loaded_at")
        )

    @staticmethod
    def _first_arrivals(customers_df: DataFrame) -> DataFrame:
        return customers_df.groupBy("customer_id").agg(
            F.min("customer_loaded_at").alias("customer_loaded_at")
        )
