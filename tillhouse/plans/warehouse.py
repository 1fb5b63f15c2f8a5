"""Warehouse layout: three medallion layers, six tables and two change streams under one root directory."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.money import money_sum
from tillhouse.operators.scd2 import Scd2Dimension
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.table import Table
from tillhouse.streaming.change_stream import ChangeStream

LAYERS = {
    "bronze": {
        "customers_raw": schemas.RAW_DOCUMENTS,
        "orders_raw": schemas.RAW_DOCUMENTS,
    },
    "silver": {
        "dim_customers": schemas.DIM_CUSTOMERS,
        "fact_orders": schemas.FACT_ORDERS,
    },
    "gold": {
        "daily_sales": schemas.DAILY_SALES,
        "customer_summary": schemas.CUSTOMER_SUMMARY,
    },
}
# Auxiliary layers for running totals, stream monitoring tables, and rows quarantined for manual review.
SIDE_LAYERS = TOTALS, MONITORS, QUARANTINE = "totals", "monitors", "quarantine"
LAYER_BY_TABLE = {name: layer for layer, tables in LAYERS.items() for name in tables}
_BUCKET_KEYS = {
    "dim_customers": "customer_id",
    "fact_orders": "order_id",
    "customer_summary": "customer_id",
}
_AMOUNT_COLUMNS = {
    "fact_orders": "total_item_cost",
    "daily_sales": "total_revenue",
    "customer_summary": "total_spent",
}

CUSTOMER_DIMENSION = Scd2Dimension(
    key="customer_id",
    attributes=("name", "email", "city", "country"),
    tracked=("city", "email"),
)
# The merge key for order lines. It isn't unique, since an order may list an item twice.
LINE_KEY = ("order_id", "item_name")


class Warehouse:
    """A stateless handle to the tables under `root`. A new instance sees all previously stored data."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.tables = {
            name: self.table(layer, name) for name, layer in LAYER_BY_TABLE.items()
        }
        self.customers_raw = self.tables["customers_raw"]
        self.orders_raw = self.tables["orders_raw"]
        self.dim_customers = self.tables["dim_customers"]
        self.fact_orders = self.tables["fact_orders"]
        self.daily_sales = self.tables["daily_sales"]
        self.customer_summary = self.tables["customer_summary"]
        self.customer_changes = self._change_stream("customers_raw")
        self.order_changes = self._change_stream("orders_raw")

    def table(
        self,
        layer: str,
        name: str,
        schema: StructType | None = None,
        key: str | None = None,
    ) -> Table:
        """Return a table by layer and name. Tables outside the standard six need a `schema`, and a `key` if bucketed."""
        path = f"{self.root}/{layer}/{name}"
        if schema:
            return Table(self.spark, path, schema, key)
        return Table(self.spark, path, LAYERS[layer][name], _BUCKET_KEYS.get(name))

    def checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{name}"

    def create(self) -> None:
        """Create the six empty tables and the two stream offsets if they don't already exist."""
        run_in_parallel(self.spark, *(table.create for table in self.tables.values()))
        self.customer_changes.create()
        self.order_changes.create()

    def take_over(self, dfs_by_table: Mapping[str, DataFrame]) -> None:
        """Import existing data by appending each DataFrame to the named table."""
        run_in_parallel(
            self.spark,
            *(
                partial(self.tables[name].append, df)
                for name, df in dfs_by_table.items()
            ),
        )

    def backlog(self) -> DataFrame:
        """Return one row per raw table summarizing the data that silver hasn't consumed yet."""
        customer_backlog = self.customer_changes.backlog(self.dim_customers)
        return customer_backlog.unionByName(
            self.order_changes.backlog(self.fact_orders)
        )

    def inventory(self) -> DataFrame:
        """Return one row per table column with its `position`, its `null_count` and the table's `row_count`."""

        def profile_columns(table_name: str) -> DataFrame:
            df = self.tables[table_name].read()
            column_stats = (
                struct(
                    lit(LAYER_BY_TABLE[table_name]).alias("layer"),
                    lit(table_name).alias("table_name"),
                    lit(name).alias("column_name"),
                    lit(position).alias("position"),
                    count("*").alias("row_count"),
                    count_if(col(name).isNull()).alias("null_count"),
                )
                for position, name in enumerate(df.columns, start=1)
            )
            return df.agg(array(*column_stats).alias("columns")).select(
                inline("columns")
            )

        return reduce(DataFrame.unionByName, map(profile_columns, self.tables))

    def control_totals(self) -> DataFrame:
        """Return one row per table with its `row_count`, `current_rows` (dimension only) and monetary `amount`."""

        def compute_totals(table_name: str) -> DataFrame:
            df = self.tables[table_name].read()
            current_rows = (
                count_if("is_current") if "is_current" in df.columns else lit(None)
            )
            amount = (
                money_sum(_AMOUNT_COLUMNS[table_name])
                if table_name in _AMOUNT_COLUMNS
                else lit(None)
            )
            return df.agg(
                lit(table_name).alias("table_name"),
                count("*").alias("row_count"),
                current_rows.cast("long").alias("current_rows"),
                amount.cast("double").alias("amount"),
            )

        return reduce(DataFrame.unionByName, map(compute_totals, self.tables))

    def quarantine(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named quarantine table with rows that need manual review, and read them back."""
        table = self.table(QUARANTINE, name, df.schema)
        table.replace(df)
        return table.read()

    def retired_paths(self) -> list[str]:
        """List the directories in any layer that later writes have superseded. The library never deletes them."""
        return [
            path
            for layer in (*LAYERS, *SIDE_LAYERS)
            for name in sorted(files.list_names(self.spark, f"{self.root}/{layer}"))
            for path in Table(
                self.spark, f"{self.root}/{layer}/{name}", StructType()
            ).retired_paths()
        ]

    def register_views(self) -> None:
        """Offer the tables, as they are now, to SQL as temporary views named like `silver_dim_customers`."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(f"{LAYER_BY_TABLE[name]}_{name}")

    def _change_stream(self, name: str) -> ChangeStream:
        return ChangeStream(name, self.tables[name], f"{self.root}/positions/{name}")
