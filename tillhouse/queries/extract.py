"""Read the input of the named queries from a warehouse root or an extract from another system.

An extract is a directory with one Parquet file or directory per table: `customers_raw`, `orders_raw`,
`dim_customers` and `fact_orders`, the marts as `old_daily_sales` and `old_customer_summary`, and the log of pending
uploads as `stage_lines`. Each name has a `.parquet` suffix.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.plans.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

UPLOAD_LOG = "stage_lines"

# Default run times for the queries: one run consumes the raw tables, and two runs ingest the uploads.
BACKLOG_RUN_TIME = datetime(2025, 7, 8, 6)
UPLOAD_RUN_TIMES = (datetime(2025, 7, 9, 6), datetime(2025, 7, 10, 6))


def get_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the storage paths of the named warehouse table or the upload log."""
    if name in LAYER_BY_TABLE and files.exists(
        spark, f"{data_dir}/{LAYER_BY_TABLE[name]}/{name}"
    ):
        return Warehouse(spark, data_dir).tables[name].live_paths()
    prefix = "old_" if name in LAYERS["gold"] else ""
    return [f"{data_dir}/{prefix}{name}.parquet"]


def is_warehouse(spark: SparkSession, data_dir: str) -> bool:
    """Return whether `data_dir` is a live warehouse rather than an extract."""
    return any(files.exists(spark, f"{data_dir}/{layer}") for layer in LAYERS)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table or the upload log with its declared schema."""
    schema = (
        schemas.UPLOAD_LOG if name == UPLOAD_LOG else LAYERS[LAYER_BY_TABLE[name]][name]
    )
    return spark.read.schema(schema).parquet(
        *map(files.literal, get_table_paths(spark, data_dir, name))
    )


def adopt(warehouse: Warehouse, data_dir: str, *table_names: str) -> None:
    """Shallow-clone the named tables into the warehouse, referencing the input files without copying them."""
    for name in table_names:
        for path in get_table_paths(warehouse.spark, data_dir, name):
            warehouse.tables[name].adopt(path)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse with the named tables seeded from the input and all others empty."""
    warehouse = Warehouse(spark, create_scratch_folder(spark))
    adopt(warehouse, data_dir, *table_names)
    return warehouse
