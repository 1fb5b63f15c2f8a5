"""Test data builders and comparison helpers. All people, addresses and documents built here are synthetic."""

import gzip
import io
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_in_parallel


def day(day_number: float) -> datetime:
    """Return the run timestamp for the given day of July 2025."""
    return datetime(2025, 6, 30, 6) + timedelta(days=day_number)


def create_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple | dict]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def bag(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return the rows as a multiset, so comparisons ignore order but count duplicates."""
    local_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in local_rows
    )


def customer(
    customer_id,
    city="Aville",
    email="a@example.com",
    name="Ada One",
    country="X",
    **extra,
) -> str:
    location = {"city": city, "country": country}
    return json.dumps(
        {
            "customer_id": customer_id,
            "name": name,
            "email": email,
            "location": location,
            **extra,
        }
    )


def order(
    order_id, customer_id=1, items=(("pen", 2.5, 2),), order_date="2025-07-01 14:05:00"
) -> str:
    line_items = [
        {"item_name": name, "price": price, "qty": qty} for name, price, qty in items
    ]
    return json.dumps(
        {
            "order_id": order_id,
            "customer_id": customer_id,
            "items": line_items,
            "order_date": order_date,
        }
    )


def create_raw_df(
    spark: SparkSession, documents: Iterable[str], loaded_at: datetime = day(1)
) -> DataFrame:
    return create_df(
        spark,
        schemas.RAW_DOCUMENTS,
        [(document, "feed.json", loaded_at) for document in documents],
    )


def write_landing_file(landing_dir: Path, name: str, lines: Iterable[str]) -> None:
    path = landing_dir / name
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if name.endswith(".gz") else content)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def version(
    customer_id,
    start,
    end=None,
    city="Aville",
    email="a@example.com",
    name="Ada One",
    country="X",
) -> tuple:
    """Build an SCD Type 2 customer dimension row, marked as current if `end` is None."""
    return customer_id, name, email, city, country, end is None, start, end


def fact(
    order_id,
    customer_id=1,
    item="pen",
    amount=5.0,
    ordered=day(1),
    loaded=day(2),
    qty=1,
) -> tuple:
    return order_id, customer_id, item, amount, qty, amount, ordered, loaded


def snapshot_tables(warehouse: Warehouse) -> dict[str, Counter]:
    """Return the rows of all six warehouse tables as multisets, keyed by table name."""
    table_rows = run_in_parallel(
        warehouse.spark,
        *(partial(bag, table.read()) for table in warehouse.tables.values()),
    )
    return dict(zip(warehouse.tables, table_rows))


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain(mode)
    return output.getvalue()


def get_shuffle_row_counts(rows: DataFrame) -> list[float]:
    """Return the row count of each shuffle stage of an already collected DataFrame, to three significant digits."""
    return [
        float(count)
        for count in re.findall(
            r"ShuffleQueryStage .*rowCount=([\d.E+]+)",
            get_query_plan(rows, "formatted"),
        )
    ]


def create_duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection
