"""Warehouse table schemas. All columns are nullable and all timestamps are timezone-naive."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


UPLOAD_LOG = _build_schema(
    line_id=LongType(),
    file_name=StringType(),
    uploaded_at=TimestampNTZType(),
    line_text=StringType(),
)

# Documents are stored as raw text so that nothing is lost to normalisation.
RAW_DOCUMENTS = _build_schema(
    raw_data=StringType(), file_name=StringType(), loaded_at=TimestampNTZType()
)

# Load outcome of each landing file, identified by path, size and modification time.
UPLOAD_OUTCOMES = _build_schema(
    path=StringType(),
    size=LongType(),
    modified_micros=LongType(),
    run_at=TimestampNTZType(),
    unreadable=BooleanType(),
    loaded_lines=LongType(),
    skipped_lines=LongType(),
)

DIM_CUSTOMERS = _build_schema(
    customer_id=LongType(),
    name=StringType(),
    email=StringType(),
    city=StringType(),
    country=StringType(),
    is_current=BooleanType(),
    start_date=TimestampNTZType(),
    end_date=TimestampNTZType(),
)

FACT_ORDERS = _build_schema(
    order_id=LongType(),
    customer_id=LongType(),
    item_name=StringType(),
    price=DoubleType(),
    qty=LongType(),
    total_item_cost=DoubleType(),
    order_date=TimestampNTZType(),
    loaded_at=TimestampNTZType(),
)

ORDER_DAYS = _build_schema(sales_date=DateType(), order_id=LongType())

DAILY_SALES = _build_schema(
    sales_date=DateType(), total_orders=LongType(), total_revenue=DoubleType()
)

CUSTOMER_SUMMARY = _build_schema(
    customer_id=LongType(),
    name=StringType(),
    total_spent=DoubleType(),
    total_items_bought=LongType(),
    first_order_date=TimestampNTZType(),
    last_order_date=TimestampNTZType(),
)

CUSTOMER_TOTALS = StructType(
    [field for field in CUSTOMER_SUMMARY if field.name != "name"]
)

DAILY_SKETCHES = _build_schema(
    sales_date=DateType(),
    line_count=LongType(),
    orders=BinaryType(),
    buyers=BinaryType(),
)

LATEST_CUSTOMERS = _build_schema(
    customer_id=LongType(),
    name=StringType(),
    email=StringType(),
    city=StringType(),
    country=StringType(),
    as_of=TimestampNTZType(),
    loaded_at=TimestampNTZType(),
    documents=LongType(),
)

LOAD_QUALITY = _build_schema(
    loaded_at=TimestampNTZType(),
    documents=LongType(),
    empty_documents=LongType(),
    line_count=LongType(),
    keyless_lines=LongType(),
    anonymous_lines=LongType(),
    unpriced_lines=LongType(),
    negative_lines=LongType(),
    late_lines=LongType(),
)

HELD_ORDERS = _build_schema(
    order_id=LongType(), customer_id=LongType(), order_loaded_at=TimestampNTZType()
)

CUSTOMER_ARRIVALS = _build_schema(
    customer_id=LongType(), customer_loaded_at=TimestampNTZType()
)
