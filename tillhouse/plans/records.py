"""Parse feed documents into typed customer records and priced order lines.

Every function takes raw rows with the JSON text in `raw_data` and passes their other columns through.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    transform,
)

from tillhouse.functions.convert import to_integer, to_price, to_time
from tillhouse.operators.documents import (
    Field,
    DocumentSchema,
    has_conversion_failure,
    conversion_failures,
)

CUSTOMER_SCHEMA = DocumentSchema(
    fields=(
        Field("customer_id", to_integer),
        Field("name"),
        Field("email"),
        Field("city", within="location"),
        Field("country", within="location"),
        Field("updated_at", to_time),
    )
)
ORDER_SCHEMA = DocumentSchema(
    fields=(
        Field("order_id", to_integer),
        Field("customer_id", to_integer),
        Field("order_date", to_time),
    ),
    array="items",
    element_fields=(
        Field("item_name"),
        Field("price", to_price),
        Field("qty", to_integer),
    ),
)
_CUSTOMER_KEY_SCHEMA = DocumentSchema(CUSTOMER_SCHEMA.fields[:1])
_ORDER_HEADER_SCHEMA = replace(ORDER_SCHEMA, element_fields=())

_MAX_ERROR_EXAMPLES = 5


class ConversionError(ValueError):
    """Raised in strict mode when values can't be converted to their column types. `examples` has the first few."""

    def __init__(self, examples: Sequence[Row]):
        self.examples = examples
        details = ", ".join(
            f"{example.field_name} = {example.bad_value!r}" for example in examples
        )
        super().__init__(f"unconvertible values, such as {details}")


def customer_records(
    raw: DataFrame, strict: bool = False, keep_text: bool = False
) -> DataFrame:
    """Parse each customer document into a typed row, retaining `raw_data` if `keep_text` is set.

    Unconvertible values become null, or raise `ConversionError` if `strict` is set.
    """
    if strict:
        _raise_on_failures(customer_failures(raw))
    passthrough_columns = raw.columns if keep_text else _lineage_columns(raw)
    return CUSTOMER_SCHEMA.parse(raw).select(
        *_extract_fields("document", CUSTOMER_SCHEMA.fields), *passthrough_columns
    )


def customer_ids(raw: DataFrame) -> DataFrame:
    """Add the parsed `customer_id` to each raw row of either feed."""
    return _CUSTOMER_KEY_SCHEMA.parse(raw).select(
        *_extract_fields("document", _CUSTOMER_KEY_SCHEMA.fields), *raw.columns
    )


def order_headers(raw: DataFrame) -> DataFrame:
    """Parse each order document into a typed header row with its `item_count`, retaining `raw_data`."""
    item_count = coalesce(array_size("document.items"), lit(0)).alias("item_count")
    return _ORDER_HEADER_SCHEMA.parse(raw).select(
        *_extract_fields("document", ORDER_SCHEMA.fields), item_count, *raw.columns
    )


def order_lines(
    raw: DataFrame, strict: bool = False, keep_empty: bool = False
) -> DataFrame:
    """Explode each order's `items` into typed, priced rows with a zero-based `line_no`.

    The price is rounded to cents before it is multiplied. With `keep_empty`, a document without items produces one
    row with a null `line_no`. Unconvertible values become null, or raise `ConversionError` if `strict` is set.
    """
    if strict:
        _raise_on_failures(order_failures(raw))
    explode_fn = posexplode_outer if keep_empty else posexplode
    header = struct(*_extract_fields("document", ORDER_SCHEMA.fields), "document.items")
    return (
        ORDER_SCHEMA.parse(raw)
        # Passing the header through a generator converts it once per order instead of once per line.
        .select(inline(array(header)), *_lineage_columns(raw))
        .select("*", explode_fn("items").alias("line_no", "item"))
        .select("*", *_extract_fields("item", ORDER_SCHEMA.element_fields))
        .select(
            "order_id",
            "customer_id",
            "line_no",
            "item_name",
            col("price").cast("double").alias("price"),
            "qty",
            (col("price") * col("qty")).cast("double").alias("total_item_cost"),
            "order_date",
            *_lineage_columns(raw),
        )
    )


def customer_failures(raw: DataFrame) -> DataFrame:
    """Return the raw customer rows with conversion failures, listed in the `failures` array."""
    document = col("document")
    invalid_df = CUSTOMER_SCHEMA.reread(
        CUSTOMER_SCHEMA.parse(raw).where(
            has_conversion_failure(document, CUSTOMER_SCHEMA.fields)
        )
    )
    return invalid_df.select(
        *raw.columns,
        conversion_failures(document, CUSTOMER_SCHEMA.fields, lit(None)).alias(
            "failures"
        ),
    )


def order_failures(raw: DataFrame) -> DataFrame:
    """Return the raw order rows with header or item conversion failures, listed in the `failures` array."""
    document = col("document")
    has_invalid_item = exists(
        "document.items",
        lambda item: has_conversion_failure(item, ORDER_SCHEMA.element_fields),
    )
    invalid_df = ORDER_SCHEMA.reread(
        ORDER_SCHEMA.parse(raw).where(
            has_conversion_failure(document, ORDER_SCHEMA.fields) | has_invalid_item
        )
    )
    header_failures = conversion_failures(document, ORDER_SCHEMA.fields, lit(None))
    failures_per_item = transform(
        "document.items",
        lambda item, line_no: conversion_failures(
            item, ORDER_SCHEMA.element_fields, line_no
        ),
    )
    item_failures = coalesce(flatten(failures_per_item), array())
    return invalid_df.select(
        *raw.columns, concat(header_failures, item_failures).alias("failures")
    )


@cache
def _extract_fields(parent: str, fields: tuple[Field, ...]) -> list[Column]:
    return [field.value(col(parent)) for field in fields]


def _lineage_columns(raw: DataFrame) -> list[str]:
    return [column for column in raw.columns if column != "raw_data"]


def _raise_on_failures(invalid_df: DataFrame) -> None:
    examples = invalid_df.select(inline("failures")).take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise ConversionError(examples)
