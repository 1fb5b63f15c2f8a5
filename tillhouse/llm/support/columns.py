"""Column expressions and sampling helpers shared by several operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    transform,
    xxhash64,
)


def named(name: str) -> Column:
    """Reference a column by its literal name, quoting dots and other special characters."""
    return col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def text_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return coalesce(text.cast("string"), lit("")).cast("binary")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inlined in an array function, it would run for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across retries and reruns."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def collect_bounded_sample(
    df: DataFrame, total_rows: int, max_rows: int, *keys: str
) -> pa.Table:
    """Collect a deterministic sample of at most `max_rows` out of `total_rows` rows, in pseudorandom order."""
    sample_key = deterministic_uniform(*keys, lit("sample"))
    # Without the filter, every task would send its own top `max_rows` rows.
    return (
        df.where(sample_key * total_rows < 2 * max_rows + 100)
        .orderBy(sample_key, *keys)
        .limit(max_rows)
        .toArrow()
    )
