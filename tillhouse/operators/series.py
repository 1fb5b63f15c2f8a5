"""Operators for time series with one row per calendar day."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, unix_date

from tillhouse.operators.partitioning import repartition_by_keys
from tillhouse.sources.scratch import materialize

_BLOCK_DAYS = 64


def fill_missing_days(df: DataFrame, date_col: str) -> DataFrame:
    """Add a null-filled row for each missing date between the first and last. The input is evaluated once."""
    df = materialize(df)
    dates = df.agg(sequence(F.min(date_col), F.max(date_col)).alias("days")).select(
        explode("days").alias(date_col)
    )
    return dates.join(df, date_col, "left")


def with_rolling_metrics(
    df: DataFrame,
    date_col: str,
    metrics: Mapping[str, tuple[int, Callable[[WindowSpec], Column]]],
) -> DataFrame:
    """Add trailing-window metrics. `metrics` maps each output column to (window length in days, window function).

    Dates are partitioned into blocks, and rows are replicated into any later block that needs them for lookback.
    """
    lookback_days = max(days for days, _ in metrics.values()) - 1
    epoch_day = unix_date(date_col)
    block_id = floor(epoch_day / _BLOCK_DAYS)
    window = Window.partitionBy("_block").orderBy("_day_no")
    target_blocks = explode(
        sequence(block_id, floor((epoch_day + lookback_days) / _BLOCK_DAYS))
    )
    return (
        repartition_by_keys(
            df.withColumn("_day_no", epoch_day).withColumn("_block", target_blocks),
            "_block",
        )
        .withColumns(
            {
                name: window_fn(window.rangeBetween(1 - days, 0))
                for name, (days, window_fn) in metrics.items()
            }
        )
        .where(col("_block") == block_id)
        .drop("_block", "_day_no")
    )
