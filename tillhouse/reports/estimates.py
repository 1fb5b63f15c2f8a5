"""Approximate metrics using bounded-size sketches, where exact results would shuffle every distinct value."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.functions.times import truncate_to_day, truncate_to_month
from tillhouse.operators.joins import drop_null_rows
from tillhouse.operators.series import fill_missing_days, with_rolling_metrics

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# With this many counters, the error in a key's count is below 0.05% of the row count.
_MAX_TRACKED_KEYS = 10_000
# Number of tasks that pre-merge a table's per-partition sketches before the final single-task merge.
_SKETCH_MERGE_TASKS = 512


def daily_sketches(facts: DataFrame) -> DataFrame:
    """Return the exact `line_count` and HyperLogLog sketches of `orders` and `buyers` for each day."""
    return (
        drop_null_rows(facts, ["order_date"])
        .groupBy(truncate_to_day("order_date").alias("sales_date"))
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
            hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("buyers"),
        )
    )


def update_daily_sketches(sketches: DataFrame, new_facts: DataFrame) -> DataFrame:
    """Merge new facts into the daily sketches without rescanning previously loaded facts."""
    return _merge_sketches(
        sketches.unionByName(daily_sketches(new_facts)), ["sales_date"]
    )


def estimate_orders_and_buyers(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into line counts and estimated distinct orders and buyers by day, month and overall."""
    grains = {
        "day": col("sales_date"),
        "month": truncate_to_month("sales_date"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in grains.items()
    )
    return _merge_sketches(
        sketches.select("*", inline(array(*periods))), ["grain", "period_start"]
    ).select(
        "grain",
        "period_start",
        "line_count",
        hll_sketch_estimate("orders").alias("orders_estimate"),
        hll_sketch_estimate("buyers").alias("buyers_estimate"),
    )


def estimate_rolling_buyers(facts: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Estimate rolling distinct buyers for every calendar day, with window lengths in days given by `spans`."""

    def estimate_buyers(window: WindowSpec) -> Column:
        return hll_sketch_estimate(hll_union_agg("buyers").over(window))

    sketches = daily_sketches(drop_null_rows(facts, ["customer_id"])).select(
        "sales_date", "buyers"
    )
    metrics = {f"buyers_{span}d": (span, estimate_buyers) for span in spans}
    return with_rolling_metrics(
        fill_missing_days(sketches, "sales_date"), "sales_date", metrics
    ).drop("buyers")


def estimate_order_value_quantiles(
    facts: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Return exact order counts and approximate order value quantiles by the month of each order's earliest line."""
    quantiles = percentile_approx(
        "value", [percent / 100 for percent in percents], _QUANTILE_ACCURACY
    )
    return (
        drop_null_rows(facts, ["order_id", "order_date", "total_item_cost"])
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"), money_sum().alias("value"))
        .groupBy(truncate_to_month("order_date").alias("sales_month"))
        .agg(
            count("*").alias("total_orders"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find all values in at least `min_share` of each column's non-null rows, and none below half that share."""
    # Use the midpoint of the two bounds so that sketch error cannot push a value across either one.
    threshold = 0.75 * min_share

    def find_in_column(name: str) -> DataFrame:
        sketch = call_function(
            "approx_top_k_accumulate", col(name), lit(_MAX_TRACKED_KEYS)
        )
        merged = call_function(
            "approx_top_k_combine", col("sketch"), lit(_MAX_TRACKED_KEYS)
        )
        top_k = call_function("approx_top_k_estimate", merged, lit(int(2 / min_share)))
        return (
            _group_by_partition_bucket(drop_null_rows(df, [name]))
            .agg(sketch.alias("sketch"), count("*").alias("rows"))
            .groupBy(lit(name).alias("column_name"))
            .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
            .select("column_name", inline("top"), "total_rows")
            .where(col("count") >= threshold * col("total_rows"))
            .select(
                "column_name",
                col("item").cast("string").alias("key_value"),
                col("count").alias("rows_estimate"),
                "total_rows",
            )
        )

    return reduce(DataFrame.unionByName, map(find_in_column, columns))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, scanning each table once."""

    def build_partial_stats(name: str) -> Column:
        # Hash first to support all data types and to count empty strings, which the sketch would otherwise skip.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        sketch = hll_sketch_agg(hashed, _HLL_LG_CONFIG_K)
        return struct(
            count("*").alias("rows"),
            count(name).alias("filled"),
            sketch.alias("sketch"),
        ).alias(name)

    def merge_stats(table_name: str, name: str) -> Column:
        partial_stats = col(name)
        return struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            coalesce_zero(F.sum(partial_stats["rows"])).alias("row_count"),
            coalesce_zero(F.sum(partial_stats["rows"] - partial_stats["filled"])).alias(
                "null_count"
            ),
            hll_sketch_estimate(hll_union_agg(partial_stats["sketch"])).alias(
                "distinct_estimate"
            ),
        )

    table_profiles = (
        _group_by_partition_bucket(df)
        .agg(*map(build_partial_stats, df.columns))
        .agg(
            array(*(merge_stats(table_name, name) for name in df.columns)).alias(
                "columns"
            )
        )
        for table_name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, table_profiles).select(inline("columns"))


def _group_by_partition_bucket(df: DataFrame) -> GroupedData:
    return df.withColumn("_bundle", spark_partition_id() % _SKETCH_MERGE_TASKS).groupBy(
        "_bundle"
    )


def _merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("line_count").alias("line_count"),
        hll_union_agg("orders").alias("orders"),
        hll_union_agg("buyers").alias("buyers"),
    )
