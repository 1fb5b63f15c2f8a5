"""Item reports: sales, price history and market basket analysis."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    lead,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.functions.times import truncate_to_day, truncate_to_month
from tillhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import drop_null_rows
from tillhouse.operators.ordered import (
    last_known,
    ordered_groups,
    previous_row,
    row_number,
)
from tillhouse.sources.scratch import materialize


def monthly_sales(facts: DataFrame) -> DataFrame:
    """Return orders, units and revenue per item and month, with the revenue rank and previous month's revenue."""
    item_window = Window.partitionBy("item_name").orderBy("sales_month")
    is_consecutive_month = lag("sales_month").over(item_window) == add_months(
        "sales_month", -1
    )
    monthly = materialize(
        drop_null_rows(facts, ["item_name", "order_date"])
        .groupBy(truncate_to_month("order_date").alias("sales_month"), "item_name")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            coalesce_zero(F.sum("qty")).alias("units"),
            coalesce_zero(money_sum()).alias("revenue"),
        )
        .withColumn(
            "previous_revenue",
            when(is_consecutive_month, lag("revenue").over(item_window)),
        )
    )
    starts_new_rank = ~col("better.revenue").eqNullSafe(col("revenue"))
    return (
        ordered_groups(monthly, ["sales_month"], [desc("revenue"), "item_name"])
        .scan(place=row_number(), better=previous_row("revenue"))
        .scan(revenue_rank=last_known(when(starts_new_rank, col("place"))))
        .rows()
        .select(
            "sales_month",
            "item_name",
            "total_orders",
            "units",
            "revenue",
            "revenue_rank",
            "previous_revenue",
        )
    )


def price_history(facts: DataFrame) -> DataFrame:
    """Return each item's constant-price intervals, using the most frequent price per day (lowest on ties).

    Window partitions have one row per item and day with sales, so their size is bounded by the date range.
    """
    item_window = Window.partitionBy("item_name").orderBy("valid_from")
    daily_prices = (
        drop_null_rows(facts, ["item_name", "price", "order_date"])
        .groupBy(
            "item_name", truncate_to_day("order_date").alias("valid_from"), "price"
        )
        .count()
        .groupBy("item_name", "valid_from")
        .agg(F.min(struct(-col("count"), "price"))["price"].alias("price"))
    )
    return (
        daily_prices.withColumns(
            {
                "old_price": lag("price").over(item_window),
                "day_no": F.row_number().over(item_window),
                "past_last_day": count("*").over(Window.partitionBy("item_name")) + 1,
            }
        )
        .where(~col("price").eqNullSafe(col("old_price")))
        .select(
            "item_name",
            "valid_from",
            lead("valid_from").over(item_window).alias("valid_to"),
            "price",
            (
                coalesce(lead("day_no").over(item_window), "past_last_day")
                - col("day_no")
            ).alias("selling_days"),
        )
    )


def item_pair_associations(facts: DataFrame, min_baskets: int) -> DataFrame:
    """Return item pairs that co-occur in at least `min_baskets` orders, with confidence and lift."""
    lines, basket_count = _basket_lines(facts)
    count_ab, count_a, count_b = (
        col(name).cast("double") for name in ("baskets_both", "baskets_a", "baskets_b")
    )
    return find_frequent_pairs(lines, min_baskets).withColumns(
        {
            "confidence": count_ab / count_a,
            "lift": count_ab * basket_count / (count_a * count_b),
        }
    )


def bundle_candidates(
    facts: DataFrame, min_baskets: int, support_denominator: int
) -> DataFrame:
    """Return itemsets of any size in at least `min_baskets` orders, with support >= `1 / support_denominator`."""
    lines, basket_count = _basket_lines(facts)
    return find_frequent_itemsets(
        lines, max(min_baskets, math.ceil(basket_count / support_denominator))
    ).select(
        col("items").alias("item_names"),
        size("items").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def _basket_lines(facts: DataFrame) -> tuple[DataFrame, int]:
    lines = (
        drop_null_rows(facts, ["order_id", "item_name"])
        .select("order_id", "item_name")
        .toDF("basket", "item")
    )
    return lines, lines.select("basket").distinct().count()
