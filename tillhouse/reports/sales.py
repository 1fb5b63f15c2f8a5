"""Sales reports by order, day and location."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    dayofweek,
    explode,
    get,
    grouping,
    lit,
    row_number,
    size,
    sort_array,
    when,
    year,
)

from tillhouse.functions.money import money_sum, multiply_money, coalesce_zero
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.as_of import with_valid_version
from tillhouse.operators.joins import drop_null_rows, lookup_join
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.partitioning import detect_hot_keys, repartition_by_size
from tillhouse.operators.series import fill_missing_days, with_rolling_metrics
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION
from tillhouse.sources.scratch import materialize

_BASELINE_WEEKS = 7
_ANOMALY_FACTOR = 2


def daily_sales_timeline(daily_mart: DataFrame) -> DataFrame:
    """Return the stored daily mart with each row's `position` in date order, nulls last."""
    sort_order = [
        asc_nulls_last(name) for name in ("sales_date", "total_orders", "total_revenue")
    ]
    return number_rows(daily_mart, sort_order, "position")


def order_totals(facts: DataFrame) -> DataFrame:
    """Aggregate to one row per order, flagging conflicting customers or dates and duplicate items.

    Most orders have few lines, so map-side aggregation would hold a task's entire input in memory and barely reduce
    the shuffle. Large tables are repartitioned by order first, except for hot keys, which stay spread across tasks.
    """
    lines = drop_null_rows(facts, ["order_id"])
    row_count = facts.count()
    is_hot = detect_hot_keys(lines, ["order_id"])
    if is_hot is None:
        return _aggregate_orders(repartition_by_size(lines, row_count, "order_id"))
    return _aggregate_orders(
        repartition_by_size(lines.where(~is_hot), row_count, "order_id")
    ).union(_aggregate_orders(lines.where(is_hot)))


def _aggregate_orders(facts: DataFrame) -> DataFrame:
    """Pre-aggregate lines by (order, item) and by (order, load), then roll those groups up to one row per order."""
    is_item = col("is_item")
    item_key = when(is_item, col("item_name"))
    load_key = when(~is_item, col("loaded_at"))
    min_max_specs = [
        (agg_fn, name)
        for name in ("customer_id", "order_date")
        for agg_fn in (F.min, F.max)
    ]
    # Unlike grouping sets, explode preserves the input partitioning.
    groups = (
        facts.withColumn("is_item", explode(lit([True, False])))
        .groupBy(
            "order_id",
            "is_item",
            item_key.alias("item_name"),
            load_key.alias("loaded_at"),
        )
        .agg(
            *(
                agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
                for agg_fn, name in min_max_specs
            ),
            count("*").alias("lines"),
            F.sum("qty").alias("units"),
            money_sum().alias("amount"),
        )
    )
    line_count, units, amount = (
        when(is_item, col(name)) for name in ("lines", "units", "amount")
    )
    return groups.groupBy("order_id").agg(
        F.min("min_customer_id").alias("customer_id"),
        F.min("min_order_date").alias("order_date"),
        F.sum(line_count).alias("line_count"),
        F.sum(units).alias("units"),
        money_sum(amount).alias("order_total"),
        count("loaded_at").alias("loads"),
        (~F.min("min_customer_id").eqNullSafe(F.max("max_customer_id"))).alias(
            "customer_conflict"
        ),
        (~F.min("min_order_date").eqNullSafe(F.max("max_order_date"))).alias(
            "date_conflict"
        ),
        F.sum(when(col("item_name").isNotNull(), line_count - 1).otherwise(0)).alias(
            "repeated_lines"
        ),
    )


def lines_with_customer(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Enrich each order line with the customer's city and country as of the order date."""
    lines = facts.select(
        "order_id", "customer_id", "item_name", "order_date", "total_item_cost"
    )
    return with_valid_version(
        lines, versions, "customer_id", "order_date", ["city", "country"]
    ).select(
        *lines.columns,
        col("version.start_date").alias("version_start"),
        "version.city",
        "version.country",
    )


def mart_reconciliation(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Report the daily revenue that the customer mart excludes, includes, or would double-count in a naive join."""
    version_counts = (
        versions.where("is_current")
        .groupBy("customer_id")
        .agg(count("*").alias("copies"))
    )
    customer_revenue = facts.groupBy(
        truncate_to_day("order_date").alias("sales_date"), "customer_id"
    ).agg(money_sum().alias("revenue"))
    revenue = col("revenue")
    is_anonymous = col("customer_id").isNull()
    is_matched = col("copies").isNotNull()
    revenue_metrics = {
        "total_revenue": revenue,
        "anonymous_revenue": when(is_anonymous, revenue),
        "orphan_revenue": when(~is_anonymous & ~is_matched, revenue),
        "matched_revenue": when(is_matched, revenue),
        "double_counted_revenue": when(
            col("copies") > 1, multiply_money("revenue", col("copies") - 1)
        ),
    }
    return (
        lookup_join(customer_revenue, version_counts, ["customer_id"])
        .groupBy("sales_date")
        .agg(
            *(
                coalesce_zero(money_sum(amount)).alias(name)
                for name, amount in revenue_metrics.items()
            )
        )
    )


def restatements(facts: DataFrame) -> DataFrame:
    """Return each day's cumulative orders and revenue after every load that added lines to that day."""
    lines = _filter_dated_lines(facts)
    increments = lines.groupBy("sales_date", "loaded_at").agg(
        count("*").alias("added_lines"),
        coalesce_zero(money_sum()).alias("added_revenue"),
    )
    # Counting each order at its first load turns the running distinct count into a running sum.
    new_orders = (
        drop_null_rows(lines, ["order_id"])
        .groupBy("sales_date", "order_id")
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy("sales_date", "loaded_at")
        .agg(count("*").alias("new_orders"))
    )
    cumulative_window = Window.partitionBy("sales_date").orderBy("loaded_at")
    return increments.join(new_orders, ["sales_date", "loaded_at"], "left").select(
        "sales_date",
        "loaded_at",
        row_number().over(cumulative_window).alias("revision"),
        datediff(truncate_to_day("loaded_at"), "sales_date").alias("days_after"),
        "added_lines",
        "added_revenue",
        F.sum(coalesce_zero("new_orders"))
        .over(cumulative_window)
        .alias("total_orders"),
        money_sum("added_revenue", over=cumulative_window).alias("total_revenue"),
    )


def revenue_anomalies(facts: DataFrame) -> DataFrame:
    """Assign each day a `verdict` by comparing its revenue with the same-weekday median of the prior seven weeks."""
    daily = (
        _filter_dated_lines(facts)
        .groupBy("sales_date")
        .agg(count("*").alias("line_count"), money_sum().alias("revenue"))
    )
    weekday_window = Window.partitionBy(dayofweek("sales_date")).orderBy("sales_date")
    revenue = col("revenue")
    expected = col("expected_revenue")
    median = when(
        size("earlier") == _BASELINE_WEEKS,
        get(sort_array("earlier"), _BASELINE_WEEKS // 2),
    )
    verdict = (
        when(col("line_count") == 0, "missing")
        .when(expected.isNull() | (expected <= 0), "unknown")
        .when(revenue > expected * _ANOMALY_FACTOR, "high")
        .when(revenue * _ANOMALY_FACTOR < expected, "low")
        .otherwise("normal")
    )
    return (
        _zero_fill_days(daily)
        .withColumn(
            "earlier",
            collect_list("revenue").over(
                weekday_window.rowsBetween(-_BASELINE_WEEKS, -1)
            ),
        )
        .withColumn("expected_revenue", median)
        .select(
            "sales_date",
            "line_count",
            "revenue",
            "expected_revenue",
            verdict.alias("verdict"),
        )
    )


def daily_trend(facts: DataFrame) -> DataFrame:
    """Return a gap-filled daily series with rolling 7-day and year-to-date revenue, and new and returning buyers."""
    lines = _filter_dated_lines(facts)
    sales = lines.groupBy("sales_date").agg(
        count_distinct("order_id").alias("total_orders"), money_sum().alias("revenue")
    )
    customer_lines = drop_null_rows(lines, ["customer_id"])
    buyers = customer_lines.groupBy("sales_date").agg(
        count_distinct("customer_id").alias("buyers")
    )
    new_buyers = (
        customer_lines.groupBy("customer_id")
        .agg(F.min("sales_date").alias("sales_date"))
        .groupBy("sales_date")
        .agg(count("*").alias("new_buyers"))
    )
    daily = _zero_fill_days(
        sales.join(buyers, "sales_date", "left").join(new_buyers, "sales_date", "left")
    )
    ytd_window = Window.partitionBy(year("sales_date")).orderBy("sales_date")
    return with_rolling_metrics(
        daily, "sales_date", {"revenue_7d": (7, partial(money_sum, "revenue"))}
    ).select(
        "sales_date",
        "total_orders",
        "revenue",
        "revenue_7d",
        money_sum("revenue", over=ytd_window).alias("revenue_ytd"),
        "new_buyers",
        (col("buyers") - col("new_buyers")).alias("returning_buyers"),
    )


def rollup_by_location(facts: DataFrame, versions: DataFrame) -> DataFrame:
    """Roll up orders, buyers and revenue by the buyer's current city, by country and overall.

    Each buyer has one location, so buyer counts, revenue and single-buyer orders are additive across levels. Only
    the few orders with multiple buyers need a distinct count at each level.
    """
    locations = materialize(
        CUSTOMER_DIMENSION.current(versions).select("customer_id", "country", "city")
    )
    lines = drop_null_rows(facts, ["customer_id"])
    single_buyer_id = when(
        F.min("customer_id") == F.max("customer_id"), F.min("customer_id")
    )
    # One row per buyer counting their single-buyer orders, plus one row per multi-buyer order.
    order_counts = materialize(
        drop_null_rows(lines, ["order_id"])
        .groupBy("order_id")
        .agg(single_buyer_id.alias("customer_id"))
        .groupBy(
            "customer_id",
            when(col("customer_id").isNull(), col("order_id")).alias("order_id"),
        )
        .agg(count("*").alias("orders"))
    )
    level = (
        when(grouping("country") == 1, "total")
        .when(grouping("city") == 1, "country")
        .otherwise("city")
    )
    buyer_rollup = (
        lines.groupBy("customer_id")
        .agg(money_sum().alias("revenue"))
        .join(locations, "customer_id")
        .join(order_counts, "customer_id", "left")
        .rollup("country", "city")
        .agg(
            level.alias("level"),
            F.sum("orders").alias("orders"),
            count("*").alias("buyers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    multi_buyer_lines = lookup_join(
        lines.select("order_id", "customer_id"),
        order_counts.select("order_id"),
        ["order_id"],
        "left_semi",
    )
    multi_buyer_rollup = (
        lookup_join(multi_buyer_lines.distinct(), locations, ["customer_id"], "inner")
        .rollup("country", "city")
        .agg(level.alias("level"), count_distinct("order_id").alias("orders"))
    )
    # A rollup of empty input has no grand total row, so add a placeholder.
    total_row = facts.sparkSession.range(1).select(lit("total").alias("level"))
    return (
        buyer_rollup.unionByName(multi_buyer_rollup, allowMissingColumns=True)
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("level", "country", "city")
        .agg(
            coalesce_zero(F.sum("orders")).alias("total_orders"),
            coalesce_zero(F.sum("buyers")).alias("buyers"),
            money_sum("revenue").alias("total_revenue"),
        )
    )


def _filter_dated_lines(facts: DataFrame) -> DataFrame:
    return drop_null_rows(facts, ["order_date"]).withColumn(
        "sales_date", truncate_to_day("order_date")
    )


def _zero_fill_days(daily: DataFrame) -> DataFrame:
    metric_columns = daily.drop("sales_date").columns
    return fill_missing_days(daily, "sales_date").withColumns(
        {name: coalesce_zero(name) for name in metric_columns}
    )
