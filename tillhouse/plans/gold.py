"""Build and refresh the gold marts: daily sales and customer lifetime metrics.

Each refreshed row is recomputed from all of its facts, so a refresh also repairs corrupted mart rows.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from tillhouse import schemas
from tillhouse.functions.money import money_sum, multiply_money, coalesce_zero
from tillhouse.functions.times import at, truncate_to_day
from tillhouse.operators.joins import drop_null_rows, lookup_join, prune_to_batch_ids
from tillhouse.operators.merge import match_keys, upsert
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION, Warehouse
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import computed_once, materialize
from tillhouse.sources.table import Progress, Table

# Watermark keys for a mart's inputs. Each input is tracked separately, since either stream may run ahead.
_LINES_SEEN = "lines_seen_until"
_VERSIONS_SEEN = "versions_seen_until"


def daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate distinct order count and revenue per calendar day. Lines with a null date form one row."""
    return facts.groupBy(truncate_to_day("order_date").alias("sales_date")).agg(
        count_distinct("order_id").alias("total_orders"),
        money_sum().alias("total_revenue"),
    )


def customer_totals(facts: DataFrame, so_far: DataFrame | None = None) -> DataFrame:
    """Aggregate lifetime metrics per non-null customer, optionally merging in `so_far`, the totals of other facts.

    Joining these aggregates to a dimension, rather than the facts, avoids join skew from hot customer keys.
    """
    lines = drop_null_rows(facts, ["customer_id"]).select(
        "customer_id", "total_item_cost", "qty", "order_date", "order_date"
    )
    line_totals = lines.toDF(*schemas.CUSTOMER_TOTALS.names)
    return (
        (line_totals if so_far is None else line_totals.unionByName(so_far))
        .groupBy("customer_id")
        .agg(
            money_sum("total_spent").alias("total_spent"),
            F.sum("total_items_bought").alias("total_items_bought"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def with_current_names(
    totals: DataFrame, versions: DataFrame, as_written: bool = False
) -> DataFrame:
    """Build customer mart rows by joining totals to current names. Customers without a current row are dropped.

    `as_written` reproduces a plain join of facts to current rows: one row per name, with each line counted once per
    current row.
    """
    if as_written:
        current_row_counts = (
            versions.where("is_current").groupBy("customer_id", "name").count()
        )
        summary = totals.join(current_row_counts, "customer_id").withColumns(
            {
                "total_spent": multiply_money("total_spent", col("count")),
                "total_items_bought": col("total_items_bought") * col("count"),
            }
        )
    else:
        summary = totals.join(
            CUSTOMER_DIMENSION.current(versions, ["name"]), "customer_id"
        )
    return summary.select(*schemas.CUSTOMER_SUMMARY.names)


def customer_summary(
    facts: DataFrame, versions: DataFrame, as_written: bool = False
) -> DataFrame:
    """Return lifetime metrics and the current name for each customer with facts and a current dimension row."""
    return with_current_names(customer_totals(facts), versions, as_written)


def daily_sales_drift(stored: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile the stored daily mart against the facts, and return each mismatched day with its `finding`.

    The finding is `missing` (not in the mart), `unbacked` (no facts), `repeated` (duplicate rows) or `outdated`
    (a metric differs).
    """
    metrics = struct("total_orders", "total_revenue")
    finding = (
        when(col("stored").isNull(), "missing")
        .when(col("actual").isNull(), "unbacked")
        .when(col("stored_rows") > 1, "repeated")
        .when(col("stored") != col("actual"), "outdated")
    )
    return (
        stored.select("sales_date", metrics.alias("stored"))
        .unionByName(
            daily_sales(facts).select("sales_date", metrics.alias("actual")),
            allowMissingColumns=True,
        )
        .groupBy("sales_date")
        .agg(
            count("stored").alias("stored_rows"),
            F.max("stored").alias("stored"),
            F.max("actual").alias("actual"),
        )
        .where(finding.isNotNull())
        .select(
            "sales_date",
            finding.alias("finding"),
            "stored_rows",
            col("stored.total_orders").alias("stored_orders"),
            col("stored.total_revenue").alias("stored_revenue"),
            "actual.*",
        )
    )


def preview_merge(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Report how upserting `recomputed` into the customer mart would affect each customer, without writing."""
    name = struct("name")
    target = stored.groupBy("customer_id").agg(
        count("*").alias("stored_rows"),
        F.max("total_spent").alias("old_total_spent"),
        F.min(name).alias("least_name"),
        F.max(name).alias("greatest_name"),
    )
    name_differs = (col("least_name") != name) | (col("greatest_name") != name)
    return match_keys(target, recomputed, ["customer_id"]).select(
        "customer_id",
        "match_kind",
        coalesce_zero("stored_rows").alias("stored_rows"),
        "old_total_spent",
        col("total_spent").alias("new_total_spent"),
        ((col("match_kind") == "matched") & name_differs).alias("name_changes"),
    )


def refresh_daily_sales(warehouse: Warehouse, as_written: bool = False) -> None:
    """Recompute and upsert every day, so that late-arriving orders update past days.

    `as_written` disables null-safe key matching, so the null-date row is inserted again on every refresh.
    """
    recomputed = daily_sales(warehouse.fact_orders.read())
    _upsert(warehouse.daily_sales, recomputed, "sales_date", null_safe=not as_written)


def refresh_customer_summary(warehouse: Warehouse) -> None:
    """Recompute and upsert the summary for every customer."""
    recomputed = customer_summary(
        warehouse.fact_orders.read(), warehouse.dim_customers.read()
    )
    _upsert(warehouse.customer_summary, recomputed, "customer_id", null_safe=False)


def rebuild_marts(warehouse: Warehouse) -> None:
    """Rebuild both marts from the silver tables, overwriting all existing rows."""
    facts = warehouse.fact_orders.read()
    versions = warehouse.dim_customers.read()
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.daily_sales.replace(daily_sales(facts)),
        lambda: warehouse.customer_summary.replace(customer_summary(facts, versions)),
    )


def refresh_touched_days(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Refresh and return the days with lines loaded after `since`, which defaults to the mart's watermark.

    The new watermark is committed in the same write as the mart.
    """
    since = since or _get_watermark(warehouse.daily_sales, _LINES_SEEN)
    affected_days = materialize(
        warehouse.fact_orders.read()
        .where(col("loaded_at") > at(since))
        .groupBy(truncate_to_day("order_date").alias("sales_date"))
        .agg(F.max("loaded_at").alias("touched_at"))
    )
    days = affected_days.select("sales_date")
    order_date = col("order_date")
    first_day, max_loaded_at = affected_days.agg(
        F.min("sales_date"), F.max("touched_at")
    ).first()
    # The range filter lets the scan skip old files. With one row per calendar day, `days` is safe to broadcast.
    lines = (
        warehouse.fact_orders.read()
        .where(
            order_date.isNull() | (order_date >= lit(first_day).cast("timestamp_ntz"))
        )
        .join(
            broadcast(days),
            truncate_to_day("order_date").eqNullSafe(col("sales_date")),
            "left_semi",
        )
    )
    new_watermarks = {_LINES_SEEN: _advance_watermark(max_loaded_at, since)}
    _upsert(
        warehouse.daily_sales,
        daily_sales(lines),
        "sales_date",
        null_safe=True,
        progress=new_watermarks,
    )
    return days


def refresh_touched_customers(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Refresh the customers with new lines or versions after `since`, which defaults to the mart's watermarks.

    Returns the ids of the recomputed rows. The new watermarks are committed in the same write as the mart.
    """
    mart = warehouse.customer_summary
    facts = warehouse.fact_orders.read()
    versions = warehouse.dim_customers.read()
    watermarks = {
        name: since or _get_watermark(mart, name)
        for name in (_LINES_SEEN, _VERSIONS_SEEN)
    }
    lines_watermark, versions_watermark = map(at, watermarks.values())
    new_lines = facts.where(col("loaded_at") > lines_watermark)
    new_versions = versions.where(
        (col("start_date") > versions_watermark)
        | (col("end_date") > versions_watermark)
    )
    affected_customers = materialize(
        new_lines.select("customer_id", "loaded_at")
        .unionByName(
            new_versions.select("customer_id", "start_date"), allowMissingColumns=True
        )
        .groupBy("customer_id")
        .agg(
            F.max("loaded_at").alias(_LINES_SEEN),
            F.max("start_date").alias(_VERSIONS_SEEN),
        )
    )
    affected_versions = lookup_join(
        versions, affected_customers.select("customer_id"), ["customer_id"], "left_semi"
    )
    recomputed = materialize(
        customer_summary(
            prune_to_batch_ids(facts, affected_customers, "customer_id"),
            affected_versions,
        )
    )
    max_timestamps = affected_customers.agg(
        *(F.max(name).alias(name) for name in watermarks)
    ).first()
    new_watermarks = {
        name: _advance_watermark(max_timestamps[name], watermarks[name])
        for name in watermarks
    }
    mart.revise(
        lambda df: upsert(df, recomputed, ["customer_id"]),
        progress=new_watermarks,
        touched=recomputed,
    )
    return recomputed.select("customer_id")


def _upsert(
    mart: Table,
    recomputed: DataFrame,
    key: str,
    null_safe: bool,
    progress: Progress | None = None,
) -> None:
    with computed_once(recomputed) as source:
        mart.replace(upsert(mart.read(), source, [key], null_safe), progress)


def _get_watermark(mart: Table, watermark_key: str) -> datetime:
    return datetime.fromisoformat(
        mart.snapshot().progress.get(watermark_key, datetime.min.isoformat())
    )


def _advance_watermark(max_timestamp: datetime | None, watermark: datetime) -> str:
    return max(max_timestamp or watermark, watermark).isoformat()
