"""Refresh the marts incrementally, so cost scales with new facts rather than the full fact table.

Each mart has a running totals table that records the last fact table version it processed. As long as facts are
only appended, new lines are merged into the totals. On the first run, or after a rollback or correction, the totals
are recomputed from all facts. In both cases the mart matches the result of a full refresh.

Totals are stored separately because a mart may contain legacy rows that must be replaced rather than incremented,
and because it omits customers whose dimension record has not arrived yet.

Every run upserts the marts, even if silver is unchanged. Only a restart with the same `run_time` skips finished writes.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from tillhouse import schemas
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import truncate_to_day
from tillhouse.operators.joins import prune_to_batch_ids
from tillhouse.operators.merge import upsert
from tillhouse.plans import gold, silver
from tillhouse.plans.warehouse import TOTALS, Warehouse
from tillhouse.reports import estimates
from tillhouse.sources.scratch import computed_once, scratch_scope
from tillhouse.sources.table import TablePart, Progress, Table
from tillhouse.sources.versions import VERSION

_FACTS_KEY = "fact_orders"
_VERSIONS_KEY = "dim_customers"
_TOTALS_KEY = "totals"
_AS_WRITTEN_KEY = "as_written"
_RUN_TIME_KEY = "run_time"

# (stored aggregate, fact table, processed parts, new parts) -> updated aggregate
IncrementalUpdate = Callable[
    [DataFrame, Table, Sequence[TablePart], Sequence[TablePart]], DataFrame
]


def daily_sales(
    warehouse: Warehouse, as_written: bool = False, run_time: datetime | None = None
) -> None:
    """Upsert order counts and revenue for every day.

    With `as_written`, date matching is not null-safe, so each upsert inserts the null-date row again.
    """
    mart = warehouse.daily_sales
    totals_table = warehouse.table(TOTALS, "days", schemas.DAILY_SALES)
    totals = advance(
        totals_table, warehouse.fact_orders, gold.daily_sales, _update_daily_totals
    )
    progress = {
        _TOTALS_KEY: totals_table.snapshot().version,
        _AS_WRITTEN_KEY: as_written,
    }
    _write_idempotently(
        mart,
        upsert(mart.read(), totals, ["sales_date"], null_safe=not as_written),
        progress,
        run_time,
    )


def customer_summary(
    warehouse: Warehouse, as_written: bool = False, run_time: datetime | None = None
) -> None:
    """Upsert lifetime metrics for every current customer.

    `as_written` reproduces the fan-out of a plain join, counting each line once per current row of its customer.
    """
    mart = warehouse.customer_summary
    totals = _refresh_customer_totals(warehouse)
    progress = _build_progress(warehouse, totals, as_written)
    updates_df = gold.with_current_names(
        totals.read(), warehouse.dim_customers.read(), as_written
    )
    _write_idempotently(
        mart, upsert(mart.read(), updates_df, ["customer_id"]), progress, run_time
    )


def changed_customers(warehouse: Warehouse) -> None:
    """Like `customer_summary`, but rewrite only buckets with totals or dimension writes since the last refresh.

    Intended for frequent small batches. Falls back to a full upsert if the mart was last written in another mode.
    """
    mart = warehouse.customer_summary
    totals = _refresh_customer_totals(warehouse)
    dimension = warehouse.dim_customers
    committed = mart.snapshot().progress
    progress = _build_progress(warehouse, totals, as_written=False)
    if committed.get(_AS_WRITTEN_KEY, True):
        customer_summary(warehouse)
    elif not progress.items() <= committed.items():
        changed_keys = _keys_changed_since(totals, committed[_TOTALS_KEY]).union(
            _keys_changed_since(dimension, committed[_VERSIONS_KEY])
        )
        input_dfs = (
            table.read().join(changed_keys, "customer_id", "left_semi")
            for table in (totals, dimension)
        )
        with computed_once(gold.with_current_names(*input_dfs)) as updates_df:
            mart.revise(
                lambda df: upsert(df, updates_df, ["customer_id"]),
                progress=progress,
                touched=updates_df,
            )


def refresh_daily_sketches(warehouse: Warehouse) -> DataFrame:
    """Merge new facts into the stored daily order and customer sketches, and return the result."""
    table = warehouse.table(TOTALS, "day_sketches", schemas.DAILY_SKETCHES)
    return advance(
        table, warehouse.fact_orders, estimates.daily_sketches, _update_sketches
    )


def advance(
    totals: Table,
    facts: Table,
    rebuild: Callable[[DataFrame], DataFrame],
    update: IncrementalUpdate,
) -> DataFrame:
    """Refresh and return a stored aggregate, using `update` if facts were only appended and `rebuild` otherwise."""
    last_version = totals.snapshot().progress.get(_FACTS_KEY, 0)
    snapshot = facts.snapshot()
    if last_version < snapshot.version:
        split = snapshot.split_at(last_version) if last_version else None
        progress = {_FACTS_KEY: snapshot.version}
        with scratch_scope():
            if split:
                totals.revise(
                    lambda df: update(df, facts, *split),
                    progress=progress,
                    touched=facts.read(split[1]),
                )
            else:
                totals.replace(rebuild(facts.read(snapshot.parts)), progress)
    return totals.read()


def _write_idempotently(
    mart: Table, df: DataFrame, progress: Progress, run_time: datetime | None
) -> None:
    progress = {**progress, _RUN_TIME_KEY: str(run_time)}
    if not run_time or not progress.items() <= mart.snapshot().progress.items():
        mart.replace(df, progress)


def _refresh_customer_totals(warehouse: Warehouse) -> Table:
    table = warehouse.table(TOTALS, "customers", schemas.CUSTOMER_TOTALS, "customer_id")
    advance(table, warehouse.fact_orders, gold.customer_totals, _update_customer_totals)
    return table


def _build_progress(warehouse: Warehouse, totals: Table, as_written: bool) -> Progress:
    dimension_version = warehouse.dim_customers.snapshot().version
    return {
        _TOTALS_KEY: totals.snapshot().version,
        _VERSIONS_KEY: dimension_version,
        _AS_WRITTEN_KEY: as_written,
    }


def _keys_changed_since(table: Table, version: int) -> DataFrame:
    return table.read(
        [part for part in table.snapshot().parts if part.version > version]
    ).select(table.key)


def _update_daily_totals(
    totals: DataFrame,
    facts: Table,
    earlier: Sequence[TablePart],
    added: Sequence[TablePart],
) -> DataFrame:
    """Merge new lines into the daily totals. Revenue is additive, but each order is counted only once per day.

    Merges record which (date, order) pairs already existed. Only other kinds of write require rescanning history.
    """
    keys = (truncate_to_day("order_date").alias("sales_date"), "order_id")
    new_df = facts.read_versioned(added).select(VERSION, *keys, "total_item_cost")
    if added and all(
        facts.has_receipt(silver.KNOWN_ORDER_DAYS, part) for part in added
    ):
        after_version = min(part.version for part in added) - 1
        counted_df = facts.receipts(
            silver.KNOWN_ORDER_DAYS, schemas.ORDER_DAYS, after_version
        )
    else:
        new_df, counted_df = new_df.drop(VERSION), prune_to_batch_ids(
            facts.read(earlier).select(*keys), new_df, "order_id"
        )
    is_new_order = col("order_id").isNotNull() & bool_or("counted").isNull()
    return (
        new_df.unionByName(
            counted_df.withColumn("counted", lit(True)), allowMissingColumns=True
        )
        .groupBy(*counted_df.columns)
        .agg(
            is_new_order.cast("long").alias("total_orders"),
            money_sum().alias("total_revenue"),
        )
        .select(*totals.columns)
        .union(totals)
        .groupBy("sales_date")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )


def _update_customer_totals(
    totals: DataFrame,
    facts: Table,
    _earlier: Sequence[TablePart],
    added: Sequence[TablePart],
) -> DataFrame:
    return gold.customer_totals(facts.read(added), so_far=totals)


def _update_sketches(
    sketches: DataFrame,
    facts: Table,
    _earlier: Sequence[TablePart],
    added: Sequence[TablePart],
) -> DataFrame:
    return estimates.update_daily_sketches(sketches, facts.read(added))
