"""Ad hoc maintenance jobs that rebuild, roll back, repair and correct the silver tables."""

import re
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when
from pyspark.sql.types import StructType, TimestampNTZType

from tillhouse import schemas
from tillhouse.functions.convert import to_integer
from tillhouse.functions.money import money_sum
from tillhouse.functions.times import at
from tillhouse.operators.documents import Field, DocumentSchema
from tillhouse.operators.joins import (
    drop_null_rows,
    compute_id_ranges,
    lookup_join,
    prune_to_batch_ids,
    within,
)
from tillhouse.operators.merge import greatest_per_key, upsert
from tillhouse.plans import gold, quality, silver
from tillhouse.plans.records import customer_records, order_headers, order_lines
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION, QUARANTINE, Warehouse
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import computed_once, materialize
from tillhouse.sources.table import WriteAudit, Table, conform
from tillhouse.sources.versions import VERSION

KEYLESS_CUSTOMERS_TABLE = "keyless_customers"

# Audit table for corrections: the removed lines, with the load time of their replacements as `replaced_at`.
_REPLACED_LINES_TABLE = "replaced_lines"
_FIELD_PATH = re.compile(r"(?:([A-Za-z_]\w*)\.)?([A-Za-z_]\w*)", re.ASCII)


def rebuild_from_bronze(warehouse: Warehouse) -> list[Row]:
    """Rebuild silver and gold from the raw tables alone, and return the quality report.

    The result is equivalent to replaying every load in order, but takes one pass regardless of the number of loads.
    """

    def rebuild_dimension() -> None:
        dimension = warehouse.dim_customers
        batch = warehouse.customer_changes.everything()
        with computed_once(customer_records(batch.rows.drop("file_name"))) as records:
            dimension.replace(
                silver.merge_customer_records(dimension.read().limit(0), records),
                batch.progress,
            )
        warehouse.customer_changes.acknowledge(dimension)

    def rebuild_facts() -> None:
        facts = warehouse.fact_orders
        batch = warehouse.order_changes.everything()
        with computed_once(order_lines(batch.rows.drop("file_name"))) as lines:
            facts.replace(silver.keep_first_loaded_lines(lines), batch.progress)
        warehouse.order_changes.acknowledge(facts)

    run_in_parallel(warehouse.spark, rebuild_dimension, rebuild_facts)
    gold.rebuild_marts(warehouse)
    return quality.report(warehouse).collect()


def roll_back(warehouse: Warehouse, run_time: datetime) -> None:
    """Restore the silver tables to their state just after a run, and rebuild the marts from them.

    Orders corrected since then revert to their previous lines. Only the parts of the fact table containing rolled-back
    lines are rewritten. Stream offsets are unchanged, so the next run doesn't reprocess the rolled-back loads.
    """
    dimension = warehouse.dim_customers
    run_in_parallel(
        warehouse.spark,
        lambda: _roll_back_facts(warehouse.fact_orders, run_time),
        lambda: dimension.replace(
            CUSTOMER_DIMENSION.restore(dimension.read(), at(run_time))
        ),
    )
    gold.rebuild_marts(warehouse)


def _roll_back_facts(facts: Table, run_time: datetime) -> None:
    loaded_after_run = col("loaded_at") > at(run_time)
    replaced_after_run = col("replaced_at") > at(run_time)
    audit_schema = (
        StructType(list(facts.schema))
        .add("replaced_at", TimestampNTZType())
        .add("correction", "integer")
    )
    replaced = facts.receipts(_REPLACED_LINES_TABLE, audit_schema).drop(VERSION)
    with computed_once(
        replaced.where(replaced_after_run & ~loaded_after_run)
    ) as valid_at_run:
        # Corrections can be applied out of document order, so an order may have several candidate sets of lines.
        latest_corrections = valid_at_run.groupBy("order_id").agg(
            F.max("correction").alias("correction")
        )
        remaining = prune_to_batch_ids(
            facts.read().where(~loaded_after_run), valid_at_run, "order_id"
        )
        restored = lookup_join(
            valid_at_run, latest_corrections, latest_corrections.columns, "inner"
        ).join(remaining, "order_id", "left_anti")
        facts.rewrite(
            lambda lines: lines.where(loaded_after_run),
            lambda lines: lines.where(~loaded_after_run).union(
                restored.select(*lines.columns)
            ),
            WriteAudit(
                _REPLACED_LINES_TABLE,
                replaced.where(~replaced_after_run),
                supersedes=True,
            ),
        )


def repair_history(warehouse: Warehouse) -> DataFrame:
    """Repair and overwrite the dimension's SCD2 history, and return the repaired rows with their `version_no`.

    Rows without a customer id go to a quarantine table. Raises `QualityGateError` if the result fails a check.
    """
    dimension = warehouse.dim_customers
    versions = dimension.read()
    source_progress = {"dim_customers": dimension.snapshot().version}
    quarantine_table = warehouse.table(
        QUARANTINE, KEYLESS_CUSTOMERS_TABLE, dimension.schema
    )
    if quarantine_table.snapshot().progress != source_progress:
        quarantine_table.append(
            versions.where(col("customer_id").isNull()), progress=source_progress
        )
    repaired = materialize(CUSTOMER_DIMENSION.repair(versions))
    dimension.replace(repaired.drop("version_no"))
    quality.enforce(warehouse, quality.DIMENSION_CHECKS)
    return repaired


def rebuild_history_by_event_time(warehouse: Warehouse) -> None:
    """Rebuild the dimension by event time (`updated_at`), so that late-arriving records are ordered correctly."""
    dimension = warehouse.dim_customers
    batch = warehouse.customer_changes.everything()
    with computed_once(customer_records(batch.rows.drop("file_name"))) as records:
        versions = CUSTOMER_DIMENSION.from_events(
            records, coalesce("updated_at", "loaded_at"), ["loaded_at"]
        )
        dimension.replace(versions, batch.progress)
    warehouse.customer_changes.acknowledge(dimension)


def add_inferred_members(warehouse: Warehouse) -> DataFrame:
    """Insert a placeholder for each customer with facts but no dimension row, so the mart includes their spend.

    Returns the inserted rows with the `waiting_lines` and `waiting_revenue` of their previously orphaned facts.
    """
    dimension = warehouse.dim_customers
    fact_customers = (
        drop_null_rows(warehouse.fact_orders.read(), ["customer_id"])
        .groupBy("customer_id")
        .agg(
            F.min("loaded_at").alias("start_date"),
            count("*").alias("waiting_lines"),
            money_sum().alias("waiting_revenue"),
        )
    )
    unmatched = materialize(
        fact_customers.join(
            dimension.read().select("customer_id").distinct(),
            "customer_id",
            "left_anti",
        )
    )
    dimension.append(unmatched.select("customer_id", "start_date"))
    return conform(
        unmatched,
        StructType(
            [*dimension.schema, *unmatched.drop("customer_id", "start_date").schema]
        ),
    )


def apply_corrections(warehouse: Warehouse, raw: DataFrame) -> None:
    """Upsert the latest document for each order, replacing all of that order's existing lines.

    Documents without an order id or without lines are ignored. Only the parts of the fact table containing a
    corrected order are rewritten. The replaced lines are saved to an audit table to support rollback.
    """
    valid_orders = order_headers(raw).where(
        col("order_id").isNotNull() & (col("item_count") > 0)
    )
    latest_orders = greatest_per_key(
        valid_orders, ["order_id"], ["loaded_at", "raw_data"]
    ).drop("order_id")
    facts = warehouse.fact_orders
    with computed_once(
        order_lines(latest_orders).select(*schemas.FACT_ORDERS.names)
    ) as lines:
        load_times = lines.groupBy("order_id").agg(
            F.max("loaded_at").alias("replaced_at")
        )
        existing = materialize(
            prune_to_batch_ids(
                facts.read_versioned(facts.snapshot().parts), lines, "order_id"
            )
        )
        replaced = lookup_join(existing.drop(VERSION), load_times, ["order_id"]).where(
            col("loaded_at") < col("replaced_at")
        )
        in_id_range = within(
            "order_id", compute_id_ranges(lines.select("order_id"))
        ).eqNullSafe(True)
        # Backfilled columns are order-level attributes, so carry them over to the order's new lines.
        if added_columns := facts.snapshot().added_columns:
            backfilled = existing.groupBy("order_id").agg(
                *(F.max(name).alias(name) for name in added_columns)
            )
            lines = lookup_join(lines, backfilled, ["order_id"])
        facts.rewrite(
            lambda _: existing,
            lambda df: df.where(~in_id_range).union(
                upsert(df.where(in_id_range), lines, ["order_id"])
            ),
            WriteAudit(
                _REPLACED_LINES_TABLE,
                replaced.withColumn("correction", lit(facts.snapshot().version)),
            ),
        )


def backfill_order_fields(warehouse: Warehouse, field_paths: Mapping[str, str]) -> None:
    """Backfill a string column in the fact table for each order document field path, such as `coupon.code`.

    Reads all raw documents, consumed or not, without advancing the stream offset. Each line gets its order's earliest
    loaded value (the smallest on a tie), or null. Lines loaded later have null until the backfill is run again.
    """
    if conflicts := sorted(
        name
        for name in field_paths
        if name.lower() in (*schemas.FACT_ORDERS.names, VERSION)
    ):
        raise ValueError(f"the fact table has its own use for {', '.join(conflicts)}")
    fields = {}
    for name, path in field_paths.items():
        if not (path_match := _FIELD_PATH.fullmatch(path)):
            raise ValueError(f"{path!r} is neither FIELD nor OBJECT.FIELD")
        fields[name] = Field(path_match[2], within=path_match[1])
    order_id = Field("order_id", to_integer)
    document = col("document")

    def get_earliest_value(field: Field) -> Column:
        value = field.text(document)
        return F.min(
            when(value.isNotNull(), struct("loaded_at", value.alias("value")))
        )["value"]

    documents = DocumentSchema((order_id, *dict.fromkeys(fields.values()))).parse(
        warehouse.orders_raw.read()
    )
    values = documents.groupBy(order_id.value(document)).agg(
        *(get_earliest_value(f).alias(name) for name, f in fields.items())
    )
    with computed_once(values.dropna("all", subset=list(fields))) as backfill_values:
        facts = warehouse.fact_orders
        facts.widen(
            facts.read().drop(*fields).join(backfill_values, "order_id", "left")
        )


def compact_silver(warehouse: Warehouse) -> None:
    """Compact the small parts of both silver tables, sorting by id so that later merges can skip files."""
    run_in_parallel(
        warehouse.spark,
        lambda: warehouse.fact_orders.compact("order_id"),
        lambda: warehouse.dim_customers.compact("customer_id"),
    )
