"""Ingestion audit reports that trace data from the landing folder to the silver layer."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, lit, when

from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.operators.joins import lookup_join, prune_to_batch_ids
from tillhouse.operators.json_paths import count_paths
from tillhouse.operators.ordered import ordered_groups, row_number
from tillhouse.operators.partitioning import (
    with_optimizer_barrier,
    repartition_if_small,
)
from tillhouse.plans.bronze import classify_line
from tillhouse.plans.records import order_lines
from tillhouse.plans.warehouse import LINE_KEY
from tillhouse.sources.landing import CUSTOMER_FEED, ORDER_FEED
from tillhouse.sources.scratch import materialize
from tillhouse.sources.upload_log import UPLOAD_KEY, next_run_time

_LINE_VALUE_COLUMNS = ("customer_id", "price", "qty", "order_date")


def upload_history(log: DataFrame, run_times: Sequence[datetime]) -> DataFrame:
    """Return each upload's routing, load time, status, and counts of good, blank and bad lines."""
    line_counts = (
        count_if(col("kind") == kind).alias(f"{kind}_lines")
        for kind in ("good", "blank", "bad")
    )
    uploads = (
        _with_line_kind(log)
        .groupBy(*UPLOAD_KEY)
        .agg(*line_counts)
        .withColumn("run", next_run_time(run_times))
    )
    latest_uploads = log.groupBy(
        "file_name", next_run_time(run_times).alias("run")
    ).agg(F.max("uploaded_at").alias("present"))
    is_routed = CUSTOMER_FEED.matches() | ORDER_FEED.matches()
    is_latest = col("uploaded_at") == col("present")
    status = (
        when(~is_routed, "ignored")
        .when(~is_latest, "overwritten")
        .when(col("bad_lines") == 0, "loaded")
        .when(col("good_lines") == 0, "failed")
        .otherwise("partial")
    )
    return lookup_join(uploads, latest_uploads, ["file_name", "run"]).select(
        *UPLOAD_KEY,
        CUSTOMER_FEED.matches().alias("to_customers"),
        ORDER_FEED.matches().alias("to_orders"),
        status.alias("status"),
        when(is_routed & is_latest, col("run")).alias("loaded_at"),
        "good_lines",
        "blank_lines",
        "bad_lines",
    )


def rejected_lines(log: DataFrame) -> DataFrame:
    """Return the malformed lines of all routed uploads, each with its `line_no` within the upload."""
    routed = log.where(CUSTOMER_FEED.matches() | ORDER_FEED.matches())
    malformed = (
        _with_line_kind(routed)
        .where(col("kind") == "bad")
        .select("line_id", "line_text")
    )
    # Drop the text before numbering lines to reduce the amount of data sorted.
    numbered = (
        ordered_groups(routed.drop("line_text"), UPLOAD_KEY, ["line_id"])
        .scan(line_no=row_number())
        .rows()
    )
    return numbered.join(malformed, "line_id").select(
        "line_id", *UPLOAD_KEY, "line_no", "line_text"
    )


def schema_drift(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report when each JSON path and type was first and last seen, flagging those added after a table's first load."""
    tagged = (df.withColumn("table_name", lit(name)) for name, df in raw_tables.items())
    documents = reduce(DataFrame.unionByName, tagged)
    first_loads = documents.groupBy("table_name").agg(
        F.min("loaded_at").alias("first_load")
    )
    return (
        count_paths(documents, "raw_data", "table_name", "loaded_at")
        # Safe to broadcast: one row per raw table.
        .join(broadcast(first_loads), "table_name")
        .withColumn("is_new", col("first_seen") > col("first_load"))
        .drop("first_load")
    )


def order_reconciliation(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Count documents per loaded order file and split its lines and revenue by whether they exist in the facts."""
    lines = materialize(order_lines(raw, keep_empty=True).drop(*_LINE_VALUE_COLUMNS))
    existing_keys = (
        prune_to_batch_ids(facts, lines, "order_id")
        .select(*LINE_KEY, lit(True).alias("stored"))
        .distinct()
    )
    is_line = col("line_no").isNotNull()
    is_matched = col("stored").isNotNull()
    amount = col("total_item_cost")
    return (
        lookup_join(lines, existing_keys, LINE_KEY)
        .withColumns(
            {
                "known_amount": when(is_matched, amount),
                "new_amount": when(~is_matched, amount),
            }
        )
        .groupBy("loaded_at", "file_name")
        .agg(
            count_if(~is_line | (col("line_no") == 0)).alias("documents"),
            count_if(~is_line).alias("empty_documents"),
            count_if(is_line).alias("lines_offered"),
            count_if(is_matched).alias("lines_known"),
            count_if(is_line & ~is_matched).alias("lines_new"),
            coalesce_zero(money_sum("known_amount")).alias("revenue_known"),
            coalesce_zero(money_sum("new_amount")).alias("revenue_new"),
        )
    )


def resend_conflicts(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return incoming lines skipped by the insert-only merge that differ from every stored line with the same key."""
    compare_columns = [*LINE_KEY, *_LINE_VALUE_COLUMNS]
    lines = materialize(order_lines(raw).select(*compare_columns, "loaded_at"))
    incoming_keys = lines.select(*LINE_KEY).distinct()
    candidates = prune_to_batch_ids(facts.drop("loaded_at"), lines, "order_id")
    existing = materialize(
        lookup_join(candidates, incoming_keys, LINE_KEY, "left_semi")
    )
    existing_totals = existing.groupBy(*LINE_KEY).agg(
        count("*").alias("stored_lines"), money_sum().alias("stored_total")
    )
    resent = lookup_join(lines, existing_totals, LINE_KEY, "inner")
    return lookup_join(
        resent,
        existing.select(*compare_columns).distinct(),
        compare_columns,
        "left_anti",
        null_safe=True,
    )


def _with_line_kind(log: DataFrame) -> DataFrame:
    return repartition_if_small(log).withColumn(
        "kind", with_optimizer_barrier(classify_line("line_text"))
    )
