"""Ingest files from the landing folder into the raw (bronze) tables."""

from datetime import datetime
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, btrim, col, count_if, inline, lit, when

from tillhouse import schemas
from tillhouse.functions.times import at
from tillhouse.operators.documents import is_json
from tillhouse.operators.partitioning import with_optimizer_barrier
from tillhouse.plans.records import customer_failures, order_failures
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    Feed,
    LandingFolder,
    Upload,
)
from tillhouse.sources.scratch import computed_once
from tillhouse.sources.table import WriteAudit

_FAILURE_FINDERS = {CUSTOMER_FEED: customer_failures, ORDER_FEED: order_failures}
_OUTCOMES_NAME = "receipt"


def classify_line(text_column: str) -> Column:
    """Classify a line as `good` (valid JSON), `blank` or `bad`. Only `good` lines are loaded."""
    is_blank = btrim(text_column, lit(" \t")) == ""
    return when(is_json(text_column), "good").when(is_blank, "blank").otherwise("bad")


def ingest_feed(
    warehouse: Warehouse, folder: LandingFolder, feed: Feed, run_time: datetime
) -> None:
    """Append well-formed documents from the feed's new uploads, skipping unreadable files without failing.

    Each upload's outcome is committed atomically with its rows, so it is loaded exactly once despite failures.
    Outcomes of older files that are still present are carried forward, so the next run only needs the latest list.
    """
    table = warehouse.tables[feed.table_name]
    listed_uploads = set(folder.uploads(feed))
    history = (
        table.receipts(_OUTCOMES_NAME, schemas.UPLOAD_OUTCOMES)
        .select(*schemas.UPLOAD_OUTCOMES.names)
        .toArrow()
    )
    processed_uploads = list(zip(*history.select(Upload._fields).to_pydict().values()))
    if not (new_uploads := sorted(listed_uploads.difference(processed_uploads))):
        return
    retained_outcomes = history.filter(
        pa.array([upload in listed_uploads for upload in processed_uploads], pa.bool_())
    )
    try:
        with computed_once(
            folder.texts(new_uploads).withColumn(
                "kind", with_optimizer_barrier(classify_line("raw_data"))
            )
        ) as raw_df:
            outcomes = raw_df.groupBy(*Upload._fields).agg(
                at(run_time).alias("run_at"),
                bool_or("unreadable").alias("unreadable"),
                count_if(col("kind") == "good").alias("loaded_lines"),
                count_if(col("kind") == "bad").alias("skipped_lines"),
            )
            outcomes = outcomes.union(
                warehouse.spark.createDataFrame(
                    retained_outcomes, schemas.UPLOAD_OUTCOMES
                )
            )
            valid_df = raw_df.where(col("kind") == "good").select(
                "raw_data", col("path").alias("file_name")
            )
            table.append(
                valid_df,
                run_time,
                receipt=WriteAudit(
                    _OUTCOMES_NAME, outcomes.coalesce(1), supersedes=True
                ),
            )
    except Exception:
        # A listed file may have been removed, so invalidate the cached listing before any retry.
        folder.forget_listing()
        raise


def ingest(
    warehouse: Warehouse, landing_path: str, run_time: datetime, multiline: bool = False
) -> None:
    """Ingest both feeds. Set `multiline` to allow documents that span lines, such as pretty-printed JSON."""
    folder = LandingFolder(warehouse.spark, landing_path, multiline)
    run_in_parallel(
        warehouse.spark,
        *(partial(ingest_feed, warehouse, folder, feed, run_time) for feed in FEEDS),
    )


def read_upload_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return each run's outcome for each new upload. Files ingested by both feeds in one run are listed once."""
    tables = (warehouse.tables[feed.table_name] for feed in FEEDS)
    audit_dfs = (
        table.receipts(_OUTCOMES_NAME, schemas.UPLOAD_OUTCOMES, superseded=True)
        for table in tables
    )
    outcomes = (
        reduce(DataFrame.union, audit_dfs)
        .select(*schemas.UPLOAD_OUTCOMES.names)
        .distinct()
    )
    return outcomes.select(
        "run_at",
        col("path").alias("file_name"),
        "unreadable",
        "loaded_lines",
        "skipped_lines",
    )


def read_raw_documents(warehouse: Warehouse) -> DataFrame:
    """Return the union of both raw tables, with each row's table name in `target_table`."""
    table_names = (feed.table_name for feed in FEEDS)
    tagged_dfs = (
        warehouse.tables[name].read().withColumn("target_table", lit(name))
        for name in table_names
    )
    return reduce(DataFrame.union, tagged_dfs)


def quarantine_unconvertible(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Copy the raw rows that would fail a strict load to a quarantine table, and return one row per invalid value."""
    invalid_df = _FAILURE_FINDERS[feed](warehouse.tables[feed.table_name].read())
    return (
        warehouse.quarantine(feed.table_name, invalid_df)
        .select(
            lit(feed.table_name).alias("table_name"),
            "file_name",
            "loaded_at",
            inline("failures"),
        )
        .select(
            "table_name", "file_name", "loaded_at", "field_name", "line_no", "bad_value"
        )
    )
