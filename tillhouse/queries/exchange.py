"""Feeds and extracts for downstream systems."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.plans import feeds
from tillhouse.plans.records import customer_records
from tillhouse.queries.extract import BACKLOG_RUN_TIME, read
from tillhouse.sources.scratch import create_scratch_folder


def export_customer_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export current customers as nested JSON Lines, then read back each line with its field values."""
    documents = feeds.build_customer_documents(read(spark, data_dir, "dim_customers"))
    return feeds.describe_customer_feed(
        feeds.write_feed(documents, f"{create_scratch_folder(spark)}/customers.json")
    )


def export_order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one nested JSON line per order, then read back each line with its control totals."""
    documents = feeds.build_order_documents(read(spark, data_dir, "fact_orders"))
    return feeds.describe_order_feed(
        feeds.write_feed(documents, f"{create_scratch_folder(spark)}/orders.json")
    )


def patch_customer_documents(
    spark: SparkSession, data_dir: str, run_time: datetime = BACKLOG_RUN_TIME
) -> DataFrame:
    """Return the raw customer documents with missing cities filled in from the dimension."""
    raw = read(spark, data_dir, "customers_raw")
    versions = read(spark, data_dir, "dim_customers")
    return feeds.fill_missing_cities(raw, versions, run_time).select(
        "customer_id",
        "city",
        "country",
        "updated_at",
        "patched",
        col("raw_data").alias("document"),
    )


def build_change_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new and changed customer records from the feed, excluding unchanged resends."""
    records = customer_records(read(spark, data_dir, "customers_raw").drop("file_name"))
    return feeds.detect_customer_changes(
        records, read(spark, data_dir, "dim_customers")
    )


def sample_customers(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Sample current customers deterministically for a given seed."""
    return feeds.sample_customers(read(spark, data_dir, "dim_customers"), size, seed)


def compose_contact_fields(
    spark: SparkSession, data_dir: str, domain: str = "mail.example"
) -> DataFrame:
    """Derive a display name and a lowercase email alias for each current customer."""
    return feeds.derive_contact_fields(read(spark, data_dir, "dim_customers"), domain)
