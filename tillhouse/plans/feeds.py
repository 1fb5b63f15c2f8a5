"""Export warehouse tables as nested JSON feed documents, and transform customer feed records."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    inline,
    lit,
    lower,
    octet_length,
    raise_error,
    replace,
    rint,
    rtrim,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)

from tillhouse.functions import json_text
from tillhouse.functions.text import first_and_last_words
from tillhouse.functions.times import at, format_feed_timestamp
from tillhouse.operators.joins import drop_null_rows, lookup_join
from tillhouse.operators.partitioning import detect_hot_keys
from tillhouse.operators.sampling import sample_exact
from tillhouse.plans.records import customer_records
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION
from tillhouse.sources import files

_CUSTOMER_FEED_SCHEMA = "customer_id bigint, name string, email string, location struct<city: string, country: string>, updated_at string"
_ORDER_TOTALS_SCHEMA = "order_id bigint, customer_id bigint, order_date string, items array<struct<price: double, qty: bigint>>"
_ORDER_KEY = ("order_id", "customer_id", "order_date")
# The maximum size that fits in a JVM string for any characters. Larger documents might not be readable again.
MAX_DOCUMENT_BYTES = 1_000_000_000


def build_customer_documents(versions: DataFrame) -> DataFrame:
    """Serialize each current dimension row as a JSON `document`."""
    document = struct(
        "customer_id",
        "name",
        "email",
        struct("city", "country").alias("location"),
        format_feed_timestamp("start_date").alias("updated_at"),
    )
    return versions.where("is_current").select(to_json(document).alias("document"))


def build_order_documents(
    facts: DataFrame, max_bytes: int = MAX_DOCUMENT_BYTES
) -> DataFrame:
    """Build one JSON `document` per order id, customer and order time, with one item per fact row.

    An order is never split across documents. If its items exceed `max_bytes`, the job fails with an error identifying
    the order. Items of hot keys are pre-aggregated per partition and size-checked before one task concatenates them.
    """
    item = to_json(struct("item_name", "price", "qty")).alias("items")
    lines = facts.withColumn("order_date", format_feed_timestamp("order_date")).select(
        *_ORDER_KEY, item
    )
    concatenated_items = array_join(collect_list("items"), ",").alias("items")
    header = to_json(struct(*_ORDER_KEY), {"ignoreNullFields": "false"})

    def enforce_size_limit(size_bytes: Column) -> Column:
        error_message = concat(
            lit("the order "), header, lit(f" has over {max_bytes} bytes of items")
        )
        return when(size_bytes > max_bytes, raise_error(error_message)).otherwise(
            col("items")
        )

    is_hot_key = detect_hot_keys(lines, _ORDER_KEY)
    if is_hot_key is not None:
        partial_aggregates = (
            lines.where(is_hot_key)
            .groupBy(*_ORDER_KEY, spark_partition_id())
            .agg(concatenated_items)
        )
        size_bytes = F.sum(octet_length("items")).over(Window.partitionBy(*_ORDER_KEY))
        lines = lines.where(~is_hot_key).union(
            partial_aggregates.select(*_ORDER_KEY, enforce_size_limit(size_bytes))
        )
    items = enforce_size_limit(octet_length("items"))
    document = concat(rtrim(header, lit("}")), lit(',"items":['), items, lit("]}"))
    return (
        lines.groupBy(*_ORDER_KEY)
        .agg(concatenated_items)
        .select(document.alias("document"))
    )


def write_feed(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write documents to a new directory as UTF-8 JSON Lines, and read them back.

    Inside a landing directory, the loader routes them by the name of `output_dir`, such as `customers.json`.
    """
    documents.write.text(output_dir)
    return documents.sparkSession.read.text(
        files.literal(output_dir)
    ).withColumnRenamed("value", "document")


def describe_customer_feed(documents: DataFrame) -> DataFrame:
    """Return each exported customer `document` with its parsed fields."""
    return documents.select(
        inline(array(from_json("document", _CUSTOMER_FEED_SCHEMA))), "document"
    ).select(
        "customer_id",
        "name",
        "email",
        "location.city",
        "location.country",
        "updated_at",
        "document",
    )


def describe_order_feed(documents: DataFrame) -> DataFrame:
    """Return each exported order `document` with its header fields and control totals."""
    line_totals_cents = transform(
        "items", lambda item: rint(item["price"] * 100) * item["qty"]
    )
    return documents.select(
        inline(array(from_json("document", _ORDER_TOTALS_SCHEMA))), "document"
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        F.size("items").cast("long").alias("item_count"),
        _array_sum(col("items.qty"), "long").alias("units"),
        (_array_sum(line_totals_cents, "double") / 100).alias("order_total"),
        "document",
    )


def fill_missing_cities(
    raw: DataFrame, versions: DataFrame, run_time: datetime
) -> DataFrame:
    """Parse customer records and fill null cities from each customer's current dimension row.

    Filled records are flagged as `patched` and get `run_time` as their update time. All other fields in `raw_data`
    keep their values, and unpatched documents are preserved verbatim.
    """
    city_lookup = (
        CUSTOMER_DIMENSION.current(versions)
        .select("customer_id", "city")
        .toDF("wanted_id", "known_city")
    )
    records = customer_records(raw, keep_text=True)
    joined = lookup_join(
        records.withColumn("wanted_id", when(col("city").isNull(), col("customer_id"))),
        city_lookup,
        ["wanted_id"],
    )
    old_location = json_text.object_members(
        json_text.get_member("members", "'location'")
    )
    location = json_text.with_members(
        old_location, city="to_json(CAST(known_city AS VARIANT))"
    )
    document = json_text.with_members(
        "members", location=location, updated_at=f"""'"{run_time.isoformat(" ")}"'"""
    )
    patched_json = expr(
        json_text.bind(
            "members",
            json_text.object_members(json_text.tokenize("raw_data")),
            document,
        )
    )
    is_patched = col("known_city").isNotNull()
    updates = {
        "raw_data": patched_json,
        "city": col("known_city"),
        "updated_at": at(run_time),
    }
    return joined.withColumns(
        {
            "patched": is_patched,
            **{
                name: when(is_patched, value).otherwise(col(name))
                for name, value in updates.items()
            },
        }
    ).select(*records.columns, "patched")


def detect_customer_changes(records: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the customer records that differ from the current dimension row, classified by `change_kind`.

    The kind is `new` if there is no current row, `changed` if a tracked attribute differs, and `untracked` otherwise.
    """
    current = CUSTOMER_DIMENSION.current(versions).select(
        "customer_id", struct(*CUSTOMER_DIMENSION.attributes).alias("stored")
    )

    def has_changed(attributes: tuple[str, ...]) -> Column:
        return struct(*attributes) != struct(*(f"stored.{name}" for name in attributes))

    change_kind = (
        when(col("stored").isNull(), "new")
        .when(has_changed(CUSTOMER_DIMENSION.tracked), "changed")
        .when(has_changed(CUSTOMER_DIMENSION.attributes), "untracked")
    )
    classified = lookup_join(records, current, ["customer_id"]).select(
        change_kind.alias("change_kind"), *records.columns
    )
    return drop_null_rows(classified, ["change_kind"])


def sample_customers(versions: DataFrame, size: int, seed: int) -> DataFrame:
    """Return a deterministic sample of current customers, without replacement."""
    return sample_exact(
        CUSTOMER_DIMENSION.current(versions).drop("start_date"),
        "customer_id",
        size,
        seed,
    )


def derive_contact_fields(versions: DataFrame, domain: str) -> DataFrame:
    """Derive a display name and an email alias from the first and last words of each current customer's name."""
    local_part = replace(lower("display_name"), lit(" "), lit("."))
    return (
        drop_null_rows(versions, ["customer_id"])
        .where("is_current")
        .select("customer_id", "name")
        .distinct()
        .withColumn("display_name", array_join(first_and_last_words("name"), " "))
        .withColumn(
            "address",
            concat(local_part, col("customer_id").cast("string"), lit(f"@{domain}")),
        )
    )


def _array_sum(values: Column, data_type: str) -> Column:
    typed_null = lit(None).cast(data_type)
    return aggregate(
        values, typed_null, lambda acc, value: coalesce(acc + value, acc, value)
    )
