"""Historical reports on the SCD Type 2 customer dimension."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    make_ym_interval,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.times import at, truncate_to_month
from tillhouse.operators.joins import drop_null_rows
from tillhouse.operators.ordered import number_rows, ordered_groups, previous_row
from tillhouse.operators.scd2 import valid_at


def list_versions(versions: DataFrame) -> DataFrame:
    """Return all customer versions with their sort order (nulls last) in `position`."""
    sort_order = [
        asc_nulls_last(name)
        for name in ("customer_id", "start_date", "is_current", "end_date", "city")
    ]
    history = versions.select(
        "customer_id", "city", "is_current", "start_date", "end_date"
    )
    return number_rows(history, sort_order, "position")


def net_changes(
    versions: DataFrame, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Compare two points in time and return the customers added, removed, or with a different email or city."""
    state = struct("start_date", struct("email", "city").alias("tracked"))
    valid_at_start = valid_at(at(start_time))
    valid_at_end = valid_at(at(end_time))
    old, new = col("old"), col("new")
    return (
        drop_null_rows(versions, ["customer_id"])
        .where(valid_at_start | valid_at_end)
        .groupBy("customer_id")
        .agg(
            F.max(when(valid_at_start, state))["tracked"].alias("old"),
            F.max(when(valid_at_end, state))["tracked"].alias("new"),
        )
        .where(~old.eqNullSafe(new))
        .select(
            "customer_id",
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            *(
                col(side)[name].alias(f"{side}_{name}")
                for side in ("old", "new")
                for name in ("email", "city")
            ),
        )
    )


def residents_by_month(versions: DataFrame) -> DataFrame:
    """Count customers per city as of midnight at the start of each month in the history."""
    first_month, last_month = versions.agg(
        *(
            add_months(agg_fn(truncate_to_month("start_date")), 1)
            for agg_fn in (F.min, F.max)
        )
    ).first()
    intervals = drop_null_rows(versions, ["customer_id"]).withColumns(
        {
            "first": greatest(_ceil_to_month("start_date"), lit(first_month)),
            "last": least(add_months(_ceil_to_month("end_date"), -1), lit(last_month)),
        }
    )
    # Keep one candidate per month range, so array size is bounded by the date range rather than the version count.
    histories = (
        intervals.where(col("first") <= col("last"))
        .groupBy("customer_id", "first", "last")
        .agg(F.max(struct("start_date", "city", "country")).alias("home"))
        .groupBy("customer_id")
        .agg(
            sort_array(collect_list(struct("home", "first", "last")), asc=False).alias(
                "best_first"
            ),
            sequence(
                F.min("first"), F.max("last"), make_ym_interval(months=lit(1))
            ).alias("snapshots"),
        )
    )
    active_intervals = F.filter(
        "best_first", lambda x: col("snapshot_date").between(x["first"], x["last"])
    )
    return (
        histories.select(explode("snapshots").alias("snapshot_date"), "best_first")
        .select("snapshot_date", explode(F.slice(active_intervals, 1, 1)).alias("span"))
        .groupBy("snapshot_date", "span.home.country", "span.home.city")
        .agg(count("*").alias("customers"))
    )


def city_moves(versions: DataFrame) -> DataFrame:
    """Return the move count, distinct customers, and first and last move times per origin and destination city."""
    locations = drop_null_rows(versions, ["customer_id", "city"]).select(
        "customer_id", "start_date", "is_current", "city"
    )
    return (
        ordered_groups(locations, ["customer_id"], ["start_date", "is_current", "city"])
        .scan(previous=previous_row("city"))
        .rows()
        .where(col("previous.city") != col("city"))
        .groupBy(col("previous.city").alias("from_city"), col("city").alias("to_city"))
        .agg(
            count("*").alias("moves"),
            count_distinct("customer_id").alias("customers"),
            F.min("start_date").alias("first_move"),
            F.max("start_date").alias("last_move"),
        )
    )


def _ceil_to_month(column: str) -> Column:
    """Return the earliest month start at or after a timestamp."""
    month = truncate_to_month(column)
    return when(month.cast("timestamp_ntz") == col(column), month).otherwise(
        add_months(month, 1)
    )
