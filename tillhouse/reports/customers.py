"""Customer value reports: rankings, cohorts, RFM scores and identity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    call_function,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.functions.text import normalize_email
from tillhouse.functions.times import truncate_to_day, truncate_to_month, month_offset
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import drop_null_rows, lookup_join
from tillhouse.operators.ordered import ordered_groups, row_number, running_sum
from tillhouse.plans.gold import customer_totals
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION
from tillhouse.sources.scratch import materialize

_SCORE_BANDS = 5


def top_per_city(facts: DataFrame, versions: DataFrame, count: int) -> DataFrame:
    """Return the top `count` customers by lifetime spend in each current city.

    Spark also applies the limit in each task before the shuffle, so a skewed city shuffles only its top rows.
    """
    rank_window = Window.partitionBy("country", "city").orderBy(
        desc("total_spent"), "customer_id"
    )
    return (
        drop_null_rows(_spend_per_customer(facts), ["total_spent"])
        .join(CUSTOMER_DIMENSION.current(versions), "customer_id")
        .withColumn("place", F.row_number().over(rank_window))
        .where(col("place") <= count)
        .select("country", "city", "place", "customer_id", "name", "total_spent")
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute retention and cumulative spend per customer, by first-order month and month offset."""
    # The first aggregation leaves at most one row per customer and month, which bounds the window partition size.
    activity = materialize(
        drop_null_rows(facts, ["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(money_sum().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", "month")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
    )
    last_month = activity.agg(F.max("month")).scalar()
    month_spine = (
        activity.where(col("month") == col("cohort_month"))
        .select(
            "cohort_month",
            col("active_customers").alias("cohort_size"),
            last_month.alias("last_month"),
        )
        .withColumn(
            "month_no",
            explode(sequence(lit(0), month_offset("cohort_month", "last_month"))),
        )
        .withColumn("month", add_months("cohort_month", col("month_no")))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_no")
    active_count = coalesce_zero("active_customers")
    revenue = coalesce_zero("revenue")
    cohort_size = col("cohort_size")
    return month_spine.join(activity, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month_no",
        "cohort_size",
        active_count.alias("active_customers"),
        (active_count / cohort_size).alias("retention"),
        revenue.alias("revenue"),
        (money_sum(revenue, over=cumulative_window) / cohort_size).alias(
            "value_per_customer"
        ),
    )


def rfm_measures(facts: DataFrame) -> DataFrame:
    """Compute each buyer's `recency_days` (relative to the latest order overall), `total_orders` and `total_spent`."""
    buyers = materialize(
        drop_null_rows(facts, ["customer_id", "order_date"])
        .groupBy("customer_id")
        .agg(
            F.max(truncate_to_day("order_date")).alias("last_day"),
            count_distinct("order_id").alias("total_orders"),
            coalesce_zero(money_sum()).alias("total_spent"),
        )
    )
    recency = datediff(lit(buyers.agg(F.max("last_day")).first()[0]), "last_day")
    return buyers.select(
        "customer_id", recency.alias("recency_days"), "total_orders", "total_spent"
    )


def rfm_scores(facts: DataFrame) -> DataFrame:
    """Return the RFM measures with a quintile score (1 to 5) for each, based on the share of buyers ranked strictly lower.

    Only distinct values are ranked, to find the exact threshold for each score.
    """
    measures = rfm_measures(facts)
    rank_exprs = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("total_orders"),
        "spend_score": col("total_spent"),
    }
    histogram = (
        measures.select(
            *(expr.cast("double").alias(name) for name, expr in rank_exprs.items())
        )
        .unpivot([], list(rank_exprs), "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    count_below = col("up_to") - col("count")
    bucket = call_function(
        "div", count_below * _SCORE_BANDS, lit(max(measures.count(), 1))
    )
    thresholds = (
        ordered_groups(histogram, ["name"], ["merit"])
        .scan(up_to=running_sum(col("count")))
        .rows()
        .groupBy("name", (bucket + 1).alias("score"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        candidate_scores = [
            when(rank_exprs[name] >= row.merit, row.score)
            for row in thresholds
            if row.name == name
        ]
        return array_max(array(*candidate_scores)).cast("int")

    return measures.withColumns({name: build_score_column(name) for name in rank_exprs})


def revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank buyers with positive spend in descending order, with cumulative spend and its share of the total."""
    buyers = materialize(_spend_per_customer(facts).where(col("total_spent") > 0))
    total = buyers.agg(money_sum("total_spent")).scalar()
    running_total = col("running_spent").cast("double")
    return (
        ordered_groups(buyers, [], [desc("total_spent"), "customer_id"])
        .scan(
            place=row_number(),
            running_spent=running_sum(col("total_spent").cast("decimal(38,2)")),
        )
        .rows()
        .select(
            "customer_id",
            "place",
            "total_spent",
            running_total,
            (running_total / total).alias("running_share"),
        )
    )


def identity_clusters(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign each customer to a cluster of accounts linked by shared email addresses, with its size and spend."""
    accounts = drop_null_rows(versions, ["customer_id"])
    account_emails = drop_null_rows(
        accounts.select("customer_id", normalize_email("email").alias("address")),
        ["address"],
    )
    # Link each account to the lowest customer ID sharing its address, which connects them without all pairwise edges.
    shared_emails = (
        account_emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .where(col("first_user") != col("last_user"))
    )
    components = connected_components(
        lookup_join(account_emails, shared_emails, ["address"], "inner"),
        "customer_id",
        "first_user",
    )
    members = materialize(
        accounts.select("customer_id")
        .distinct()
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(_spend_per_customer(facts), "customer_id", "left")
        .select(
            "customer_id",
            coalesce("root", "customer_id").alias("cluster_id"),
            "total_spent",
        )
    )
    clusters = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        coalesce_zero(money_sum("total_spent")).alias("cluster_spent"),
    )
    return lookup_join(members.drop("total_spent"), clusters, ["cluster_id"])


def _spend_per_customer(facts: DataFrame) -> DataFrame:
    return customer_totals(facts).select("customer_id", "total_spent")
