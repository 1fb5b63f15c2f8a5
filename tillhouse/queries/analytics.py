"""Reports on sales, customers and items."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import catch_up
from tillhouse.plans.warehouse import CUSTOMER_DIMENSION, LAYERS
from tillhouse.queries.extract import read, create_scratch_warehouse
from tillhouse.reports import customers, estimates, history, items, sales


def sales_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored daily sales mart, sorted by date."""
    return sales.daily_sales_timeline(read(spark, data_dir, "daily_sales"))


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate to one row per order, flagging inconsistent or duplicate lines."""
    return sales.order_totals(_read_facts(spark, data_dir))


def lines_with_customer_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the customer version valid at order time (point-in-time join)."""
    return sales.lines_with_customer(
        _read_facts(spark, data_dir), _versions(spark, data_dir)
    )


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the daily sales and customer marts, breaking down the differences by day and cause."""
    return sales.mart_reconciliation(
        _read_facts(spark, data_dir), _versions(spark, data_dir)
    )


def late_order_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each day's published metrics were restated between runs."""
    return sales.restatements(_read_facts(spark, data_dir))


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily revenue with recent weeks to detect missing loads, duplicate loads and real spikes."""
    return sales.revenue_anomalies(_read_facts(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series of rolling and cumulative revenue, and new and returning buyers."""
    return sales.daily_trend(_read_facts(spark, data_dir))


def sales_rollup_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up orders, buyers and revenue by current city and country, with a grand total."""
    return sales.rollup_by_location(
        _read_facts(spark, data_dir), _versions(spark, data_dir)
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all SCD2 versions of each customer in order."""
    return history.list_versions(_versions(spark, data_dir))


def scd2_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose SCD2 history has gaps, overlaps, inconsistencies or a current row count other than one."""
    return CUSTOMER_DIMENSION.audit(_versions(spark, data_dir))


def dimension_diff_between_runs(
    spark: SparkSession,
    data_dir: str,
    before: datetime = datetime(2025, 4, 1, 6),
    after: datetime = datetime(2025, 7, 1, 6),
) -> DataFrame:
    """Return the net change per customer between two runs, for systems that replicate the dimension."""
    return history.net_changes(_versions(spark, data_dir), before, after)


def customers_by_city_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per city as of the start of each month."""
    return history.residents_by_month(_versions(spark, data_dir))


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer moves between cities."""
    return history.city_moves(_versions(spark, data_dir))


def top_customers_per_city(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` customers by lifetime spend in each city."""
    return customers.top_per_city(
        _read_facts(spark, data_dir), _versions(spark, data_dir), count
    )


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and cumulative spend for each monthly cohort of first-time buyers."""
    return customers.cohort_retention(_read_facts(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(_read_facts(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank buyers by spend and compute their cumulative share of revenue."""
    return customers.revenue_concentration(_read_facts(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that ever shared an email address and compute each cluster's total spend."""
    return customers.identity_clusters(
        _versions(spark, data_dir), _read_facts(spark, data_dir)
    )


def item_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units, orders, revenue and rank per item and month."""
    return items.monthly_sales(_read_facts(spark, data_dir))


def item_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each item's price intervals from the order lines."""
    return items.price_history(_read_facts(spark, data_dir))


def basket_pairs(spark: SparkSession, data_dir: str, min_baskets: int = 5) -> DataFrame:
    """Find item pairs that are bought together, with confidence and lift."""
    return items.item_pair_associations(_read_facts(spark, data_dir), min_baskets)


def frequent_item_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5, one_in: int = 2000
) -> DataFrame:
    """Mine frequent itemsets as candidates for product bundles."""
    return items.bundle_candidates(_read_facts(spark, data_dir), min_baskets, one_in)


def approx_orders_and_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and buyers per day, per month and overall from stored daily sketches."""
    return estimates.estimate_orders_and_buyers(
        catch_up.refresh_daily_sketches(
            create_scratch_warehouse(spark, data_dir, "fact_orders")
        )
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers over trailing 7-, 30- and 90-day windows for each day."""
    return estimates.estimate_rolling_buyers(
        _read_facts(spark, data_dir), spans=(7, 30, 90)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 order value per month."""
    return estimates.estimate_order_value_quantiles(
        _read_facts(spark, data_dir), percents=(50, 90, 99)
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the heavy hitters among the fact table's customer and item keys."""
    return estimates.find_heavy_hitters(
        _read_facts(spark, data_dir), ["customer_id", "item_name"], share
    )


def approx_silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each silver column with row, null and approximate distinct counts."""
    return estimates.profile_tables(
        {name: read(spark, data_dir, name) for name in LAYERS["silver"]}
    )


def _read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "fact_orders")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "dim_customers")
