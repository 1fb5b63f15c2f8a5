"""Machine learning queries. Each returns the scored rows and appends any model report to the reports table."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import demand, lifetime, matching, recommendations, segments
from tillhouse.models.common import ModelResult, get_report_dir, write_report
from tillhouse.queries.extract import read

log = logging.getLogger(__name__)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Predict each buyer's probability of ordering within 90 days of the cutoff, alongside the actual outcome."""
    return _log_report(
        "repeat purchases",
        lifetime.predict_repeat_purchase(read(spark, data_dir, "fact_orders"), cutoff),
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 4, 1)
) -> DataFrame:
    """Return each buyer's predicted and actual spend for the 90 days from the cutoff."""
    return _log_report(
        "customer value",
        lifetime.forecast_customer_value(read(spark, data_dir, "fact_orders"), cutoff),
    )


def customer_segments(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM)."""
    return _log_report(
        "customer segments",
        segments.segment_buyers(read(spark, data_dir, "fact_orders"), count),
    )


def item_recommendations(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 1),
    count: int = 10,
) -> DataFrame:
    """Recommend the top `count` items that each buyer had not purchased as of the cutoff."""
    return _log_report(
        "recommendations",
        recommendations.recommend(read(spark, data_dir, "fact_orders"), cutoff, count),
    )


def item_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 6, 2)
) -> DataFrame:
    """Return each item's predicted and actual units for the four weeks from the cutoff."""
    return _log_report(
        "item demand",
        demand.forecast_weekly_demand(read(spark, data_dir, "fact_orders"), cutoff),
    )


def fuzzy_customer_matching(
    spark: SparkSession, data_dir: str, min_score: float = matching.MIN_SCORE
) -> DataFrame:
    """Find probable duplicate accounts, with the match evidence and a score from 0 to 1."""
    return matching.find_probable_duplicates(
        read(spark, data_dir, "dim_customers"), min_score
    )


def _log_report(model_name: str, result: ModelResult) -> DataFrame:
    spark = result.rows.sparkSession
    write_report(spark, model_name, result.report)
    log.info("%s: %s, stored in %s", model_name, result.report, get_report_dir(spark))
    return result.rows
