"""Forecast customer lifetime metrics: repeat purchase probability and future spend.

Both models train on a snapshot taken one horizon before the cutoff, so features and labels both predate the cutoff.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    ceil,
    col,
    count,
    count_if,
    datediff,
    exp,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    rint,
    struct,
    try_divide,
    var_pop,
    when,
)

from tillhouse.functions.money import money_sum, coalesce_zero
from tillhouse.functions.times import truncate_to_day
from tillhouse.models.common import ModelResult, linear_predictor
from tillhouse.operators.joins import drop_null_rows
from tillhouse.session import run_in_parallel
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 90

# Smoothing term added to a customer's tenure, so a single recent order doesn't imply a high spend rate.
_PRIOR_DAYS = 60
# Cap a buyer's highest daily spend at this multiple of a typical day, so a one-off spike isn't treated as recurring.
_OUTLIER_CAP_FACTOR = 10
_REGULARIZATION = 1e-4
_PROPENSITY_BANDS = 10
_FACTOR_STEP = 0.01
_MAX_FACTOR = 5


@dataclass(frozen=True)
class _BuyerFeatures:
    """Buyer snapshots: `past` (one horizon before the cutoff) for training, `present` (at the cutoff) for scoring."""

    past: DataFrame
    present: DataFrame


def predict_repeat_purchase(facts: DataFrame, cutoff: date) -> ModelResult:
    """Predict each existing buyer's `probability` of ordering within the horizon, with the `ordered_again` label."""
    snapshots = _build_buyer_features(facts, cutoff)
    predictions = snapshots.present.withColumn(
        "probability", _fit_propensity(snapshots.past)
    )
    label = col("ordered_again").cast("double")
    errors = predictions.agg(
        avg((col("probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("squared_error_of_constant"),
    )

    def compute_roc_auc(score: Column) -> float:
        eval_df = predictions.select(
            score.cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator().evaluate(eval_df)

    metrics = errors.first().asDict()
    if metrics["squared_error_of_constant"]:
        metrics["roc_area"], metrics["roc_area_of_recency"] = run_in_parallel(
            facts.sparkSession,
            lambda: compute_roc_auc(col("probability")),
            lambda: compute_roc_auc(-col("recency")),
        )
    return ModelResult(
        predictions.select("customer_id", "ordered_again", "probability"), metrics
    )


def forecast_customer_value(facts: DataFrame, cutoff: date) -> ModelResult:
    """Forecast each existing buyer's `predicted_spend` over the horizon, alongside `previous_spend` and `actual_spend`.

    The forecast is the buyer's baseline spend per horizon multiplied by the factor for their propensity band. It
    targets the median, which minimises absolute error, so most low-propensity buyers get 0.
    """
    snapshots = _build_buyer_features(facts, cutoff)
    band = least(
        floor(_fit_propensity(snapshots.past) * _PROPENSITY_BANDS),
        lit(_PROPENSITY_BANDS - 1),
    )
    baseline_spend = _estimate_baseline_spend(snapshots.past)
    factors = lit(_fit_band_factors(snapshots.past, band, baseline_spend))
    predictions = snapshots.present.select(
        "customer_id",
        "previous_spend",
        "actual_spend",
        (baseline_spend * factors[band]).alias("predicted_spend"),
    )
    forecasts_by_metric = {
        "absolute_error": col("predicted_spend"),
        "absolute_error_of_previous": col("previous_spend"),
        "absolute_error_of_zero": lit(0),
    }
    errors = (
        avg(F.abs(forecast - col("actual_spend"))).alias(name)
        for name, forecast in forecasts_by_metric.items()
    )
    return ModelResult(predictions, predictions.agg(*errors).first().asDict())


def _build_buyer_features(facts: DataFrame, cutoff: date) -> _BuyerFeatures:
    """Build both snapshots in one pass. Pre-aggregating to one row per customer and day limits skew from hot keys."""
    train_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    buyers = materialize(
        drop_null_rows(facts, ["customer_id", "order_date"])
        .groupBy("customer_id", truncate_to_day("order_date").alias("day"))
        .agg(money_sum().alias("spend"))
        .groupBy("customer_id")
        .agg(
            array(
                _aggregate_features_and_labels(train_cutoff),
                _aggregate_features_and_labels(cutoff),
            ).alias("views")
        )
        .select("customer_id", inline("views"))
        .where(col("visits") > 0)
    )
    return _BuyerFeatures(
        buyers.where(col("seen_from") == train_cutoff),
        buyers.where(col("seen_from") == cutoff),
    )


def _aggregate_features_and_labels(as_of_date: date) -> Column:
    """Aggregate a buyer's daily rows into features before `as_of_date` and labels over the horizon starting on it."""
    days_ago = datediff(lit(as_of_date), "day")
    is_past = days_ago > 0
    is_recent = days_ago.between(1, HORIZON_DAYS)
    is_in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)

    def sum_spend_if(condition: Column) -> Column:
        return coalesce_zero(money_sum(when(condition, col("spend"))))

    return struct(
        lit(as_of_date).alias("seen_from"),
        F.min(when(is_past, days_ago)).alias("recency"),
        F.max(days_ago).alias("tenure"),
        count_if(is_past).alias("visits"),
        count_if(is_recent).alias("recent_visits"),
        count_if(days_ago.between(1, 2 * HORIZON_DAYS)).alias("fairly_recent_visits"),
        sum_spend_if(is_past).alias("lifetime_spend"),
        coalesce_zero(F.max(when(is_past, col("spend")))).alias("biggest_day"),
        sum_spend_if(is_recent).alias("previous_spend"),
        sum_spend_if(is_in_horizon).alias("actual_spend"),
        bool_or(is_in_horizon).alias("ordered_again"),
    )


def _estimate_baseline_spend(train_df: DataFrame) -> Column:
    """Estimate a buyer's spend per horizon, capping their highest daily spend relative to a typical day.

    A typical day is the greater of the mean of their other order days and the geometric mean of buyers' peak days.
    """
    peak_spend = col("biggest_day")
    typical_peak_spend = train_df.agg(
        ceil(exp(avg(log(when(peak_spend > 0, peak_spend)))))
    ).first()[0]
    non_peak_spend = col("lifetime_spend") - peak_spend
    typical_daily_spend = greatest(
        try_divide(non_peak_spend, col("visits") - 1), lit(typical_peak_spend)
    )
    capped_lifetime_spend = non_peak_spend + least(
        peak_spend, typical_daily_spend * _OUTLIER_CAP_FACTOR
    )
    return (
        greatest(capped_lifetime_spend, lit(0.0))
        * HORIZON_DAYS
        / (col("tenure") + _PRIOR_DAYS)
    )


def _fit_propensity(train_df: DataFrame) -> Column:
    """Fit a logistic regression on recency, tenure and frequency, and return the repeat purchase probability."""
    buyer_count, repeat_buyer_count = train_df.agg(
        count("*"), count_if("ordered_again")
    ).first()
    if repeat_buyer_count in (0, buyer_count):
        return lit((repeat_buyer_count + 1) / (buyer_count + 2))
    recency = col("recency")
    tenure = col("tenure")
    missed_visits = recency * col("visits") / (tenure - recency + HORIZON_DAYS)
    count_columns = (
        "recency",
        "tenure",
        "visits",
        "recent_visits",
        "fairly_recent_visits",
    )
    features = [*map(log1p, count_columns), log1p(missed_visits), recency / tenure]
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("ordered_again").cast("double").alias("label"),
    )
    # Iteratively reweighted least squares (IRLS) converges in a few passes, whereas gradient methods take dozens.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_REGULARIZATION, tol=1e-3
    ).fit(examples)
    return 1 / (
        1 + exp(-linear_predictor(features, model.coefficients, model.intercept))
    )


def _fit_band_factors(
    train_df: DataFrame, band: Column, baseline_spend: Column
) -> list[float]:
    """Fit each band's factor as the weighted median of actual / baseline spend, which minimises absolute error."""
    ratio = least(
        greatest(col("actual_spend") / baseline_spend, lit(0)), lit(_MAX_FACTOR)
    )
    band_window = Window.partitionBy("band")
    medians = (
        train_df.where(baseline_spend > 0)
        .groupBy(
            band.alias("band"),
            (rint(ratio / _FACTOR_STEP) * _FACTOR_STEP).alias("factor"),
        )
        .agg(F.sum(baseline_spend).alias("weight"))
        .withColumn(
            "share",
            F.sum("weight").over(band_window.orderBy("factor"))
            / F.sum("weight").over(band_window),
        )
        .where(col("share") >= 0.5)
        .groupBy("band")
        .agg(F.min("factor"))
    )
    factor_by_band = dict(medians.collect())
    factors = [factor_by_band.get(0, 0.0)]
    for band_index in range(1, _PROPENSITY_BANDS):
        factors.append(factor_by_band.get(band_index, factors[-1]))
    return factors
