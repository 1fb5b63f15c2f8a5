"""Forecast weekly unit sales for each item."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_values,
    sequence,
    signum,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.times import truncate_to_day
from tillhouse.models.common import ModelResult, linear_predictor
from tillhouse.operators.joins import drop_null_rows
from tillhouse.sources.scratch import materialize

HORIZON_WEEKS = 4

_AVERAGE_WINDOW_WEEKS = (2, 8, 26)
# Cap an item's largest week at about this multiple of its second largest, so a one-off spike isn't treated as demand.
_OUTLIER_CAP_FACTOR = 2
_REGULARIZATION = 1e-3


def forecast_weekly_demand(facts: DataFrame, cutoff: date) -> ModelResult:
    """Forecast `predicted_units` per item and week from the cutoff, alongside `last_week_units` and `actual_units`.

    A single regression across all items learns weights for an item's short, medium and long trailing averages. It is
    trained on rolling forecast origins: every earlier week whose full horizon falls before the cutoff.
    """
    items = _aggregate_weekly_units(facts, cutoff)
    first_week = items.agg(F.min("first_week")).first()[0] or 0
    forecast = linear_predictor(
        _trailing_averages(0, first_week), _fit_blend_weights(items, first_week)
    )
    week = col("week")
    predictions = items.withColumn(
        "week", explode(lit(list(range(HORIZON_WEEKS))))
    ).select(
        "item_name",
        date_add(lit(cutoff), week * 7).alias("week_start"),
        _units_in_week(lit(-1)).alias("last_week_units"),
        _units_in_week(week).alias("actual_units"),
        greatest(forecast, lit(0.0)).alias("predicted_units"),
    )
    forecasts_by_metric = {
        "squared_error": col("predicted_units"),
        "squared_error_of_last_week": col("last_week_units"),
        "squared_error_of_zero": lit(0),
    }
    errors = (
        F.sum((units - col("actual_units")) ** 2).alias(name)
        for name, units in forecasts_by_metric.items()
    )
    return ModelResult(predictions, predictions.agg(*errors).first().asDict())


def _aggregate_weekly_units(facts: DataFrame, cutoff: date) -> DataFrame:
    """Aggregate `units` per week for each item sold before the cutoff. Week 0 starts at the cutoff."""
    week = floor(datediff(truncate_to_day("order_date"), lit(cutoff)) / 7).cast("int")
    past_abs_units = collect_list(when(col("week") < 0, F.abs("units")))
    second_largest = coalesce_zero(get(sort_array(past_abs_units, asc=False), 1))
    return materialize(
        drop_null_rows(facts, ["item_name", "order_date", "qty"])
        .where(week < HORIZON_WEEKS)
        .groupBy("item_name", week.alias("week"))
        .agg(F.sum("qty").alias("units"))
        .groupBy("item_name")
        .agg(
            map_from_entries(collect_list(struct("week", "units"))).alias("units"),
            F.min("week").alias("first_week"),
            ((second_largest + 1.0) * _OUTLIER_CAP_FACTOR).alias("ceiling"),
        )
        .where(col("first_week") < 0)
    )


def _fit_blend_weights(items: DataFrame, first_week: int) -> list[float]:
    origin = col("origin")
    train_df = (
        items.where(col("first_week") < -HORIZON_WEEKS)
        .withColumn(
            "origin", explode(sequence(col("first_week") + 1, lit(-HORIZON_WEEKS)))
        )
        .select(
            array_to_vector(array(*_trailing_averages(origin, first_week))).alias(
                "features"
            ),
            _mean_units(origin, origin + HORIZON_WEEKS).alias("label"),
        )
    )
    if train_df.where(col("label") != 0).isEmpty():
        return [1 / len(_AVERAGE_WINDOW_WEEKS)] * len(_AVERAGE_WINDOW_WEEKS)
    return list(
        GeneralizedLinearRegression(fitIntercept=False, regParam=_REGULARIZATION)
        .fit(train_df)
        .coefficients
    )


def _trailing_averages(origin: Column | int, first_week: int) -> list[Column]:
    """Return mean weekly units for each window before `origin`, excluding weeks before the dataset's first sale."""
    origin = lit(origin)
    return [
        _mean_units(greatest(origin - window_weeks, lit(first_week)), origin)
        for window_weeks in _AVERAGE_WINDOW_WEEKS
    ]


def _mean_units(start: Column, stop: Column) -> Column:
    window_units = map_values(
        map_filter("units", lambda week, _: (week >= start) & (week < stop))
    )
    capped_units = transform(
        window_units, lambda units: signum(units) * least(F.abs(units), col("ceiling"))
    )
    return try_divide(
        aggregate(capped_units, lit(0.0), lambda total, units: total + units),
        stop - start,
    )


def _units_in_week(week: Column) -> Column:
    return coalesce_zero(try_element_at("units", week))
