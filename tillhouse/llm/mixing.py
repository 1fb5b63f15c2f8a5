"""Mix sources to target weights by upsampling or downsampling their documents. No Python runs on the executors.

Document sizes are summed per source, and each source's sampling rate is its target divided by its size. A document is
emitted floor(rate) times, plus once more with probability equal to the fractional part. The sources table stays in
Spark and is materialized, so Spark knows its size, broadcasts it only if it is small, and otherwise splits skewed
sources in the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    try_divide,
    when,
)

from tillhouse.llm.support.columns import (
    named,
    deterministic_uniform,
    unique_column_name,
)
from tillhouse.operators.ordered import number_rows
from tillhouse.sources.scratch import materialize

_RATE_COLUMNS = ("source_size", "target", "rate")


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum document sizes per `source` as `source_size`. Null sources form one group, and null sizes count as 0."""
    doc_sizes = docs.select(
        named(source_column).alias("source"), coalesce(size, lit(0)).alias("size")
    )
    return materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )


def with_round_robin_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add a `weight` column by assigning `weights` round-robin to sources in code point order, nulls last."""
    numbered = number_rows(sources, [asc_nulls_last("source")], "place")
    weight_index = ((col("place") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index]
    ).drop("place")


def compute_sampling_rates(
    sources: DataFrame, budget_share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Add `target` and `rate` columns to a DataFrame of `source`, `source_size` and `weight`.

    A budget of `budget_share` times the total size is allocated by weight. Each target is capped at `max_rate` times
    its source's size, and the excess is redistributed until no target exceeds its cap. If every source is capped, the
    mix falls short of the budget. A source with zero size or without a positive weight gets a target and rate of 0.
    """
    sources = materialize(
        sources.withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    max_target = col("source_size") * float(max_rate)
    # Size allocated per unit of weight. It increases with every iteration that caps more sources.
    size_per_weight = 0.0
    while True:
        is_capped = col("weight") * size_per_weight >= max_target
        remaining_budget = F.sum("source_size") * float(budget_share) - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        new_size_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if new_size_per_weight is None or new_size_per_weight <= size_per_weight:
            break
        size_per_weight = new_size_per_weight
    target = least(max_target, col("weight") * size_per_weight)
    rate = coalesce(try_divide(target, "source_size"), lit(0.0))
    return sources.withColumns(
        {"target": target, "rate": least(rate, lit(float(max_rate)))}
    )


def with_rates(
    docs: DataFrame, rates: DataFrame, source_column: str = "source"
) -> DataFrame:
    """Add the source's `source_size`, `target` and `rate` to each row, overwriting any columns with those names."""
    rates_col = unique_column_name(docs, "plan")
    new_columns = {name: col(rates_col)[name] for name in _RATE_COLUMNS}
    return (
        _join_rates(docs, rates, source_column, rates_col)
        .withColumns(new_columns)
        .drop(rates_col)
    )


def mix(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 1,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Resample each row at its source's sampling rate, leaving all columns unchanged.

    The random draw depends only on the seed and the id, so reruns are deterministic and rows with the same id
    (including null) get the same draw. Text is ignored, so null and empty texts are sampled like any other. Null is a
    valid source, and sources without a rate are dropped. Empty input returns an empty result.
    """
    rates_col = unique_column_name(docs, "plan")
    copy_col = unique_column_name(docs, "copy")
    rate = col(rates_col)["rate"]
    has_extra_copy = deterministic_uniform(
        lit(seed), named(id_column), lit("mix")
    ) < rate - floor(rate)
    copies = array_repeat(
        lit(True), floor(rate).cast("int") + has_extra_copy.cast("int")
    )
    return (
        _join_rates(docs, rates, source_column, rates_col)
        .withColumn(copy_col, explode(copies))
        .drop(rates_col, copy_col)
    )


def _join_rates(
    docs: DataFrame, rates: DataFrame, source_column: str, rates_col: str
) -> DataFrame:
    rate_lookup = rates.select(struct("source", *_RATE_COLUMNS).alias(rates_col))
    return docs.join(
        rate_lookup, named(source_column).eqNullSafe(col(rates_col)["source"]), "left"
    )
