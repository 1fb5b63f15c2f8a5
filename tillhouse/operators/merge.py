"""Key-based merge, upsert and deduplication, implemented as DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from tillhouse.operators.joins import lookup_join


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_columns: Sequence[str]
) -> DataFrame:
    """Return one row per key with the greatest `order_columns` values, compared in order with nulls lowest.

    Uses an aggregation rather than a window so that hot keys are reduced before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_columns)).alias("_best"))
        .select(*keys, "_best.*")
    )


def find_rows_to_insert(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, as for an insert-only merge.

    Source rows aren't deduplicated, and a key containing a null never matches.
    """
    return _anti_join(source, target, keys)


def keep_first_arrivals(
    source: DataFrame, keys: Sequence[str], arrival_column: str
) -> DataFrame:
    """Keep the rows with the earliest `arrival_column` per key, including duplicates, and all rows with a null in the key.

    Merging the result once is equivalent to merging each arrival in sequence.
    """
    first_arrivals = (
        source.groupBy(*keys)
        .agg(
            F.min(arrival_column).alias("_first"), F.max(arrival_column).alias("_last")
        )
        .where(col("_first") != col("_last"))
        .drop("_last")
    )
    is_first = col("_first").isNull() | (col(arrival_column) == col("_first"))
    return lookup_join(source, first_arrivals, keys).where(is_first).drop("_first")


def upsert(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the target with all rows for matching keys replaced by the source rows, and new keys inserted.

    Keys absent from the source are unchanged. Without `null_safe` a null key never matches, as in SQL's `MERGE`.
    """
    return _anti_join(target, source, keys, null_safe).unionByName(source)


def _anti_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Run a plain left anti join, which reuses any partitioning by the keys and lets AQE split skewed partitions."""
    right_keys = right_df.select(*(col(key).alias(f"_other_{key}") for key in keys))
    join_condition = " AND ".join(
        f"`{key}` {'<=>' if null_safe else '='} `_other_{key}`" for key in keys
    )
    return left_df.join(right_keys, expr(join_condition), "left_anti")


def match_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join the target and source, adding `match_kind`: `matched`, `source_only` or `target_only`.

    Each side must have one row per key.
    """
    flagged_target = target.withColumn("_in_target", lit(True))
    flagged_source = source.withColumn("_in_source", lit(True))
    match_kind = (
        when(col("_in_target").isNull(), "source_only")
        .when(col("_in_source").isNull(), "target_only")
        .otherwise("matched")
    )
    joined_df = flagged_target.join(flagged_source, list(keys), "full_outer")
    return joined_df.withColumn("match_kind", match_kind).drop(
        "_in_target", "_in_source"
    )
