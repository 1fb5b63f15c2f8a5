"""Joins for skewed keys and for inputs of very different sizes."""

from collections.abc import Sequence
from itertools import pairwise
from statistics import median_low

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, log2, signum

from tillhouse.operators.partitioning import estimate_size_bytes, detect_hot_keys
from tillhouse.sources.scratch import materialize

# Up to this many range predicates are cheap to evaluate, against both file statistics and individual rows.
MAX_ID_RANGES = 32

_BINS_PER_DOUBLING = 32
_SMALL_ID_SET_BYTES = 1024 * 1024


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with at most one row per key. Nulls match only if `null_safe`.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same keys, before or after, would prevent that.
    Joining on expressions of the keys, instead of the bare columns, gives the join its own shuffles.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    right_df = (
        lookup_df if null_safe else drop_null_rows(lookup_df, keys)
    ).withColumnsRenamed(aliases)
    equality_template = (
        "`{0}` <=> `{1}`"
        if null_safe
        else "greatest(`{0}`, `{0}`) = greatest(`{1}`, `{1}`)"
    )
    join_condition = expr(
        " AND ".join(equality_template.format(*pair) for pair in aliases.items())
    )
    return df.join(right_df, join_condition, how).drop(*aliases.values())


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a `lookup_join` without shuffling hot-key rows. Intended for a very large lookup table that is cheap to scan.

    Hot-key rows use a broadcast join against their matching lookup rows: one per hot key, at most 2,000 in total.
    """
    is_hot = detect_hot_keys(df, keys)
    if is_hot is None:
        return lookup_join(df, lookup_df, keys, how)
    hot_lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(df.schema[key].dataType) for key in keys}
    ).where(is_hot)
    hot_joined_df = lookup_join(df.where(is_hot), broadcast(hot_lookup_df), keys, how)
    return hot_joined_df.unionByName(
        lookup_join(df.where(~is_hot), lookup_df, keys, how)
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of the columns. Unlike `dropna`, the filter is pushed down to the Parquet scan."""
    return df.where(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def compute_id_ranges(
    ids: DataFrame, max_ranges: int = MAX_ID_RANGES
) -> list[tuple[int, int]]:
    """Return at most `max_ranges` sorted ranges that cover an integer column, excluding the widest gaps.

    Ids are aggregated into a few thousand log-scale bins by their distance from a sample median, so that both the
    bulk of a batch and its outliers keep enough resolution.
    """
    sample_ids = [value for (value,) in ids.take(101)]
    if not sample_ids:
        return []
    distance = ids[0].cast("double") - float(median_low(sample_ids))
    bin_index = signum(distance) * ceil(log2(1 + F.abs(distance)) * _BINS_PER_DOUBLING)
    bins = sorted(
        row[1:]
        for row in ids.groupBy(bin_index).agg(F.min(ids[0]), F.max(ids[0])).collect()
    )
    gaps = sorted(
        ((lower[1], upper[0]) for lower, upper in pairwise(bins)),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            bins[0][0],
            bins[-1][1],
            *(bound for gap in gaps[: max_ranges - 1] for bound in gap),
        ]
    )
    return list(zip(bounds[::2], bounds[1::2]))


def within(id_column: str, ranges: Sequence[tuple[int, int]]) -> Column:
    """Build a predicate for ids in any of the ranges, in a form that lets Parquet scans skip files, row groups and pages."""
    predicates = (
        f"(`{id_column}` >= {low}L AND `{id_column}` <= {high}L)"
        for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def prune_to_batch_ids(
    stored_df: DataFrame,
    batch_df: DataFrame,
    id_column: str,
    max_ranges: int = MAX_ID_RANGES,
) -> DataFrame:
    """Return the stored rows whose integer id is in the batch. Cost scales with the batch rather than the history.

    The scan reads only the id ranges covering the batch. Spark uses the size of the id set to choose between a broadcast
    join and a shuffle join with a runtime Bloom filter, so a large batch's ids are deduplicated and materialized.
    """
    ids = drop_null_rows(batch_df, [id_column]).select(id_column)
    if estimate_size_bytes(ids) > _SMALL_ID_SET_BYTES:
        ids = materialize(ids.distinct())
    is_in_range = within(id_column, compute_id_ranges(ids, max_ranges))
    return (
        stored_df.where(is_in_range)
        .join(ids.where(is_in_range), id_column, "left_semi")
        .select(*stored_df.columns)
    )
