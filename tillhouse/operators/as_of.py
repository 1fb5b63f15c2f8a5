"""As-of join: match each event to the dimension version that was valid at the event time.

A range join would compare every event of a key with every version of that key. Instead, short histories are
collected into one small array per key. Long histories are converted to a non-overlapping timeline and merged
with the events in time order, so the cost stays near linear even for a key that is skewed on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    get,
    length,
    lit,
    sequence,
    sort_array,
    struct,
)

from tillhouse.operators.joins import drop_null_rows, lookup_join, skew_lookup_join
from tillhouse.operators.ordered import last_known, ordered_groups, row_number
from tillhouse.sources.scratch import materialize

SHORT_HISTORY_THRESHOLD = 100


def with_valid_version(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_column: str,
    attributes: Sequence[str],
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add a `version` struct of `start_date` and the attributes to each event, or null if no version is valid.

    Overlapping versions are resolved by latest start date, then by greatest attribute values.
    """
    has_positive_duration = col("end_date").isNull() | (
        col("end_date") > col("start_date")
    )
    intervals = (
        drop_null_rows(versions, [key])
        .where(has_positive_duration)
        .select(key, struct("start_date", *attributes).alias("version"), "end_date")
    )
    long_history_keys = (
        intervals.groupBy(key)
        .count()
        .where(col("count") > short_history_threshold)
        .select(key)
    )
    if long_history_keys.isEmpty():
        return _join_via_arrays(events, intervals, key, time_column)

    long_history_keys = materialize(long_history_keys)
    short_inputs = [
        lookup_join(df, long_history_keys, [key], "left_anti")
        for df in (events, intervals)
    ]
    long_inputs = [
        lookup_join(df, long_history_keys, [key], "left_semi")
        for df in (events, intervals)
    ]
    return _join_via_arrays(*short_inputs, key, time_column).unionByName(
        _join_via_timeline(*long_inputs, key, time_column)
    )


def _join_via_arrays(
    events: DataFrame, intervals: DataFrame, key: str, time_column: str
) -> DataFrame:
    sorted_history = sort_array(collect_list(struct("version", "end_date")), asc=False)
    histories = intervals.groupBy(key).agg(sorted_history.alias("_history"))

    def contains_event_time(interval: Column) -> Column:
        start = interval["version"]["start_date"]
        end = interval["end_date"]
        return (start <= col(time_column)) & (end.isNull() | (end > col(time_column)))

    best_match = get(F.filter("_history", contains_event_time), 0)
    return (
        skew_lookup_join(events, histories, [key])
        .withColumn("version", best_match["version"])
        .drop("_history")
    )


def _join_via_timeline(
    events: DataFrame, intervals: DataFrame, key: str, time_column: str
) -> DataFrame:
    changes = _build_timeline(intervals, key).select(
        key, col("moment").alias(time_column), struct("version").alias("_change")
    )
    merged_df = events.unionByName(changes, allowMissingColumns=True).withColumn(
        "_is_event", col("_change").isNull()
    )
    return (
        ordered_groups(merged_df, [key], [time_column, "_is_event"])
        .scan(_state=last_known(col("_change")))
        .rows()
        .where("_is_event")
        .select(*events.columns, "_state.version")
    )


def _build_timeline(intervals: DataFrame, key: str) -> DataFrame:
    """Return each interval boundary (`moment`) with the `version` effective from then on, or null if there is none.

    Boundaries are numbered per key. As in a segment tree, each interval is covered by aligned blocks of 1, 2, 4, ...
    boundaries, at most two of each size. Each boundary takes the greatest version among the blocks containing it.
    """
    boundaries = intervals.select(
        key, explode(array("version.start_date", "end_date")).alias("moment")
    ).distinct()
    indexed_df = materialize(
        ordered_groups(boundaries, [key], [asc_nulls_last("moment")])
        .scan(no=row_number())
        .rows()
    )

    def with_boundary_index(
        df: DataFrame, boundary_column: str, index_column: str
    ) -> DataFrame:
        joined_df = lookup_join(
            df.withColumn("moment", col(boundary_column)),
            indexed_df,
            [key, "moment"],
            null_safe=True,
        )
        return joined_df.withColumnRenamed("no", index_column)

    def with_block_sizes(df: DataFrame, max_size: Column) -> DataFrame:
        levels = sequence(lit(0), length(F.bin(max_size)) - 1)
        return df.withColumn("level", explode(levels)).withColumn(
            "size", F.pow(2, "level").cast("long")
        )

    index_ranges = with_boundary_index(
        with_boundary_index(intervals, "version.start_date", "first"),
        "end_date",
        "past",
    )
    first_block = ceil(col("first") / col("size"))
    last_block = floor(col("past") / col("size")) - 1
    block_versions = (
        with_block_sizes(index_ranges, col("past") - col("first"))
        .where(first_block <= last_block)
        .withColumn("block", explode(array(first_block, last_block)))
        .groupBy(key, "size", "block")
        .agg(F.max("version").alias("version"))
    )
    boundary_blocks = with_block_sizes(
        drop_null_rows(indexed_df, ["moment"]), col("no")
    ).withColumn("block", floor(col("no") / col("size")))
    candidates = lookup_join(boundary_blocks, block_versions, [key, "size", "block"])
    return materialize(
        candidates.groupBy(key, "moment").agg(F.max("version").alias("version"))
    )
