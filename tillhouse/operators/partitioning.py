"""Partitioning helpers for detecting key skew and increasing the parallelism of expensive stages."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, desc, explode, xxhash64

HOT_KEY_ROWS_SETTING = "spark.tillhouse.hotGroupRows"

_DEFAULT_HOT_KEY_ROWS = 500_000
_SAMPLE_ROWS_PER_HOT_KEY = 100
# Any key ranked below this cutoff holds under 0.05% of the rows and is not treated as hot.
_MAX_HOT_KEYS = 2_000

# At or above this size per core, Spark already splits a scan into enough tasks to use every core.
_MAX_REPARTITION_BYTES_PER_CORE = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 256 * 1024
# A task can aggregate or sort this many narrow rows in a few hundred MB of memory.
_ROWS_PER_TASK = 500_000


def detect_hot_keys(
    rows: DataFrame, keys: Sequence[str], limit: float | None = None
) -> Column | None:
    """Return a predicate matching keys estimated by sampling to exceed `limit` rows, or None if there are none.

    The predicate should only affect partitioning, never results. `limit` defaults to the session setting.
    """
    limit = limit or int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = xxhash64(*keys)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / limit)
    counts = (
        rows.select(*keys)
        .sample(fraction, seed=1)
        .groupBy(key_hash.alias("group"))
        .count()
    )
    hot_keys = (
        counts.where(col("count") > limit * fraction)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
        .collect()
    )
    return key_hash.isin([row["group"] for row in hot_keys]) if hot_keys else None


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input ahead of a transformation that costs far more than the shuffle.

    Each Parquet row group is read by a single task, even if other cores are idle. Large inputs already use all
    cores and are not shuffled.
    """
    if rows.isStreaming:
        return rows
    size = estimate_size_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_tasks)
        if num_tasks > 1 and size < _MAX_REPARTITION_BYTES_PER_CORE * cores
        else rows
    )


def with_optimizer_barrier(column: Column | str) -> Column:
    """Wrap an expensive expression so it is evaluated once, in the projection that selects it.

    The generator stops the optimizer from inlining it into downstream filters and pushing those below a shuffle.
    """
    return explode(array(column))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by keys into the full shuffle partition count, so AQE does not coalesce small partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def repartition_by_size(rows: DataFrame, size: int, *keys: Column | str) -> DataFrame:
    """Repartition about `size` rows by keys, scaling the partition count to limit task size and use all cores.

    Aggregations and windows on these keys need no further shuffle. Input that fits one task is returned unchanged.
    """
    tasks = math.ceil(size / _ROWS_PER_TASK)
    return (
        rows.repartition(
            max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys
        )
        if tasks > 1
        else rows
    )
