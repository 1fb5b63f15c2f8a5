"""Skew-resistant window functions over ordered groups.

A Spark window sorts each group in a single task. This module first samples the input to detect hot keys whose
groups are too large for that. Usually there are none and a regular window is used. Otherwise, hot-key rows are
range-partitioned into slices, the window is evaluated per slice, and one summary row per slice propagates state
across slice boundaries. Sampling only affects partitioning, never the result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tillhouse.operators.partitioning import detect_hot_keys, get_shuffle_partitions
from tillhouse.sources.scratch import checkpointed, materialize

_SLICE = "_slice"
_SEQUENCE = "_sequence"
_TASK = "_task"


def _through_current_row(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True, eq=False)
class Scan:
    """A window function that can be computed slice by slice."""

    # Evaluates the window function within a single slice.
    local: Callable[[WindowSpec], Column]
    # Per-slice aggregate that other slices depend on.
    summary: Column
    # Computes a slice's carry value from the slice summaries.
    carry: Callable[[Column, WindowSpec], Column]
    # Combines the local and carry values into the final result.
    combine: Callable[[Column, Column], Column] = coalesce


def previous_row(*columns: str) -> Scan:
    """Build a scan for the previous row's columns as a struct, null for a group's first row."""
    row = struct(*columns)
    return Scan(
        lag(row).over,
        max_by(row, _SEQUENCE),
        lambda last, window: lag(last).over(window),
    )


def next_row(*columns: str) -> Scan:
    """Build a scan for the next row's columns as a struct, null for a group's last row."""
    row = struct(*columns)
    return Scan(
        lead(row).over,
        min_by(row, _SEQUENCE),
        lambda first, window: lead(first).over(window),
    )


def first_row(*columns: str) -> Scan:
    """Build a scan for the columns of the group's first row as a struct."""
    row = struct(*columns)
    return Scan(
        lambda window: F.first(row).over(_through_current_row(window)),
        min_by(row, _SEQUENCE),
        lambda first, window: F.first(first).over(_through_current_row(window)),
        lambda local, carry: coalesce(carry, local),
    )


def last_known(value: Column) -> Scan:
    """Build a forward-fill scan: the last non-null value up to and including the current row."""
    return Scan(
        lambda window: F.last(value, ignorenulls=True).over(
            _through_current_row(window)
        ),
        max_by(value, when(value.isNotNull(), col(_SEQUENCE))),
        lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_rows(window)
        ),
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the cumulative sum of a non-null column, including the current row."""
    return Scan(
        lambda window: F.sum(value).over(_through_current_row(window)),
        F.sum(value),
        lambda total, window: F.sum(total).over(_preceding_rows(window)),
        lambda local, carry: local + coalesce(carry, lit(0)),
    )


def row_number() -> Scan:
    """Build a scan for the 1-based, 64-bit row number within each group."""
    return running_sum(lit(1))


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Rows grouped by keys and ordered within each group. Create instances with `ordered_groups`."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[Column | str]

    def scan(self, **scans: Scan) -> "OrderedGroups":
        """Add one column per scan."""
        if _SLICE in self._rows.columns:
            return replace(self, _rows=self._scan_slices(scans))
        window = Window.partitionBy(*self._keys).orderBy(*self._order)
        return replace(
            self,
            _rows=self._rows.withColumns(
                {name: scan.local(window) for name, scan in scans.items()}
            ),
        )

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows, preserving their order."""
        return replace(self, _rows=self._rows.where(condition))

    def runs(self, compare_cols: Sequence[str], start_cols: Sequence[str]) -> DataFrame:
        """Collapse each run of consecutive rows with null-safe equal `compare_cols` into its last row.

        Adds a 1-based `run_no` and two structs that include `start_cols`: `opened` from this run's first row, and
        `following` from the next run's first row (null for the last run). The sort order must cover `compare_cols`.
        """
        columns = [*compare_cols, *start_cols]
        matches_next = struct(*compare_cols).eqNullSafe(
            struct(*(f"following.{name}" for name in compare_cols))
        )
        return (
            self.scan(following=next_row(*columns), _first=first_row(*columns))
            .where(col("following").isNull() | ~matches_next)
            .scan(_previous=previous_row("following"), run_no=row_number())
            .rows()
            .withColumn("opened", coalesce("_previous.following", "_first"))
            .drop("_previous", "_first")
        )

    def rows(self) -> DataFrame:
        """Return the DataFrame with its scan results, dropping internal columns."""
        return self._rows.drop(_SLICE, _SEQUENCE, _TASK)

    def _scan_slices(self, scans: dict[str, Scan]) -> DataFrame:
        slice_key = struct(*self._keys, _SLICE)
        summary_window = Window.partitionBy(*self._keys).orderBy(_SLICE)
        # Small enough to broadcast: at most one row per shuffle partition plus one per hot key.
        carry_df = (
            self._rows.where(col(_SLICE).isNotNull())
            .groupBy(*self._keys, _SLICE)
            .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
            .withColumns(
                {
                    name: scan.carry(col(name), summary_window)
                    for name, scan in scans.items()
                }
            )
            .select(slice_key.alias("_slice_key"), struct(*scans).alias("_carry"))
        )
        df = self._rows
        if _TASK not in df.columns:
            # Partition by slice ID, since hash partitioning would give some tasks several slices and others none.
            partition_id = coalesce(_SLICE, F.hash(slice_key))
            df = df.withColumn(_TASK, partition_id).repartitionById(
                get_shuffle_partitions(df), _TASK
            )
        window = Window.partitionBy(_TASK, *self._keys, _SLICE).orderBy(
            _SEQUENCE, *self._order
        )
        return (
            df.withColumns({name: scan.local(window) for name, scan in scans.items()})
            .join(broadcast(carry_df), slice_key == col("_slice_key"), "left")
            .withColumns(
                {
                    name: scan.combine(col(name), col("_carry")[name])
                    for name, scan in scans.items()
                }
            )
            .drop("_slice_key", "_carry")
        )


def ordered_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    sample_from: DataFrame | None = None,
) -> OrderedGroups:
    """Prepare a DataFrame for scans. With no keys, the whole table is one group and is always sliced.

    If `df` is expensive to compute, pass a cheaper DataFrame containing at least its keys as `sample_from`.
    """
    if not keys:
        return OrderedGroups(
            materialize(_range_partition(df, order_by)), keys, order_by
        )
    is_hot = detect_hot_keys(df if sample_from is None else sample_from, keys)
    if is_hot is None:
        return OrderedGroups(df, keys, order_by)
    sliced_df = materialize(_range_partition(df.where(is_hot), [*keys, *order_by]))
    return OrderedGroups(
        sliced_df.unionByName(df.where(~is_hot), allowMissingColumns=True),
        keys,
        order_by,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort and assign global 1-based row numbers using a single range shuffle and per-slice offsets."""
    sliced_df = checkpointed(_range_partition(df, order_by))
    preceding_count = coalesce(
        F.sum("_size").over(_preceding_rows(Window.orderBy(_SLICE))), lit(0)
    )
    # One row per shuffle partition.
    offsets_df = (
        sliced_df.groupBy(_SLICE)
        .agg(count("*").alias("_size"), F.min(_SEQUENCE).alias("_start"))
        .select(_SLICE, (preceding_count - col("_start") + 1).alias("_offset"))
    )
    row_num = col(_SEQUENCE) + col("_offset")
    return sliced_df.join(broadcast(offsets_df), _SLICE).select(
        row_num.alias(output_col), *df.columns
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows. Callers must materialize the result, as bounds vary between evaluations.

    The input partition ID is the tiebreaker, so even identical rows are distributed, and consistently across retries.
    """
    partitioned_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {_SLICE: spark_partition_id(), _SEQUENCE: monotonically_increasing_id()}
        )
    )
    return partitioned_df.drop("_origin")
