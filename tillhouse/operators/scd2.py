"""SCD Type 2 history: one row per entity version, valid from `start_date` (inclusive) to `end_date` (exclusive)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tillhouse.functions.times import at
from tillhouse.operators.joins import drop_null_rows, lookup_join
from tillhouse.operators.merge import greatest_per_key
from tillhouse.operators.ordered import next_row, ordered_groups


def valid_at(as_of: Column) -> Column:
    """Return a predicate matching versions valid at `as_of`, regardless of `is_current`."""
    return (col("start_date") <= as_of) & (
        col("end_date").isNull() | (col("end_date") > as_of)
    )


@dataclass(frozen=True)
class Scd2Dimension:
    """Column definitions and operations for a Type 2 slowly changing dimension.

    A change to a `tracked` attribute creates a new version; other attributes are overwritten. Ties are broken by
    `attributes` in the order listed, so results never depend on input row order.
    """

    key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    def current(
        self, versions: DataFrame, attributes: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the latest current row per non-null key, breaking ties by the greatest attribute values."""
        current_df = drop_null_rows(versions, [self.key]).where("is_current")
        return greatest_per_key(
            current_df, [self.key], ["start_date", *(attributes or self.attributes)]
        )

    def apply(
        self,
        versions: DataFrame,
        changes: DataFrame,
        order_by: Sequence[str],
        applied_at: Column,
    ) -> DataFrame:
        """Merge change records into the dimension, applying them in `order_by` order after each key's current rows.

        `applied_at` is each record's batch timestamp. If it increases with the sort order, applying several batches
        in one pass is equivalent to applying them sequentially. Only keys with changes are sorted.
        """
        changes = changes.select(
            self.key, *self.attributes, *order_by, applied_at.alias("_applied_at")
        )
        keyed_df = drop_null_rows(changes, [self.key])
        changed_keys = keyed_df.groupBy(self.key).agg(
            F.min("_applied_at").alias("_applied_at")
        )
        current_df = lookup_join(versions.where("is_current"), changed_keys, [self.key])

        matched_df = current_df.where(col("_applied_at").isNotNull()).drop(
            "is_current", "end_date"
        )
        combined_df = matched_df.withColumn("_is_change", lit(False)).unionByName(
            keyed_df.withColumns(
                {"start_date": col("_applied_at"), "_is_change": lit(True)}
            ),
            allowMissingColumns=True,
        )
        all_keys = (
            versions.where("is_current")
            .select(self.key)
            .unionByName(keyed_df.select(self.key))
        )
        runs = self._runs(
            combined_df,
            ["_is_change", "start_date", *order_by],
            ["start_date", "_applied_at"],
            all_keys,
        )
        return (
            versions.where(~col("is_current"))
            .unionByName(
                current_df.where(col("_applied_at").isNull()).drop("_applied_at")
            )
            .unionByName(
                self._as_versions(
                    runs, col("opened.start_date"), col("following._applied_at")
                )
            )
            .unionByName(
                self._as_versions(
                    changes.where(col(self.key).isNull()), col("_applied_at"), at(None)
                )
            )
        )

    def close_and_insert(
        self, versions: DataFrame, changes: DataFrame, applied_at: Column
    ) -> DataFrame:
        """Apply changes with the SQL UPDATE-then-INSERT semantics used by legacy warehouses.

        A current row is closed if any change record differs in a tracked attribute; nulls never count as different.
        Every record is then inserted as a current row, so an unchanged record leaves its key with two current rows.
        """
        # At least one record differs from a value if and only if the minimum or maximum does.
        bound_aggs = {
            f"_{agg.__name__}_{name}": (agg, name)
            for name in self.tracked
            for agg in (F.min, F.max)
        }
        bounds = changes.groupBy(self.key).agg(
            *(agg(name).alias(alias) for alias, (agg, name) in bound_aggs.items())
        )
        has_changed = reduce(
            or_, (col(name) != col(alias) for alias, (_, name) in bound_aggs.items())
        )
        should_close = col("is_current") & coalesce(has_changed, lit(False))
        updated_df = lookup_join(versions, bounds, [self.key]).withColumns(
            {
                "is_current": col("is_current") & ~should_close,
                "end_date": when(should_close, applied_at).otherwise(col("end_date")),
            }
        )
        return updated_df.drop(*bound_aggs).unionByName(
            self._as_versions(changes, applied_at, at(None))
        )

    def from_events(
        self, events: DataFrame, event_time: Column, tiebreakers: Sequence[str]
    ) -> DataFrame:
        """Build history by event time, keeping the greatest record by `tiebreakers` for each key and timestamp."""
        keyed_df = drop_null_rows(events, [self.key]).withColumn(
            "start_date", event_time
        )
        deduped_df = greatest_per_key(
            keyed_df, [self.key, "start_date"], [*tiebreakers, *self.attributes]
        )
        runs = self._runs(
            deduped_df, ["start_date"], ["start_date"], sample_from=keyed_df
        )
        return self._as_versions(
            runs, col("opened.start_date"), col("following.start_date")
        )

    def repair(self, versions: DataFrame) -> DataFrame:
        """Rebuild a consistent history for every non-null key, numbered by `version_no`.

        Redundant versions are merged and each version ends where the next starts. The last version stays open if
        any row for the key was current; otherwise it ends at the key's latest start or end date.
        """
        keyed_df = drop_null_rows(versions, [self.key])
        latest_timestamp = F.max(greatest("start_date", "end_date"))
        retired_keys = (
            keyed_df.groupBy(self.key)
            .agg(when(~bool_or("is_current"), latest_timestamp).alias("_retired_at"))
            .where(col("_retired_at").isNotNull())
        )
        runs = self._runs(
            keyed_df.drop("end_date"), ["start_date", "is_current"], ["start_date"]
        )
        return self._as_versions(
            lookup_join(runs, retired_keys, [self.key]),
            col("opened.start_date"),
            coalesce("following.start_date", "_retired_at"),
            col("run_no").cast("int").alias("version_no"),
        )

    def audit(self, versions: DataFrame) -> DataFrame:
        """Return integrity violation counts for each non-null key with an invalid history."""
        start = col("start_date")
        end = col("end_date")
        next_start = col("_next.start_date")
        intervals = drop_null_rows(versions, [self.key]).select(
            self.key, "is_current", "start_date", "end_date"
        )
        ordered = ordered_groups(intervals, [self.key], [start, end.asc_nulls_last()])
        violations = {
            "gap_count": end < next_start,
            "overlap_count": next_start.isNotNull()
            & (end.isNull() | (end > next_start)),
            "inverted": end < start,
            "flag_errors": col("is_current") == end.isNotNull(),
        }
        return (
            ordered.scan(_next=next_row("start_date"))
            .rows()
            .groupBy(self.key)
            .agg(
                count("*").alias("versions"),
                count_if("is_current").alias("current_rows"),
                *(
                    count_if(condition).alias(name)
                    for name, condition in violations.items()
                ),
            )
            .where((col("current_rows") != 1) | (greatest(*violations) > 0))
        )

    def restore(self, versions: DataFrame, as_of: Column) -> DataFrame:
        """Roll the dimension back to `as_of`, dropping versions opened later and reopening those closed later."""
        should_reopen = coalesce(col("end_date") > as_of, lit(False))
        return versions.where(col("start_date") <= as_of).withColumns(
            {
                "is_current": col("is_current") | should_reopen,
                "end_date": when(~should_reopen, col("end_date")),
            }
        )

    def _runs(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        start_cols: Sequence[str],
        sample_from: DataFrame | None = None,
    ) -> DataFrame:
        return ordered_groups(
            df, [self.key], [*order_by, *self.attributes], sample_from
        ).runs(self.tracked, start_cols)

    def _as_versions(
        self, df: DataFrame, start: Column, end: Column, *extra_cols: Column
    ) -> DataFrame:
        return df.select(
            self.key,
            *extra_cols,
            *self.attributes,
            end.isNull().alias("is_current"),
            start.alias("start_date"),
            end.alias("end_date"),
        )
