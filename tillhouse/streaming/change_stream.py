"""Incremental reads from an append-only table, tracked by consumer offsets."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tillhouse.functions.times import at
from tillhouse.sources.table import TablePart, Progress, Table
from tillhouse.sources.versions import VERSION, VersionStore


@dataclass(frozen=True)
class ConsumerOffset:
    """A consumer's high-water mark: all versions up to `version` and rows loaded up to `loaded_at` are processed."""

    version: int = 0
    loaded_at: datetime | None = None


@dataclass(frozen=True)
class Batch:
    """Unconsumed rows and the offsets to commit with the output derived from them."""

    rows: DataFrame
    progress: Progress


class ChangeStream:
    """Tracks one consumer's offset in an append-only table.

    The consumer commits a batch's offsets to its target table atomically with the output, then acknowledges the
    batch here. If it fails in between, the offsets in the target prevent the batch from being applied twice.
    """

    def __init__(self, name: str, table: Table, path: str):
        self.name = name
        self.table = table
        self._positions = VersionStore(table.spark, path)

    def create(self) -> None:
        """Initialize the offset to the start of the table if none is stored."""
        if not self._positions.numbers():
            self.move_to(ConsumerOffset())

    def position(self) -> ConsumerOffset:
        """Return the stored offset."""
        _, metadata = self._positions.latest()
        loaded_at = metadata.get("loaded_at")
        return ConsumerOffset(
            metadata.get("version", 0),
            datetime.fromisoformat(loaded_at) if loaded_at else None,
        )

    def move_to(self, offset: ConsumerOffset) -> None:
        """Store an offset, such as one migrated from another system."""
        loaded_at = offset.loaded_at.isoformat() if offset.loaded_at else None
        store_version, _ = self._positions.latest()
        metadata = {"version": offset.version, "loaded_at": loaded_at}
        self._positions.publish(self._positions.draft(), store_version + 1, metadata)

    def pending(self, target: Table | None = None) -> Batch:
        """Return the rows after both the stored offset and the one in `target`, without listing older folders."""
        return self._read_from(self._start(target))

    def everything(self) -> Batch:
        """Return all rows regardless of the offset, for a full refresh."""
        snapshot = self.table.snapshot()
        return Batch(self.table.read(snapshot.parts), {self.name: snapshot.version})

    def thin_out(
        self, filter_rows: Callable[[DataFrame], DataFrame], target: Table
    ) -> None:
        """Rewrite the table with the rows that pass `filter_rows`, preserving whether each is pending or consumed."""
        offset = self._start(target)
        df = self.table.read_versioned(self._arrivals())
        settled_df = self.table.read(
            [part for part in self.table.snapshot().parts if part.is_settled]
        )
        consumed_df = (
            df.where(~self._is_after(offset).eqNullSafe(True))
            .drop(VERSION)
            .union(settled_df)
        )
        self.table.replace(
            filter_rows(self._after(df, offset)), settled=filter_rows(consumed_df)
        )

    def pending_among(self, batch_df: DataFrame, target: Table) -> Batch | None:
        """Return the rows of a `Table.read_stream` micro-batch not yet applied to `target`, or None if all are."""
        offset = self._start(target)
        end_version = batch_df.agg(F.max(VERSION)).first()[0]
        if end_version is None or end_version <= offset.version:
            return None
        return Batch(self._after(batch_df, offset), {self.name: end_version})

    def acknowledge(self, target: Table) -> None:
        """Advance the stored offset to the one committed in `target`."""
        committed_offset = self._start(target)
        if committed_offset != self.position():
            self.move_to(committed_offset)

    def has_data(self) -> bool:
        """Return whether any rows are pending, without advancing the offset."""
        return not self.pending().rows.isEmpty()

    def backlog(self, target: Table | None = None) -> DataFrame:
        """Return a single row of backlog metrics, without advancing the offset."""
        load_counts_df = self.pending(target).rows.groupBy("loaded_at").count()
        return load_counts_df.agg(
            lit(self.name).alias("table_name"),
            (count("*") > 0).alias("has_data"),
            coalesce(F.sum("count"), lit(0)).alias("pending_rows"),
            count("loaded_at").alias("pending_loads"),
            F.min("loaded_at").alias("oldest_pending"),
        )

    def _read_from(self, offset: ConsumerOffset) -> Batch:
        end_version = self.table.snapshot().version
        df = self.table.read_versioned(
            [
                part
                for part in self._arrivals()
                if offset.version < part.version <= end_version
            ]
        )
        return Batch(self._after(df, offset), {self.name: end_version})

    def _arrivals(self) -> list[TablePart]:
        return [part for part in self.table.snapshot().parts if not part.is_settled]

    def _start(self, target: Table | None) -> ConsumerOffset:
        offset = self.position()
        applied_version = target.snapshot().progress.get(self.name, 0) if target else 0
        return (
            ConsumerOffset(applied_version)
            if applied_version > offset.version
            else offset
        )

    @staticmethod
    def _is_after(offset: ConsumerOffset) -> Column:
        is_later = col(VERSION) > offset.version
        return (
            is_later & (col("loaded_at") > at(offset.loaded_at))
            if offset.loaded_at
            else is_later
        )

    def _after(self, df: DataFrame, offset: ConsumerOffset) -> DataFrame:
        return df.where(self._is_after(offset)).drop(VERSION)
