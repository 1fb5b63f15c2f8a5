"""A Parquet table with schema enforcement and atomic writes.

Parquet has no `MERGE`, and overwriting a folder while reading it loses data. Each write therefore adds a version
folder, whose metadata lists the table's live folders and the writer's input offsets. Data and offsets are committed
together, which makes retries safe. Nothing is ever overwritten or deleted.

Large tables with a key are rewritten into hash buckets, one folder per bucket, so that later changes replace only
the affected buckets.
"""

import math
import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp, pmod, xxhash64
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillhouse.functions.times import at
from tillhouse.operators.partitioning import estimate_size_bytes
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.versions import VERSION, VersionStore

# The table writer's offset in each of its inputs.
Progress = Mapping[str, int | str]

SMALL_PART_BYTES = 512 * 1024 * 1024
BUCKET_BYTES_SETTING = "spark.tillhouse.bucketBytes"

_DEFAULT_BUCKET_BYTES = 256 * 1024 * 1024
_MAX_BUCKETS = 4096

# The data subfolders that a version can contain.
_ROWS = "rows"
_SETTLED = "settled"
_COMPACTED = "compacted"
_BUCKET_NAME_PATTERN = re.compile(r"rows-(\d+)-of-(\d+)")
_SCHEMA_FILE = "_schema.json"


def conform(
    df: DataFrame, schema: StructType, run_time: datetime | None = None
) -> DataFrame:
    """Align a DataFrame to a schema by column name, filling missing columns with defaults.

    `loaded_at` and `start_date` default to the run time (or now), `is_current` to true and all others to null.
    """
    unknown_columns = sorted(set(df.columns) - set(schema.names))
    if unknown_columns:
        raise ValueError(f"the table has no column named {', '.join(unknown_columns)}")

    def get_default(name: str) -> Column:
        if name in ("loaded_at", "start_date"):
            return at(run_time) if run_time else localtimestamp()
        return lit(True if name == "is_current" else None)

    defaults = {
        name: get_default(name) for name in schema.names if name not in df.columns
    }
    return (df.withColumns(defaults) if defaults else df).to(schema)


class TablePart(NamedTuple):
    """A subset of a table's data: a folder written by a version, or external files at the `adopted` path."""

    version: int
    folder: str
    adopted: str | None = None

    @property
    def is_settled(self) -> bool:
        """Whether the part holds settled rows, which are final and need no further processing."""
        return self.folder == _SETTLED

    @property
    def bucket(self) -> tuple[int, int]:
        """The part's bucket ID (key hash modulo bucket count) and the bucket count, which is a power of two."""
        match = _BUCKET_NAME_PATTERN.fullmatch(self.folder)
        return (int(match[1]), int(match[2])) if match else (0, 1)


class WriteAudit(NamedTuple):
    """Audit records for a write, such as the source of its rows, committed atomically with the data."""

    name: str
    rows: DataFrame
    # Whether these records supersede all earlier audit records with the same name.
    supersedes: bool = False


@dataclass(frozen=True)
class Snapshot:
    """The state of a table at one version."""

    version: int = 0
    parts: Sequence[TablePart] = ()
    progress: Progress = field(default_factory=dict)
    # The version since which the table has been append-only.
    growing_since: int = 0
    # String columns added to the declared schema by schema evolution.
    added_columns: Sequence[str] = ()

    def split_at(self, version: int) -> tuple[list[TablePart], list[TablePart]] | None:
        """Split parts into (existing at `version`, appended since). Return None if parts have since been replaced."""
        if version < self.growing_since:
            return None
        added = [
            part
            for part in self.parts
            if part.version > version and part.folder != _COMPACTED
        ]
        return [part for part in self.parts if part not in added], added

    def followed_by(
        self,
        folders: Sequence[str],
        retired: Sequence[TablePart] = (),
        progress: Progress | None = None,
    ) -> "Snapshot":
        """Return the next snapshot, with `folders` added and the `retired` parts removed."""
        version, removed = self.version + 1, set(retired)
        return Snapshot(
            version,
            [
                *(part for part in self.parts if part not in removed),
                *(TablePart(version, folder) for folder in folders),
            ],
            {**self.progress, **(progress or {})},
            version if retired else self.growing_since,
            self.added_columns,
        )


class Table:
    """A versioned Parquet table. Reads as empty until the first write."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: str | None = None
    ):
        self.spark = spark
        self.key = key
        self._declared = schema.toNullable()
        self._versions = VersionStore(spark, path)

    @property
    def schema(self) -> StructType:
        """The declared schema, followed by any added columns."""
        return self._with_columns(self.snapshot().added_columns)

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._versions.path

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        _, metadata = self._versions.latest()
        return Snapshot(
            **{
                **metadata,
                "parts": [TablePart(*part) for part in metadata.get("parts", ())],
            }
        )

    def read(self, parts: Sequence[TablePart] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts. Later writes don't affect the returned DataFrame."""
        return self.read_versioned(
            self.snapshot().parts if parts is None else parts
        ).drop(VERSION)

    def read_versioned(self, parts: Sequence[TablePart]) -> DataFrame:
        """Read the given parts, including the `version` that wrote each row."""
        dfs = [
            self.spark.read.schema(self.schema)
            .parquet(files.literal(path))
            .withColumn(VERSION, lit(version))
            for version, _, path in parts
            if path
        ]
        managed_paths = [self._location(part) for part in parts if not part.adopted]
        if managed_paths or not dfs:
            dfs.append(self._read_folders(managed_paths, self.schema))
        return reduce(DataFrame.unionByName, dfs)

    def read_stream(self) -> DataFrame:
        """Read an append-only table as a stream, including the `version` that wrote each row."""
        if not files.exists(self.spark, self.path):
            self.create()
        reader = self.spark.readStream.schema(_with_version_field(self.schema)).option(
            "basePath", self.path
        )
        stream_df = reader.parquet(f"{files.literal(self.path)}/{VERSION}=*/{_ROWS}")
        for version, _, path in self.snapshot().parts:
            if path:
                # The file stream source only accepts a single file when it is given as a glob.
                folder, _, name = files.literal(path).rpartition("/")
                external_df = self.spark.readStream.schema(self.schema).parquet(
                    f"{folder}/{{{name}}}"
                )
                stream_df = stream_df.unionByName(
                    external_df.withColumn(VERSION, lit(version))
                )
        return stream_df.where(col(VERSION) >= self.snapshot().growing_since)

    def receipts(
        self,
        name: str,
        schema: StructType,
        after_version: int = 0,
        superseded: bool = False,
    ) -> DataFrame:
        """Read the named audit records after `after_version` with their `version`, optionally including superseded ones."""
        start = (
            after_version + 1
            if superseded
            else max(after_version + 1, self.snapshot().progress.get(name, 0))
        )
        paths = (
            f"{self._versions.folder(version)}/{name}"
            for version in range(start, self.snapshot().version + 1)
        )
        return self._read_folders(
            [path for path in paths if files.exists(self.spark, path)], schema
        )

    def has_receipt(self, name: str, part: TablePart) -> bool:
        """Return whether a part was committed with audit records of the given name."""
        return files.exists(self.spark, f"{self._versions.folder(part.version)}/{name}")

    def live_paths(self) -> list[str]:
        """List the Parquet paths in the current snapshot, for external readers."""
        return [self._location(part) for part in self.snapshot().parts]

    def retired_paths(self) -> list[str]:
        """List data folders replaced by later writes. They can be deleted once no running job reads them."""
        pattern = f"{files.literal(self.path)}/{VERSION}=*/{{{_ROWS}*,{_SETTLED},{_COMPACTED}}}"
        return sorted(
            set(files.glob_paths(self.spark, pattern)).difference(self.live_paths())
        )

    def draft_paths(self) -> list[str]:
        """List the staging folders of in-progress or failed writes."""
        return self._versions.drafts()

    def create(self) -> None:
        """Create an empty table with the declared schema. If the table exists, validate that its schema matches."""
        path = f"{self.path}/{_SCHEMA_FILE}"
        if not files.exists(self.spark, path):
            staging_path = self._versions.draft()
            files.write_text(self.spark, staging_path, self._declared.json())
            files.rename(self.spark, staging_path, path)
        elif files.read_text(self.spark, path) != self._declared.json():
            raise ValueError(f"{self.path} holds a table with other columns")

    def adopt(self, path: str) -> None:
        """Register existing Parquet files with the table in place. They are never copied or modified."""
        base, path = self.snapshot(), files.qualify_path(self.spark, path)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(path)
        if all(part.adopted != path for part in base.parts):
            version = base.version + 1
            self._commit(
                {},
                replace(
                    base,
                    version=version,
                    parts=[*base.parts, TablePart(version, _ROWS, path)],
                ),
            )

    def append(
        self,
        df: DataFrame,
        run_time: datetime | None = None,
        progress: Progress | None = None,
        receipt: WriteAudit | None = None,
    ) -> None:
        """Append rows, matching columns by name."""
        conformed_df = conform(df, self.schema, run_time)
        self._commit(
            {_ROWS: conformed_df},
            self.snapshot().followed_by([_ROWS], progress=progress),
            receipt,
        )

    def replace(
        self,
        df: DataFrame,
        progress: Progress | None = None,
        settled: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with `df` and any `settled` rows. Both may be derived from the table itself."""
        base = self.snapshot()
        inputs = {_ROWS: df} if settled is None else {_ROWS: df, _SETTLED: settled}
        folders = {
            name: conform(input_df, self.schema) for name, input_df in inputs.items()
        }
        self._commit(
            folders,
            base.followed_by(list(folders), base.parts, progress),
            buckets=self._buckets(),
        )

    def widen(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, adding its new columns to the schema as strings in the same commit."""
        base = self.snapshot()
        added_columns = [
            *base.added_columns,
            *(name for name in df.columns if name not in self.schema.names),
        ]
        snapshot = replace(
            base.followed_by([_ROWS], base.parts), added_columns=added_columns
        )
        self._commit(
            {_ROWS: conform(df, self._with_columns(added_columns))},
            snapshot,
            buckets=self._buckets(),
        )

    def rewrite(
        self,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        receipt: WriteAudit | None = None,
    ) -> None:
        """Apply `transform` to the parts containing rows matched by `filter_affected`, leaving the rest untouched."""
        base = self.snapshot()
        buckets_df = (
            filter_affected(self.read_versioned(base.parts))
            .select(VERSION, self._remainder(base.parts))
            .distinct()
        )
        bucket_counts = {part.bucket[1] for part in base.parts}
        affected = {
            (version, (bucket_id % n, n))
            for version, bucket_id in buckets_df.collect()
            for n in bucket_counts
        }
        parts = [part for part in base.parts if (part.version, part.bucket) in affected]
        updated_df = conform(transform(self.read(parts)), self.schema)
        self._commit(
            {_ROWS: updated_df},
            base.followed_by([_ROWS], parts),
            receipt,
            self._buckets(),
        )

    def revise(
        self,
        transform: Callable[[DataFrame], DataFrame],
        is_settled: Column | None = None,
        progress: Progress | None = None,
        touched: DataFrame | None = None,
    ) -> None:
        """Apply `transform` to the mutable rows, optionally pruned to the buckets containing the keys in `touched`.

        Settled rows move to a part that later revisions skip, so the cost doesn't grow with the table's history.
        """
        base = self.snapshot()
        parts = [part for part in base.parts if not part.is_settled]
        bucket_counts = {part.bucket[1] for part in parts}
        if touched is not None and bucket_counts - {1}:
            bucket_ids = touched.select(self._remainder(parts)).distinct().collect()
            affected = {
                (bucket_id % n, n) for (bucket_id,) in bucket_ids for n in bucket_counts
            }
            parts = [part for part in parts if part.bucket in affected]
        df, folders = self.read(parts), {}
        if is_settled is not None and parts:
            df, folders[_SETTLED] = df.where(~is_settled.eqNullSafe(True)), df.where(
                is_settled
            )
        folders[_ROWS] = conform(transform(df), self.schema)
        self._commit(
            folders,
            base.followed_by(list(folders), parts, progress),
            buckets=self._buckets(),
        )

    def compact(
        self, sort_column: str, threshold_bytes: int = SMALL_PART_BYTES
    ) -> None:
        """Compact the small parts left by frequent writes into one part, range-partitioned by `sort_column`."""
        base = self.snapshot()
        candidates = (
            part for part in base.parts if not part.adopted and part.bucket == (0, 1)
        )
        small_parts = [
            part
            for part in candidates
            if files.size(self.spark, self._location(part)) < threshold_bytes
        ]
        if len(small_parts) > 1:
            # Compaction changes no data, so consumers that have already read these parts are unaffected.
            append_only_since = max(
                base.growing_since, *(part.version for part in small_parts)
            )
            snapshot = replace(
                base.followed_by([_COMPACTED], small_parts),
                growing_since=append_only_since,
            )
            self._commit(
                {_COMPACTED: self.read(small_parts).orderBy(sort_column)}, snapshot
            )

    def _location(self, part: TablePart) -> str:
        return part.adopted or f"{self._versions.folder(part.version)}/{part.folder}"

    def _with_columns(self, added_columns: Sequence[str]) -> StructType:
        return StructType(
            [
                *self._declared,
                *(StructField(name, StringType()) for name in added_columns),
            ]
        )

    def _read_folders(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        schema = _with_version_field(schema)
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(files.literal, paths))
        )

    def _remainder(self, parts: Sequence[TablePart]) -> Column:
        """Return each row's bucket ID under the largest bucket count among the parts."""
        return self._bucket_of(max((part.bucket[1] for part in parts), default=1))

    def _bucket_of(self, bucket_count: int) -> Column:
        return pmod(xxhash64(self.key), bucket_count) if bucket_count > 1 else lit(0)

    def _buckets(self) -> int:
        """Compute the bucket count for the table's current size."""
        parts = [part for part in self.snapshot().parts if not part.is_settled]
        if not self.key or not parts:
            return 1
        bucket_bytes = int(
            self.spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        return min(
            _MAX_BUCKETS,
            2
            ** math.ceil(
                math.log2(max(1, estimate_size_bytes(self.read(parts)) / bucket_bytes))
            ),
        )

    def _commit(
        self,
        folders: Mapping[str, DataFrame],
        snapshot: Snapshot,
        receipt: WriteAudit | None = None,
        buckets: int = 1,
    ) -> None:
        staging_path = self._versions.draft()
        version = snapshot.version
        writers = {name: df.write for name, df in folders.items()}
        if receipt:
            writers[receipt.name] = receipt.rows.write
            if receipt.supersedes:
                snapshot = replace(
                    snapshot, progress={**snapshot.progress, receipt.name: version}
                )
        if buckets > 1:
            bucketed_df = (
                folders[_ROWS]
                .withColumn("bucket", self._bucket_of(buckets))
                .hint("rebalance", "bucket")
            )
            writers[_ROWS] = bucketed_df.sortWithinPartitions(
                "bucket", self.key
            ).write.partitionBy("bucket")
        run_in_parallel(
            self.spark,
            *(
                partial(writer.parquet, f"{staging_path}/{name}")
                for name, writer in writers.items()
            ),
        )
        if buckets > 1:
            parts = [
                part for part in snapshot.parts if part != TablePart(version, _ROWS)
            ]
            for name in files.list_names(self.spark, f"{staging_path}/{_ROWS}"):
                if name.startswith("bucket="):
                    parts.append(
                        TablePart(
                            version,
                            f"{_ROWS}-{name.removeprefix('bucket=')}-of-{buckets}",
                        )
                    )
                    files.rename(
                        self.spark,
                        f"{staging_path}/{_ROWS}/{name}",
                        f"{staging_path}/{parts[-1].folder}",
                    )
            snapshot = replace(snapshot, parts=parts)
        self._versions.publish(staging_path, version, asdict(snapshot))


def _with_version_field(schema: StructType) -> StructType:
    return StructType([*schema, StructField(VERSION, IntegerType())])
