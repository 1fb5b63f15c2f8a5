"""List and read the landing folder, where producers upload files of JSON documents under arbitrary names.

Producers reuse file names, so an upload is identified by path, size and modification time. Spark's file stream source
tracks only paths and would miss a file re-uploaded under the same name.
"""

import posixpath
import re
import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.session import register_pickle_by_value
from tillhouse.sources import files
from tillhouse.sources.upload_files import (
    CorruptUploadError,
    resolve_file_system,
    read_upload,
    get_size_and_mtime,
)

register_pickle_by_value(__name__)

LARGE_FILE_BYTES = 8 * 1024 * 1024

# Paths that Spark's text reader would skip, fail on, or decompress without reporting corruption.
_SPARK_UNSUPPORTED_PATH = re.compile(
    r"(\A|/)[_.]|:|\._COPYING_\Z|\.(?i:gz|gzip|bz2|deflate|lz4|snappy|zstd?)\Z"
)
_TEXT_SCHEMA = (
    "path string, size long, modified_micros long, unreadable boolean, raw_data binary"
)
_BYTES_PER_TASK = 32 * 1024 * 1024


class Upload(NamedTuple):
    """A file's metadata as observed by a run. The path is relative to the landing folder."""

    path: str
    size: int
    modified_micros: int


@dataclass(frozen=True)
class Feed:
    """Routes files to a raw table when their path, relative to the landing folder, fully matches a pattern."""

    table_name: str
    pattern: str

    def matches(self, column: str = "file_name") -> Column:
        """Return a predicate that checks whether the file name in `column` matches this feed."""
        return col(column).rlike(rf"(?s)\A(?:{self.pattern})\z")


# File name patterns agreed with the producers. They are case-sensitive, and a name may match both.
CUSTOMER_FEED = Feed("customers_raw", r".*customers.*\.json.*")
ORDER_FEED = Feed("orders_raw", r".*orders.*\.json.*")
FEEDS = (CUSTOMER_FEED, ORDER_FEED)


class LandingFolder:
    """Recursive landing folder reader. Each line is a document, or each top-level JSON value with `multiline`."""

    def __init__(self, spark: SparkSession, path: str, multiline: bool = False):
        self.spark = spark
        self.path = files.qualify_path(spark, path).rstrip("/")
        self.multiline = multiline
        self._listing: list[Upload] | None = None
        self._listing_lock = threading.Lock()

    def uploads(self, feed: Feed) -> list[Upload]:
        """List the feed's files without opening them. The folder listing is cached and shared across feeds."""
        with self._listing_lock:
            if self._listing is None:
                self._listing = self._list()
            return [
                upload
                for upload in self._listing
                if re.fullmatch(feed.pattern, upload.path, re.DOTALL)
            ]

    def forget_listing(self) -> None:
        """Invalidate the cached folder listing."""
        with self._listing_lock:
            self._listing = None

    def texts(self, uploads: Sequence[Upload]) -> DataFrame:
        """Read one row per unparsed document, with `raw_data`, the `Upload` fields and an `unreadable` flag.

        Every file yields at least one row, possibly blank; an unreadable file yields only that row. Size and mtime
        are captured at read time, in case a file was replaced after listing. Only the given files are opened.
        """
        uploads_by_reader = {}
        for upload in uploads:
            needs_custom_reader = (
                self.multiline
                or upload.size < 4
                or _SPARK_UNSUPPORTED_PATH.search(upload.path)
            )
            uploads_by_reader.setdefault(
                self._read_by_file if needs_custom_reader else self._read_in_splits, []
            ).append(upload)
        return reduce(
            DataFrame.unionByName,
            (reader(group) for reader, group in uploads_by_reader.items()),
        )

    def _list(self) -> list[Upload]:
        file_system, root = resolve_file_system(self.path)
        file_infos = [
            info
            for info in file_system.get_file_info(FileSelector(root, recursive=True))
            if info.is_file
        ]
        # Exclude the checksum sidecar files that Hadoop writes on local file systems.
        checksum_paths = {
            f"{posixpath.dirname(info.path)}/.{info.base_name}.crc"
            for info in file_infos
        }
        return [
            Upload(posixpath.relpath(info.path, root), *get_size_and_mtime(info))
            for info in file_infos
            if info.path not in checksum_paths
        ]

    def _read_in_splits(self, uploads: Sequence[Upload]) -> DataFrame:
        # Spark percent-encodes paths but leaves `+` unescaped, which url_decode would turn into a space.
        path_expr = f"substr(url_decode(replace(_metadata.file_path, '+', '%2B')), {len(self.path) + 2})"
        escaped_paths = [
            files.literal(f"{self.path}/{upload.path}") for upload in uploads
        ]
        return self.spark.read.text(escaped_paths, recursiveFileLookup=True).selectExpr(
            f"{path_expr} AS path",
            "_metadata.file_size AS size",
            "unix_micros(_metadata.file_modification_time) AS modified_micros",
            "false AS unreadable",
            "value AS raw_data",
        )

    def _read_by_file(self, uploads: Sequence[Upload]) -> DataFrame:
        """Stream each file in a single task, rebalancing before parsing if one large file would cause skew."""
        folder = self.path
        multiline = self.multiline
        parallelism = self.spark.sparkContext.defaultParallelism
        paths, sizes, _ = zip(*sorted(uploads, key=lambda upload: -upload.size))
        num_tasks = min(len(paths), max(parallelism, sum(sizes) // _BYTES_PER_TASK))

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for task_index in (
                index for batch in batches for index in batch["id"].to_pylist()
            ):
                for path in paths[task_index::num_tasks]:
                    yield from _read_document_batches(folder, path, multiline)

        documents = self.spark.range(num_tasks, numPartitions=num_tasks).mapInArrow(
            read_partition, _TEXT_SCHEMA
        )
        documents = documents.withColumn("raw_data", col("raw_data").cast("string"))
        return (
            documents.hint("rebalance")
            if sizes[0] > max(sum(sizes) / parallelism, LARGE_FILE_BYTES)
            else documents
        )


def _read_document_batches(
    folder: str, path: str, multiline: bool
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_file_system(folder)
    full_path = f"{root}/{path}"
    size_and_mtime = get_size_and_mtime(file_system.get_file_info(full_path))

    def to_record_batch(
        documents: list[bytes | None], unreadable: bool = False
    ) -> pa.RecordBatch:
        metadata = [
            pa.repeat(value, len(documents))
            for value in (path, *size_and_mtime, unreadable)
        ]
        return pa.record_batch(
            [*metadata, pa.array(documents, pa.binary())],
            [*Upload._fields, "unreadable", "raw_data"],
        )

    try:
        yield from map(to_record_batch, read_upload(file_system, full_path, multiline))
        yield to_record_batch([b""])
    except CorruptUploadError:
        yield to_record_batch([b""], unreadable=True)
    if get_size_and_mtime(file_system.get_file_info(full_path)) != size_and_mtime:
        raise OSError(f"{path} changed while it was being read")
