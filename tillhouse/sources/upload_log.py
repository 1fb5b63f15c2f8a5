"""Replay an upload log, which has one row per line: `line_id`, `file_name`, `uploaded_at` and `line_text`.

Rows with the same file name and upload time form one upload. Replaying the log restores a landing folder to its
state at the time of each run, so that past runs can be reproduced against real files.
"""

import gzip
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, shiftright, when

from tillhouse.functions.times import at
from tillhouse.operators.joins import lookup_join
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.upload_files import write_upload

register_pickle_by_value(__name__)

UPLOAD_KEY = ("file_name", "uploaded_at")

_GZIP_LEVEL = 1
# Line IDs within a chunk differ only in this many low-order bits.
_CHUNK_BITS = 13


def next_run_time(run_times: Sequence[datetime]) -> Column:
    """Return the first run time at or after each row's `uploaded_at`, falling back to the last run time."""
    earlier_runs = (
        when(col("uploaded_at") <= at(run_time), at(run_time))
        for run_time in run_times[:-1]
    )
    return coalesce(*earlier_runs, at(run_times[-1]))


def replay_uploads(
    log_df: DataFrame, run_times: Sequence[datetime], folder: str | None = None
) -> Iterator[tuple[str, datetime]]:
    """For each run, write its uploads to the landing folder, then yield the folder and the run time.

    The folder is in scratch space and defaults to a new one. Each upload becomes one file with its original name,
    gzipped if that ends in `.gz`. Chunks are sorted and compressed in parallel; the writing task only concatenates them.
    """
    spark = log_df.sparkSession
    log_df = log_df.withColumn("run", next_run_time(run_times))
    folder, staging_folder = folder or create_scratch_folder(
        spark
    ), create_scratch_folder(spark)
    latest_uploads_df = (
        log_df.groupBy("run", "file_name")
        .agg(F.max("uploaded_at").alias("uploaded_at"))
        .drop("run")
    )
    chunk_key = ("run", "file_name", "piece")
    chunks_df = materialize(
        lookup_join(log_df, latest_uploads_df, UPLOAD_KEY, "inner")
        .withColumn("piece", shiftright("line_id", _CHUNK_BITS))
        .repartition(*chunk_key)
        .sortWithinPartitions(*chunk_key, "line_id")
        .select(
            *chunk_key,
            "line_id",
            concat("line_text", lit("\n")).cast("binary").alias("line")
        )
        .mapInArrow(
            _encode_file_chunks,
            "run timestamp_ntz, file_name string, line_id long, content binary",
        )
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file_name"].to_pylist(), batch["content"].to_pylist())
        )
        for name, chunks in groupby(rows, itemgetter(0)):
            write_upload(folder, name, map(itemgetter(1), chunks), staging_folder)
            yield pa.record_batch({"file_name": [name]})

    for run_time in run_times:
        run_df = chunks_df.where(col("run") == at(run_time)).repartition("file_name")
        written_df = run_df.sortWithinPartitions("file_name", "line_id").mapInArrow(
            write_files, "file_name string"
        )
        written_df.write.format("noop").mode("append").save()
        yield folder, run_time


def _encode_file_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode consecutive lines as file chunks. Concatenated gzip members form a valid gzip file."""
    for batch in batches:
        group_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("run", "file_name", "piece")
        )
        offsets = sorted({0}.union(*group_ends))
        first_rows = batch.select(["run", "file_name", "line_id"]).take(offsets[:-1])
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["line"].cast(pa.binary())), b""
        ).to_pylist()
        contents = [
            gzip.compress(chunk, _GZIP_LEVEL) if name.endswith(".gz") else chunk
            for name, chunk in zip(first_rows["file_name"].to_pylist(), chunks)
        ]
        yield first_rows.append_column("content", pa.array(contents, pa.binary()))
