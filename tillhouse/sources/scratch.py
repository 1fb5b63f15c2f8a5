"""Intermediate results persisted to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_callbacks: ContextVar[list[Callable[[], object]]] = ContextVar("removals")


def get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return context.getCheckpointDir()


def _create_folder(
    spark: SparkSession, callbacks: list[Callable[[], object]]
) -> tuple[str, Callable[[], object]]:
    folder = files.qualify_path(
        spark, f"{get_shared_folder(spark)}/tillhouse-{uuid.uuid4().hex}"
    )
    cleanup = files.make_temporary_folder(spark, folder)
    callbacks.append(cleanup)
    return folder, cleanup


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(
        files.literal(f"{folder}/rows")
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the shared checkpoint folder, kept until its `scratch_scope` or the application ends."""
    return _create_folder(spark, _cleanup_callbacks.get([]))[0]


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and read it back.

    This computes it once, truncates its lineage and gives the optimizer accurate size statistics.
    """
    return _materialize_to_parquet(rows, create_scratch_folder(rows.sparkSession))


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike `materialize`, this preserves partitioning and row order."""
    spark = rows.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return rows.checkpoint()


class IterationState:
    """State of an iterative computation that keeps only the latest iteration in scratch space.

    The final iteration is kept until the `scratch_scope` in which the state was created exits.
    """

    def __init__(self) -> None:
        self._scope = _cleanup_callbacks.get([])
        self._remove_latest: Callable[[], object] = lambda: None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, then delete the previous one."""
        folder, cleanup = _create_folder(rows.sparkSession, self._scope)
        materialized_df = _materialize_to_parquet(rows, folder)
        self._remove_latest()
        self._remove_latest = cleanup
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that the current thread created inside the block.

    Long-running jobs would otherwise fill up the shared folder.
    """
    callbacks = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for cleanup in callbacks:
            cleanup()


@contextmanager
def computed_once(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for the duration of a block, which runs in its own `scratch_scope`."""
    with scratch_scope():
        yield materialize(rows)
