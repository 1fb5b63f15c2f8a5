"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

import re
from collections.abc import Callable
from functools import lru_cache

from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple[JavaClass, JavaObject]:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


@lru_cache(maxsize=256)
def _resolve_path(context: SparkContext, path: str) -> tuple[JavaObject, JavaObject]:
    path_class, hadoop_conf = _get_hadoop_handles(context)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, path)
    return file_system.makeQualified(hadoop_path).toString()


def literal(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of a folder's entire contents."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def make_temporary_folder(spark: SparkSession, folder: str) -> Callable[[], object]:
    """Create a new folder that is deleted when the Spark application exits; return a callback to delete it earlier."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, folder)
    if file_system.exists(hadoop_path):
        raise FileExistsError(folder)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"could not create {folder}")
    file_system.deleteOnExit(hadoop_path)
    return lambda: file_system.delete(
        hadoop_path, True
    ) and file_system.cancelDeleteOnExit(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    file_system, hadoop_path = _resolve_path(spark.sparkContext, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    file_system, source_path = _resolve_path(spark.sparkContext, source)
    _, target_path = _resolve_path(spark.sparkContext, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
    # Detect a race: if the target folder was created concurrently, Hadoop has moved the source into it.
    if exists(spark, f"{target}/{source_path.getName()}"):
        raise FileExistsError(target)
