"""Create a Spark session and run independent jobs on it concurrently."""

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    # Joins rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # When a batch has too many ids to broadcast, prune historical rows with a Bloom filter of at most 64 MB.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "512m",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "50000000",
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": "50000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**29),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**29),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each run generates several hundred classes. These two settings let later runs and micro-batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library defaults. If `master` is omitted, it is taken from `spark-submit`."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def register_pickle_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run the jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so no writes are left in progress.
    """
    if len(jobs) < 2:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
