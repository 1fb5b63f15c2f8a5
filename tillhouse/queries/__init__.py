"""Registry of named jobs and reports, each a function taking `(spark, data_dir)`.

`data_dir` is a warehouse or an extract (see `tillhouse.queries.extract`) and is treated as read-only. Jobs that write
use a warehouse in scratch space, so every query is a safe dry run of the real job. Where a result can be expressed in
SQL, `sql/` has an independent DuckDB implementation with the same name.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    analytics,
    exchange,
    learning,
    loading,
    refining,
    runs,
    streams,
    upkeep,
)


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries, keyed by function name."""
    return {
        name: member
        for module in (
            loading,
            refining,
            runs,
            upkeep,
            exchange,
            streams,
            analytics,
            learning,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
