"""End-to-end daily runs over the extract's uploads. A failed quality gate is logged and doesn't block the next run."""

import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.daily_run import RetryPolicy, run_daily
from tillhouse.plans.quality import QualityGateError
from tillhouse.plans.warehouse import LAYER_BY_TABLE, Warehouse
from tillhouse.queries.extract import (
    UPLOAD_LOG,
    UPLOAD_RUN_TIMES,
    read,
    create_scratch_warehouse,
)
from tillhouse.sources.upload_log import replay_uploads

log = logging.getLogger(__name__)


class _SimulatedFailure(Exception):
    """Injected failure that aborts a run partway through to test recovery."""


def daily_run_from_empty(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = UPLOAD_RUN_TIMES
) -> DataFrame:
    """Run an initial and an incremental load on an empty warehouse and return the daily sales mart."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for landing, run_time in replay_uploads(
        read(spark, data_dir, UPLOAD_LOG), run_times
    ):
        _run_pipeline(warehouse, landing, run_time)
    return warehouse.daily_sales.read()


def daily_run_incremental(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = UPLOAD_RUN_TIMES
) -> DataFrame:
    """Run the daily loads on top of the existing history and backlog, and return the customer mart."""
    warehouse = create_scratch_warehouse(spark, data_dir, *LAYER_BY_TABLE)
    for landing, run_time in replay_uploads(
        read(spark, data_dir, UPLOAD_LOG), run_times
    ):
        _run_pipeline(warehouse, landing, run_time)
    return warehouse.customer_summary.read()


def daily_run_as_written(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = UPLOAD_RUN_TIMES
) -> DataFrame:
    """Load an empty warehouse with plain SQL semantics and return the customer mart, for a side-by-side migration."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for landing, run_time in replay_uploads(
        read(spark, data_dir, UPLOAD_LOG), run_times
    ):
        _run_pipeline(warehouse, landing, run_time, as_written=True)
    return warehouse.customer_summary.read()


def daily_run_restart(
    spark: SparkSession, data_dir: str, run_times: Sequence[datetime] = UPLOAD_RUN_TIMES
) -> DataFrame:
    """Test recovery by aborting and restarting the last run twice, then return the control totals of all six tables.

    The first failure occurs with only one raw table written, the second after silver is written but before the
    stream offsets are committed. A final run follows a day later with no new data.
    """
    warehouse = create_scratch_warehouse(spark, data_dir)
    for landing, run_time in replay_uploads(
        read(spark, data_dir, UPLOAD_LOG), run_times
    ):
        if run_time == run_times[-1]:
            _run_pipeline(warehouse, landing, run_time, stop_before="ingest_orders")
            _run_pipeline(warehouse, landing, run_time, stop_before="record_positions")
        _run_pipeline(warehouse, landing, run_time)
    _run_pipeline(warehouse, landing, run_times[-1] + timedelta(days=1))
    return warehouse.control_totals()


def _run_pipeline(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    stop_before: str | None = None,
    as_written: bool = False,
) -> None:
    def maybe_inject_failure(step: str) -> None:
        if step == stop_before:
            raise _SimulatedFailure(step)

    options = {
        "as_written": as_written,
        "retry": RetryPolicy(pause_seconds=0),
        "before_step": maybe_inject_failure,
    }
    try:
        run_daily(warehouse.spark, landing, warehouse.root, run_time, **options)
    except _SimulatedFailure as exc:
        log.info("the run of %s was stopped before %s", run_time, exc)
    except QualityGateError as exc:
        log.warning("the run of %s failed: %s", run_time, exc)
