"""Daily pipeline: ingest landed files into raw tables, load silver, refresh the marts and run quality checks.

Each step is atomic and determines its remaining work from persisted state, so failed steps can be retried and
interrupted runs can be restarted safely.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TypeVar

from pyspark.sql import Row, SparkSession

from tillhouse.plans import bronze, catch_up, quality, silver
from tillhouse.plans.records import ConversionError
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_in_parallel
from tillhouse.sources.landing import CUSTOMER_FEED, ORDER_FEED, LandingFolder

T = TypeVar("T")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of retries for a failed step and the delay between attempts."""

    times: int = 2
    pause_seconds: float = 300

    def __call__(self, step: Callable[[], T], name: str = "a step") -> T:
        for _ in range(self.times):
            try:
                return step()
            except (ConversionError, quality.QualityGateError):
                # Data errors are deterministic, so a retry would fail the same way.
                raise
            except Exception:
                log.warning(
                    "%s failed and is tried again in %s s",
                    name,
                    self.pause_seconds,
                    exc_info=True,
                )
                time.sleep(self.pause_seconds)
        return step()


def _log_step(name: str) -> None:
    log.info("starting %s", name)


def run_daily(
    spark: SparkSession,
    landing: str,
    root: str,
    run_time: datetime,
    *,
    strict: bool = False,
    as_written: bool = False,
    multiline: bool = False,
    retry: RetryPolicy = RetryPolicy(),
    before_step: Callable[[str], None] = _log_step,
) -> list[Row]:
    """Update all six warehouse tables at `root` from a landing folder, creating them if needed.

    Returns the quality report, or raises `QualityGateError` with it; failed checks do not roll back writes. With
    `strict`, a conversion error fails the run. `as_written` uses plain SQL semantics for the dimension and marts.
    `multiline` allows documents to span lines. Uploads that cannot be decompressed are recorded and skipped.
    `before_step` is called with each step's name before it starts, and can raise to abort the run.
    """
    warehouse = Warehouse(spark, root)
    folder = LandingFolder(spark, landing, multiline)

    def run_step(name: str, step: Callable[[], T]) -> T:
        before_step(name)
        return retry(step, name)

    def run_parallel_steps(**steps: Callable[[], None]) -> None:
        run_in_parallel(
            spark, *(partial(run_step, name, step) for name, step in steps.items())
        )

    run_step("create_tables", warehouse.create)
    run_parallel_steps(
        ingest_customers=partial(
            bronze.ingest_feed, warehouse, folder, CUSTOMER_FEED, run_time
        ),
        ingest_orders=partial(
            bronze.ingest_feed, warehouse, folder, ORDER_FEED, run_time
        ),
    )
    # Each silver step checks its change stream and is a no-op if the stream is empty.
    run_parallel_steps(
        load_customers=partial(
            silver.load_customers, warehouse, run_time, strict, as_written
        ),
        load_orders=partial(silver.load_orders, warehouse, run_time, strict),
    )
    run_step("record_positions", partial(silver.record_positions, warehouse))
    # Refresh even if the streams were empty, since the previous run may have stopped between silver and gold.
    run_parallel_steps(
        refresh_daily_sales=partial(
            catch_up.daily_sales, warehouse, as_written, run_time
        ),
        refresh_customer_summary=partial(
            catch_up.customer_summary, warehouse, as_written, run_time
        ),
    )
    return run_step("check_quality", partial(quality.enforce, warehouse))
