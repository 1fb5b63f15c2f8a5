"""Run the warehouse's jobs from a shell or a scheduler. The exit status is 1 if the data fails a check."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc

from tillhouse import queries
from tillhouse.functions.times import at
from tillhouse.plans import bronze, erasure, feeds, gold, maintenance, quality
from tillhouse.plans.archive import MonthlyArchive
from tillhouse.plans.daily_run import RetryPolicy, run_daily
from tillhouse.plans.records import ConversionError
from tillhouse.plans.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse
from tillhouse.queries import extract
from tillhouse.session import build_session
from tillhouse.streaming import monitors, upkeep
from tillhouse.streaming.running import await_all

STREAMING_JOBS = {
    "all": upkeep.maintain_all,
    "dim_customers": upkeep.maintain_dimension,
    "fact_orders": upkeep.maintain_facts,
    "daily_sales": upkeep.maintain_daily_sales,
    "customer_summary": upkeep.maintain_customer_summary,
    "latest_customers": lambda warehouse, interval: monitors.LatestCustomers(
        warehouse
    ).start(interval),
    "load_quality": lambda warehouse, interval: monitors.LoadQuality(warehouse).start(
        interval
    ),
    "awaited_customers": lambda warehouse, interval: monitors.LateArrivingCustomers(
        warehouse
    ).start(interval),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.action(Warehouse(spark or build_session(), options.warehouse), options)
    except quality.QualityGateError as exc:
        _print_report(exc.report)
        return 1
    except ConversionError as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0


def _setup(warehouse: Warehouse, options: Namespace) -> None:
    """Create the layers, tables and change streams, and optionally import existing data."""
    warehouse.create()
    if options.adopt:
        extract.adopt(warehouse, options.adopt, *LAYER_BY_TABLE)
    if options.copy:
        empty_tables = [
            name for name, table in warehouse.tables.items() if table.read().isEmpty()
        ]
        warehouse.take_over(
            {
                name: extract.read(warehouse.spark, options.copy, name)
                for name in empty_tables
            }
        )


def _run(warehouse: Warehouse, options: Namespace) -> None:
    """Run the daily pipeline, from landed files to validated marts."""
    report = run_daily(
        warehouse.spark,
        options.landing,
        warehouse.root,
        options.run_time,
        strict=options.strict,
        as_written=options.as_written,
        multiline=options.multiline,
        retry=RetryPolicy(options.retries, options.retry_pause),
    )
    _print_report(report)


def _ingest(warehouse: Warehouse, options: Namespace) -> None:
    """Load landed files into the raw tables only, for streaming jobs to consume."""
    bronze.ingest(warehouse, options.landing, options.run_time, options.multiline)


def _uploads(warehouse: Warehouse, options: Namespace) -> None:
    """Show the outcome of each upload, latest run first, with unreadable files first within each run."""
    outcomes = bronze.read_upload_outcomes(warehouse)
    _write_or_show(
        outcomes.orderBy(
            desc("run_at"), desc("unreadable"), desc("skipped_lines"), "file_name"
        ),
        options,
    )


def _stream(warehouse: Warehouse, options: Namespace) -> None:
    """Stream updates from the raw tables into one table, or into all silver and gold tables."""
    await_all(STREAMING_JOBS[options.job](warehouse, options.interval))


def _backlog(warehouse: Warehouse, _: Namespace) -> None:
    """Show the backlog of changes that the silver layer has not consumed yet."""
    warehouse.backlog().show(truncate=False)


def _check(warehouse: Warehouse, options: Namespace) -> None:
    """Run the quality checks."""
    if options.quarantine:
        for table_name in LAYERS["silver"]:
            quality.quarantine_invalid_rows(warehouse, table_name)
    _print_report(quality.enforce(warehouse))


def _refresh(warehouse: Warehouse, options: Namespace) -> None:
    """Recompute both marts from the facts and upsert them."""
    if options.touched:
        gold.refresh_touched_days(warehouse)
        gold.refresh_touched_customers(warehouse)
    else:
        gold.refresh_daily_sales(warehouse)
        gold.refresh_customer_summary(warehouse)


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Compact the small files that frequent loads leave in the silver tables."""
    maintenance.compact_silver(warehouse)


def _rebuild(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the silver and gold layers from the raw tables."""
    _print_report(maintenance.rebuild_from_bronze(warehouse))


def _rollback(warehouse: Warehouse, options: Namespace) -> None:
    """Restore silver to an earlier run and rebuild the marts."""
    maintenance.roll_back(warehouse, options.run_time)


def _repair_history(warehouse: Warehouse, _: Namespace) -> None:
    """Merge redundant customer versions and make their validity intervals contiguous."""
    maintenance.repair_history(warehouse)


def _rebuild_history(warehouse: Warehouse, _: Namespace) -> None:
    """Rebuild the customer dimension by event time, using each document's update timestamp."""
    maintenance.rebuild_history_by_event_time(warehouse)


def _infer_members(warehouse: Warehouse, _: Namespace) -> None:
    """Add inferred members for customers who have orders but are missing from the dimension."""
    maintenance.add_inferred_members(warehouse)


def _correct_orders(warehouse: Warehouse, options: Namespace) -> None:
    """Replace the line items of each re-sent order with those from its latest document."""
    maintenance.apply_corrections(
        warehouse,
        warehouse.orders_raw.read().where(col("loaded_at") > at(options.since)),
    )


def _backfill(warehouse: Warehouse, options: Namespace) -> None:
    """Add columns to the fact table and backfill them from fields of the raw order documents."""
    maintenance.backfill_order_fields(warehouse, dict(options.fields))


def _erase(warehouse: Warehouse, options: Namespace) -> None:
    """Erase lapsed customers' personal data and list the stale folders that must be deleted to complete the erasure."""
    erasure.erase_customers(
        warehouse, erasure.find_lapsed_customers(warehouse, options.cutoff)
    )
    for path in erasure.list_stale_copies(warehouse):
        print(path)


def _archive(warehouse: Warehouse, options: Namespace) -> None:
    """Write the facts to one verified folder per order month."""
    MonthlyArchive(warehouse.spark, options.folder).write(warehouse.fact_orders.read())


def _export(warehouse: Warehouse, options: Namespace) -> None:
    """Export the current customers and all orders in the loader's feed format."""
    feeds.write_feed(
        feeds.build_customer_documents(warehouse.dim_customers.read()),
        f"{options.folder}/customers.json",
    )
    feeds.write_feed(
        feeds.build_order_documents(warehouse.fact_orders.read()),
        f"{options.folder}/orders.json",
    )


def _retired(warehouse: Warehouse, _: Namespace) -> None:
    """List the folders that later writes have replaced, for a clean-up job to remove."""
    for path in warehouse.retired_paths():
        print(path)


def _sql(warehouse: Warehouse, options: Namespace) -> None:
    """Run a SQL statement on views named like silver_dim_customers."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _query(warehouse: Warehouse, options: Namespace) -> None:
    """Run a named report, or dry-run a named job, on a warehouse or an extract without modifying it."""
    query = queries.by_name()[options.name]
    arg_types = {
        name: parameter.annotation
        for name, parameter in list(inspect.signature(query).parameters.items())[2:]
    }
    try:
        arguments = {
            name: _convert_argument(text, arg_types[name]) for name, text in options.set
        }
    except KeyError as exc:
        raise SystemExit(
            f"{options.name} has no argument {exc}; it takes {', '.join(arg_types) or 'none'}"
        ) from None
    except ValueError as exc:
        raise SystemExit(f"{options.name}: {exc}") from None
    _write_or_show(query(warehouse.spark, warehouse.root, **arguments), options)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _convert_argument(text: str, arg_type: type) -> object:
    """Convert a command-line argument to the type annotated on the query parameter."""
    origin = get_origin(arg_type)
    type_args = get_args(arg_type)
    if origin is UnionType:
        return _convert_argument(text, type_args[0])
    if origin is Mapping:
        return {
            name: _convert_argument(value, type_args[1])
            for name, value in map(_parse_assignment, text.split(","))
        }
    if origin:
        return tuple(_convert_argument(part, type_args[0]) for part in text.split(","))
    if arg_type is bool:
        return bool(["false", "true"].index(text.lower()))
    return (
        arg_type.fromisoformat(text) if arg_type in (date, datetime) else arg_type(text)
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _print_report(report: Sequence[Row]) -> None:
    for check in report:
        print(
            f"{'passed' if check.passed else 'FAILED'} {check.check_name}: {check.violations} violations"
        )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable[[Warehouse, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument("warehouse", help="root folder of the warehouse")
        subparser.set_defaults(action=action)
        return subparser

    source_group = add_command("setup", _setup).add_mutually_exclusive_group()
    source_group.add_argument(
        "--copy",
        metavar="EXTRACT",
        help="copy an extract into the tables that are still empty",
    )
    source_group.add_argument(
        "--adopt", metavar="EXTRACT", help="use an extract's files where they lie"
    )

    run_parser = add_command("run", _run)
    for load_parser in (run_parser, add_command("ingest", _ingest)):
        load_parser.add_argument("landing", help="folder that senders upload to")
        load_parser.add_argument(
            "--run-time",
            type=datetime.fromisoformat,
            default=datetime.now(),
            help="default: now",
        )
        load_parser.add_argument(
            "--multiline",
            action="store_true",
            help="let a document span any number of lines",
        )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="fail on an unconvertible value instead of storing null",
    )
    run_parser.add_argument(
        "--as-written",
        action="store_true",
        help="give plain SQL's results, double counting included",
    )
    run_parser.add_argument("--retries", type=int, default=RetryPolicy.times)
    run_parser.add_argument(
        "--retry-pause",
        type=float,
        default=RetryPolicy.pause_seconds,
        metavar="SECONDS",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--interval",
        help='keep running at this pace, such as "5 minutes"; default: catch up and end',
    )

    add_command("backlog", _backlog)
    add_command("check", _check).add_argument(
        "--quarantine", action="store_true", help="also store the offending rows"
    )
    add_command("refresh", _refresh).add_argument(
        "--touched",
        action="store_true",
        help="only the days and customers touched since the last such refresh",
    )
    add_command("compact", _compact)
    add_command("rebuild", _rebuild)
    add_command("rollback", _rollback).add_argument(
        "run_time", type=datetime.fromisoformat, help="the last run to keep"
    )
    add_command("repair-history", _repair_history)
    add_command("rebuild-history", _rebuild_history)
    add_command("infer-members", _infer_members)
    add_command("correct-orders", _correct_orders).add_argument(
        "--since",
        type=datetime.fromisoformat,
        default=datetime.min,
        help="use only documents loaded after this",
    )
    add_command("backfill", _backfill).add_argument(
        "fields", nargs="+", type=_parse_assignment, metavar="COLUMN=FIELD"
    )
    add_command("erase", _erase).add_argument(
        "cutoff", type=datetime.fromisoformat, help="spare those who ordered since"
    )
    add_command("archive", _archive).add_argument("folder")
    add_command("export", _export).add_argument("folder")
    add_command("retired", _retired)

    sql_parser = add_command("sql", _sql)
    query_parser = add_command("query", _query)
    sql_parser.add_argument("statement")
    query_parser.add_argument(
        "name", choices=queries.by_name(), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_assignment,
        metavar="NAME=VALUE",
        help="an argument of the query, such as cutoff=2026-01-01; a list is separated by commas",
    )
    for read_parser in (sql_parser, query_parser, add_command("uploads", _uploads)):
        read_parser.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        read_parser.add_argument(
            "--output", metavar="FOLDER", help="write all rows as Parquet instead"
        )
    return parser
