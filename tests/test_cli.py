"""End-to-end tests of operator CLI workflows, using synthetic uploads."""

from pathlib import Path

import pytest

from tests.awkward import write_extract
from tests.support import bag, customer, day, fact, order, write_landing_file, version
from tillhouse import cli
from tillhouse.plans.archive import MonthlyArchive
from tillhouse.plans.warehouse import Warehouse


@pytest.fixture
def shell(spark, warehouse, capsys):
    """Provide a helper that runs a CLI command on the warehouse, checks its exit status and returns its output."""

    def run_command(command, *args, status=0):
        assert cli.main([command, warehouse.root, *map(str, args)], spark) == status
        return "".join(capsys.readouterr())

    return run_command


def test_adopts_and_repairs_inconsistent_warehouse(shell, tmp_path):
    versions = [version(1, day(1)), version(1, day(2)), version(None, day(1))]
    extract = write_extract(
        tmp_path,
        {"dim_customers": versions, "fact_orders": [fact(1), fact(2, customer_id=9)]},
    )
    shell("setup", "--adopt", extract)
    assert "FAILED no_duplicate_active_records: 1" in shell(
        "check", "--quarantine", status=1
    )
    for command in (
        "repair-history",
        "infer-members",
        "infer-members",
        "refresh",
        "compact",
    ):
        shell(command)
    assert "FAILED" not in shell("check")

    retired_dirs = [
        line.removeprefix("file:") for line in shell("retired").splitlines()
    ]
    assert retired_dirs
    for path in (
        path for folder in retired_dirs for path in Path(folder).glob("*.parquet")
    ):
        path.write_bytes(b"deliberately unreadable")
    join_query = "SELECT sum(total_spent) FROM gold_customer_summary JOIN silver_dim_customers USING (customer_id)"
    assert "10.0" in shell("sql", join_query)
    assert "2025-07-01" in shell("query", "sales_timeline")


def test_query_accepts_date_and_threshold_parameters(shell, tmp_path):
    shell(
        "setup",
        "--adopt",
        write_extract(
            tmp_path, {"dim_customers": [version(key, day(400)) for key in (71, 72)]}
        ),
    )
    assert "added" not in shell("query", "dimension_diff_between_runs")
    assert "added" in shell(
        "query", "dimension_diff_between_runs", "--set", "after=2027-01-01"
    )
    assert (
        shell("query", "sample_customers", "--set", "size=1", "--set", "seed=3").count(
            "Ada One"
        )
        == 1
    )
    for invalid_param in ("colour=red", "size=many"):
        with pytest.raises(SystemExit, match="sample_customers"):
            shell("query", "sample_customers", "--set", invalid_param)
    shell("backfill", "channel=channel")
    assert "channel" in shell("sql", "SELECT * FROM silver_fact_orders")
    shell("erase", "2027-01-01")
    assert "Ada One" not in shell("sql", "SELECT * FROM silver_dim_customers")


def test_strict_run_fails_on_invalid_value_and_preserves_backlog(shell, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_file(landing_dir, "customers.json", [customer(1)])
    write_landing_file(
        landing_dir, "orders.json", [order(1, items=[("pen", "n/a", 1)])]
    )
    assert "price = 'n/a'" in shell(
        "run", landing_dir, "--strict", "--run-time", day(1), status=1
    )
    assert "|orders_raw   |true" in shell("backlog")
    assert "|orders_raw   |true" in shell("query", "check_streams")
    assert "customers.json" in shell("uploads")
    shell("stream", "all")
    assert "true" not in shell("backlog")
    assert "Ada One" in shell("sql", "SELECT * FROM gold_customer_summary")
    assert "2025-07-01" in shell("sql", "SELECT * FROM gold_daily_sales")


def test_archives_warehouse_and_rebuilds_from_exported_feeds(spark, shell, tmp_path):
    extract = write_extract(
        tmp_path,
        {"dim_customers": [version(1, day(1))], "fact_orders": [fact(1), fact(2)]},
    )
    shell("setup", "--copy", extract)
    shell("setup", "--copy", extract)
    shell("archive", tmp_path / "archive")
    shell("export", tmp_path / "feeds")
    assert MonthlyArchive(spark, str(tmp_path / "archive")).read().count() == 2

    target_root = str(tmp_path / "successor")
    assert cli.main(["ingest", target_root, str(tmp_path / "feeds")], spark) == 0
    assert cli.main(["rebuild", target_root], spark) == 0
    assert bag(Warehouse(spark, target_root).customer_summary.read()) == bag(
        [(1, "Ada One", 10.0, 2, day(1), day(1))]
    )
