"""Tests for bronze ingestion of landing files. Uploads are synthetic and include deliberately malformed lines."""

import bz2
import gzip
import json
import os
from pathlib import Path

import pytest
from pyspark.sql.functions import length, spark_partition_id

from tests.support import (
    bag,
    customer,
    day,
    create_df,
    order,
    settings,
    write_landing_file,
)
from tillhouse import schemas
from tillhouse.plans import bronze, records
from tillhouse.reports import loads
from tillhouse.sources.landing import ORDER_FEED, LandingFolder
from tillhouse.sources.upload_log import replay_uploads


@pytest.fixture
def landing(tmp_path):
    """Create a landing folder whose own path matches the order feed's file pattern."""
    landing_dir = tmp_path / "orders.json [in] 1+1"
    landing_dir.mkdir()
    return landing_dir


def test_routes_files_by_path_relative_to_landing_folder(warehouse, landing):
    customer_files = ["customers.json", "d1/customers 2+2 100%.json.gz"]
    order_files = ["orders/part-1.jsonl"]
    for name in [
        *customer_files,
        *order_files,
        "customers_orders.json",
        "products.json",
        "customers.csv",
        "ORDERS.JSON",
    ]:
        write_landing_file(landing, name, ["{}"])
    bronze.ingest(warehouse, str(landing), day(1))
    for table, names in (
        (warehouse.customers_raw, customer_files),
        (warehouse.orders_raw, order_files),
    ):
        assert bag(table.read()) == bag(
            ("{}", name, day(1)) for name in [*names, "customers_orders.json"]
        )


def test_skips_malformed_lines_and_loads_valid_lines_verbatim(warehouse, landing):
    valid_lines = [
        customer(1, nickname="é"),
        customer(1, nickname="é"),
        "[1.0]",
        "null",
    ]
    write_landing_file(
        landing,
        "customers.json",
        ['{"customer_id": 1', "", *valid_lines, "{'a': 1}", "{} {}"],
    )
    bronze.ingest(warehouse, str(landing), day(1))
    assert bag(warehouse.customers_raw.read().select("raw_data")) == bag(
        zip(valid_lines)
    )


def test_loads_each_upload_once_despite_reused_name_or_old_mtime(warehouse, landing):
    bronze.ingest(warehouse, str(landing), day(0))
    write_landing_file(landing, "orders.json", [order(1)])
    write_landing_file(landing, "kept/orders.json", [order(2)])
    bronze.ingest(warehouse, str(landing), day(1))
    write_landing_file(landing, "orders.json", [order(3)])
    write_landing_file(landing, "copied/orders.json", [order(4)])
    os.utime(landing / "copied/orders.json", (1e9, 1e9))
    bronze.ingest(warehouse, str(landing), day(2))
    snapshot_before = warehouse.orders_raw.snapshot()
    bronze.ingest(warehouse, str(landing), day(3))

    raw_df = warehouse.orders_raw.read().select("raw_data", "loaded_at")
    assert bag(raw_df) == bag(
        [(order(1), day(1)), (order(2), day(1)), (order(3), day(2)), (order(4), day(2))]
    )
    assert warehouse.orders_raw.snapshot() == snapshot_before


def test_does_not_open_already_loaded_or_unmatched_files(warehouse, landing):
    loaded_file = landing / "old/orders.json.gz"
    write_landing_file(landing, "old/orders.json.gz", [order(1)])
    os.utime(loaded_file, (1e9, 1e9))
    bronze.ingest(warehouse, str(landing), day(1))

    for path in (loaded_file, landing / "products.json.gz"):
        path.write_bytes(b"?" * loaded_file.stat().st_size)
    os.utime(loaded_file, (1e9, 1e9))
    write_landing_file(landing, "orders.json", [order(2)])
    os.utime(landing / "orders.json", (1e8, 1e8))
    bronze.ingest(warehouse, str(landing), day(2))
    assert bag(warehouse.orders_raw.read().select("raw_data")) == bag(
        [(order(1),), (order(2),)]
    )
    outcomes_df = bronze.read_upload_outcomes(warehouse).select("run_at", "unreadable")
    assert bag(outcomes_df) == bag([(day(1), False), (day(2), False)])


def test_loads_files_with_unusual_names_and_records_names_verbatim(warehouse, landing):
    names = [
        "_orders.json",
        "_eu/orders.json",
        ".orders.json",
        "orders-2025-07-09T05:00:00.json",
        "a=1/orders.json",
    ]
    names += [
        "x/orders.json.volume-1",
        "%%orders.json",
        "orders.json.bz2",
        "{é}*/orders\\?.json",
    ]
    for name in names:
        write_landing_file(landing, name, [order(1)])
    (landing / "p orders.json.bz2").write_bytes(
        bz2.compress(f"\ufeff{order(1)}\r\n".encode())
    )
    bronze.ingest(warehouse, str(landing), day(1))
    assert bag(warehouse.orders_raw.read()) == bag(
        (order(1), name, day(1)) for name in [*names, "p orders.json.bz2"]
    )


def test_loads_and_parses_valid_json_exceeding_spark_parser_limits(spark, warehouse):
    fields = [
        '"name": "' + "x" * 20_000_001 + '\\n"',
        '"deep": ' + "[" * 1000 + "]" * 1000,
        '"long": ' + "9" * 1001,
    ]
    fields.append('"' + "n" * 50_001 + '": 1')
    valid = [
        f'{{{field}, "customer_id": {customer_id}}}'
        for customer_id, field in enumerate(fields)
    ]
    invalid = [
        valid[1][:-1],
        valid[2] + " 1",
        valid[2].replace("long", "customer\\u005fid"),
        valid[1].replace("[]", "[}"),
    ]
    log_df = create_df(
        spark,
        schemas.UPLOAD_LOG,
        [(n, "customers.json", day(0), line) for n, line in enumerate(valid + invalid)],
    )
    bronze.ingest(warehouse, *next(replay_uploads(log_df, [day(1)])))

    raw_df = warehouse.customers_raw.read()
    parsed_df = records.customer_records(raw_df).select("customer_id", length("name"))
    assert bag(parsed_df) == bag([(0, 20_000_002), (1, None), (2, None), (3, None)])
    assert bag(
        loads.upload_history(log_df, [day(1)]).select("good_lines", "bad_lines")
    ) == bag([(4, 4)])
    path_counts = dict(
        loads.schema_drift({"customers_raw": raw_df})
        .select("path", "documents")
        .collect()
    )
    assert (
        len(path_counts),
        path_counts["$.customer_id"],
        path_counts["$.deep" + "[]" * 999],
    ) == (1005, 4, 1)


def test_multiline_mode_loads_only_top_level_documents(warehouse, landing):
    values = [
        json.loads(order(1, items=[('}"{[', 1, 1), ("ink", 1, 1)])),
        [[1], {}],
        "text",
        5,
        {"after": "a cut"},
    ]
    pretty_docs = [
        json.dumps(value, indent=indent)
        for value, indent in zip(values, (2, 0, 0, 0, 1))
    ]
    missing_comma_lines = [
        "{",
        '"items": [',
        '{"a": 1}',
        '{"a": 2}',
        '{"a": 3}',
        "]",
        "}",
    ]
    lines = ["{oops}", *pretty_docs[:2], "", *missing_comma_lines, *pretty_docs[2:4]]
    lines += ['{"cut": {"off": "he', pretty_docs[4], '{"items":[', "{}"]
    for name in ("orders.json", "orders.json.gz"):
        write_landing_file(landing, name, lines)
    bronze.ingest(warehouse, str(landing), day(1), multiline=True)
    assert bag(warehouse.orders_raw.read().select("raw_data")) == bag(
        zip(2 * pretty_docs)
    )


@pytest.mark.parametrize(
    ("name", "expected"), [("orders.json.gz", [25, 25, 25, 26]), ("orders.json", [100])]
)
def test_repartitions_only_when_one_gzip_file_dominates(
    spark, landing, monkeypatch, name, expected
):
    monkeypatch.setattr("tillhouse.sources.landing.LARGE_FILE_BYTES", 1)
    write_landing_file(landing, name, map(order, range(100)))
    folder = LandingFolder(spark, str(landing))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        by_partition = folder.texts(folder.uploads(ORDER_FEED)).groupBy(
            spark_partition_id()
        )
        assert (
            sorted(row_count for _, row_count in by_partition.count().collect())
            == expected
        )


def test_log_replay_writes_one_file_per_upload_regardless_of_size(spark, warehouse):
    large_upload = [
        (n, "_a/orders.json.gz", day(0.5), str(n)) for n in range(100, 120_100)
    ]
    small_uploads = [
        (50, "customers.json", day(0.1), "1"),
        (52, "customers.json", day(0.2), "3"),
    ]
    log_df = create_df(
        spark,
        schemas.UPLOAD_LOG,
        [*large_upload[::-1], *small_uploads, (51, "customers.json", day(0.2), "2")],
    )
    [(landing_uri, run_time)] = replay_uploads(log_df, [day(1)])
    bronze.ingest(warehouse, landing_uri, run_time)

    landing_dir = Path(landing_uri.removeprefix("file:"))
    [orders_file] = (landing_dir / "_a").iterdir()
    assert (landing_dir / "customers.json").read_text() == "2\n3\n"
    assert gzip.decompress(orders_file.read_bytes()).decode().splitlines() == [
        text for *_, text in large_upload
    ]
    assert bag(warehouse.orders_raw.read()) == bag(
        (text, name, day(1)) for _, name, _, text in large_upload
    )
