"""Check that exported feeds and the archive round-trip without data loss. All rows are synthetic."""

import json
from decimal import Decimal

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import bag, customer, day, fact, create_df, create_raw_df, version
from tillhouse import schemas
from tillhouse.plans import archive, bronze, feeds, records
from tillhouse.plans.archive import ArchiveMismatchError, MonthlyArchive

TABLES = generate_edge_case_tables(seed=3)


def truncate_to_seconds(timestamp):
    return timestamp and timestamp.replace(microsecond=0)


def test_customer_feed_round_trip(spark, warehouse, tmp_path):
    documents_df = feeds.build_customer_documents(
        create_df(spark, schemas.DIM_CUSTOMERS, TABLES["dim_customers"])
    )
    feed_df = feeds.write_feed(documents_df, str(tmp_path / "landing/customers.json"))
    bronze.ingest(warehouse, str(tmp_path / "landing"), day(1))

    expected = [
        (*row[:5], truncate_to_seconds(row[6]))
        for row in TABLES["dim_customers"]
        if row[5]
    ]
    assert bag(
        records.customer_records(warehouse.customers_raw.read().select("raw_data"))
    ) == bag(expected)
    assert bag(feeds.describe_customer_feed(feed_df).drop("document")) == bag(
        (*row[:5], str(row[5])) for row in expected
    )
    assert warehouse.orders_raw.read().isEmpty()


def test_order_feed_round_trip(spark, warehouse, tmp_path):
    documents_df = feeds.build_order_documents(
        create_df(spark, schemas.FACT_ORDERS, TABLES["fact_orders"])
    )
    summary_rows = feeds.describe_order_feed(
        feeds.write_feed(documents_df, str(tmp_path / "landing/orders.json"))
    ).collect()
    bronze.ingest(warehouse, str(tmp_path / "landing"), day(1))

    expected = [
        (*row[:5], truncate_to_seconds(row[6])) for row in TABLES["fact_orders"]
    ]
    loaded_df = records.order_lines(warehouse.orders_raw.read().select("raw_data"))
    assert bag(loaded_df.drop("line_no", "total_item_cost")) == bag(expected)
    assert warehouse.customers_raw.read().isEmpty()

    assert len({row[:3] for row in summary_rows}) == len(summary_rows)
    for row in summary_rows:
        items = json.loads(row.document)["items"]
        units = [item["qty"] for item in items if "qty" in item]
        cents = [
            round(item["price"] * 100) * item["qty"]
            for item in items
            if "qty" in item and "price" in item
        ]
        assert row[3:6] == (
            len(items),
            sum(units) if units else None,
            sum(cents) / 100 if cents else None,
        )


@pytest.mark.usefixtures("either_path")
def test_order_exports_as_one_document_or_size_error_identifies_it(spark):
    facts_df = create_df(
        spark,
        schemas.FACT_ORDERS,
        [fact(1)] * 25 + [fact(None, None, ordered=None)] * 3,
    ).repartition(3)
    summary_df = feeds.describe_order_feed(feeds.build_order_documents(facts_df))
    assert bag(summary_df.select("order_id", "item_count")) == bag([(1, 25), (None, 3)])
    with pytest.raises(
        Exception,
        match='the order {"order_id":1,"customer_id":1,"order_date":"2025-07-01 06:00:00"}',
    ):
        feeds.build_order_documents(facts_df, max_bytes=500).collect()


def test_very_large_order_exports_as_one_document(spark):
    lines_df = spark.range(1_500_001).selectExpr(
        "1L AS order_id",
        "1L AS customer_id",
        "timestamp_ntz'2025-07-01' AS order_date",
        "1L AS qty",
    )
    facts_df = lines_df.selectExpr(
        "*", "string(NULL) AS item_name", "double(NULL) AS price"
    )
    summary_df = feeds.describe_order_feed(feeds.build_order_documents(facts_df))
    assert bag(summary_df.select("item_count", "units")) == bag(
        [(1_500_001, 1_500_001)]
    )


def test_patch_preserves_numbers_not_representable_as_double(spark):
    numeric_fields = f'"big": {"1234567890" * 4}, "huge": 1e400, "fine": [0.{"1" * 50}]'
    raw_df = create_raw_df(
        spark,
        [
            f'{{"customer_id": 1, {numeric_fields}, "loc\\u0061tion": {{{numeric_fields}, "city": null}}}}'
        ],
    )
    versions_df = create_df(
        spark, schemas.DIM_CUSTOMERS, [version(1, day(1), city='"A"')]
    )
    expected_fields = json.loads(f"{{{numeric_fields}}}", parse_float=Decimal)
    actual = json.loads(
        feeds.fill_missing_cities(raw_df, versions_df, day(8)).first().raw_data,
        parse_float=Decimal,
    )
    assert actual == {
        "customer_id": 1,
        **expected_fields,
        "location": {**expected_fields, "city": '"A"'},
        "updated_at": str(day(8)),
    }


def test_patch_changes_only_city_and_updated_at(spark):
    base_document = {
        "customer_id": "1",
        "tags": [1.25, None, {"é\n": ""}],
        "nothing": None,
        "big": 2**70,
    }
    locations = [{"city": None, "country": "X", "zip": 5}, {}, "Aville", None]
    patchable = [
        base_document,
        *(
            {**base_document, "location": location, "updated_at": 1}
            for location in locations
        ),
    ]
    unpatchable = [
        customer(1, city=""),
        customer(2, city=None),
        customer(3, city=None),
        customer(None, city=None),
        "[ 1 ]",
    ]
    city_history = [
        (1, day(1), "Cville"),
        (1, day(2), "Bville"),
        (2, day(1), None),
        (None, day(1), "Aville"),
    ]
    versions = [
        version(customer_id, start, city=city)
        for customer_id, start, city in city_history
    ]
    result_df = feeds.fill_missing_cities(
        create_raw_df(spark, [*map(json.dumps, patchable), *unpatchable]),
        create_df(spark, schemas.DIM_CUSTOMERS, versions),
        day(8),
    )

    def apply_expected_patch(document):
        location = (
            document.get("location")
            if isinstance(document.get("location"), dict)
            else {}
        )
        return {
            **document,
            "location": {**location, "city": "Bville"},
            "updated_at": "2025-07-08 06:00:00",
        }

    def canonicalize(documents):
        return sorted(json.dumps(document, sort_keys=True) for document in documents)

    rows = result_df.collect()
    assert canonicalize(
        json.loads(row.raw_data) for row in rows if row.patched
    ) == canonicalize(map(apply_expected_patch, patchable))
    assert sorted(row.raw_data for row in rows if not row.patched) == sorted(
        unpatchable
    )
    reparsed_df = records.customer_records(
        create_raw_df(spark, [row.raw_data for row in rows])
    )
    assert bag(reparsed_df.drop("file_name", "loaded_at")) == bag(
        row[:6] for row in rows
    )


def test_rearchiving_overwrites_only_that_month_after_verification(
    spark, tmp_path, monkeypatch
):
    june = fact(1, ordered=day(-5))
    july = fact(2)
    undated = fact(3, ordered=None)
    new_july = fact(4)
    monthly_archive = MonthlyArchive(spark, str(tmp_path))
    monthly_archive.write(
        create_df(spark, schemas.FACT_ORDERS, [june, july, july, undated])
    )
    folders_before = monthly_archive.folders()
    monthly_archive.write(create_df(spark, schemas.FACT_ORDERS, [new_july]))
    assert [
        month
        for month, folder in monthly_archive.folders().items()
        if folder != folders_before[month]
    ] == ["2025-07"]

    monkeypatch.setattr(archive, "_control_totals", lambda df: {"2025-06": [id(df)]})
    with pytest.raises(ArchiveMismatchError):
        monthly_archive.write(create_df(spark, schemas.FACT_ORDERS, [june, june]))
    assert bag(monthly_archive.read()) == bag(
        [(*june, "2025-06"), (*undated, "undated"), (*new_july, "2025-07")]
    )
