"""Check that approximate results are within their error bounds of the exact values computed by DuckDB."""

import pytest

from tests.awkward import generate_edge_case_tables, write_extract
from tests.support import bag, create_duckdb_connection, create_df
from tillhouse import schemas
from tillhouse.plans import catch_up
from tillhouse.queries import analytics
from tillhouse.reports import estimates


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, test_data, tmp_path_factory):
    if request.param == "sample":
        return str(test_data / "sf0.01")
    return write_extract(
        tmp_path_factory.mktemp("extract"),
        generate_edge_case_tables(4) if request.param == "awkward" else {},
    )


@pytest.fixture(scope="module")
def exact(data_dir):
    with create_duckdb_connection(data_dir) as conn:
        yield lambda statement: conn.sql(statement).fetchall()


def assert_close(actual, expected, exact_columns, slack):
    """Assert that the first `exact_columns` columns match exactly and the rest are within tolerance.

    The tolerance is the larger of 5% of the true count and `slack`. A true count of 0 must be estimated as 0.
    """
    estimates_by_key = {
        tuple(row[:exact_columns]): row[exact_columns:] for row in actual
    }
    assert bag(row[:exact_columns] for row in actual) == bag(
        row[:exact_columns] for row in expected
    )
    for row in expected:
        for estimate, count in zip(
            estimates_by_key[row[:exact_columns]], row[exact_columns:], strict=True
        ):
            assert abs(estimate - count) <= (
                max(0.05 * count, slack) if count else 0
            ), row


def test_approx_orders_and_buyers_within_tolerance(spark, data_dir, exact):
    periods = {
        "day": "order_date",
        "month": "date_trunc('month', order_date)",
        "all": "NULL",
    }
    expected = [
        row
        for grain, start in periods.items()
        for row in exact(
            f"""SELECT '{grain}', CAST({start} AS DATE), count(*), count(DISTINCT order_id), count(DISTINCT customer_id)
            FROM fact_orders WHERE order_date IS NOT NULL GROUP BY 1, 2"""
        )
    ]
    assert_close(
        analytics.approx_orders_and_buyers(spark, data_dir).collect(),
        expected,
        exact_columns=3,
        slack=2,
    )


def test_incremental_sketches_match_full_refresh(spark, warehouse):
    facts = generate_edge_case_tables(4)["fact_orders"]
    for batch in (facts[:200], facts[200:]):
        warehouse.fact_orders.append(create_df(spark, schemas.FACT_ORDERS, batch))
        incremental_df = catch_up.refresh_daily_sketches(warehouse)
    full_refresh_df = estimates.daily_sketches(warehouse.fact_orders.read())
    assert bag(estimates.estimate_orders_and_buyers(incremental_df)) == bag(
        estimates.estimate_orders_and_buyers(full_refresh_df)
    )


def test_approx_rolling_buyers_within_tolerance(spark, data_dir, exact):
    count_exprs = ", ".join(
        f"count(DISTINCT customer_id) FILTER (day > last_day - {window_days})"
        for window_days in (7, 30, 90)
    )
    expected = exact(
        f"""WITH visits AS (
            SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS day FROM fact_orders WHERE customer_id IS NOT NULL
        ), calendar AS (
            SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS last_day FROM visits
        )
        SELECT last_day, {count_exprs} FROM calendar LEFT JOIN visits ON day BETWEEN last_day - 89 AND last_day GROUP BY 1"""
    )
    assert_close(
        analytics.approx_rolling_buyers(spark, data_dir).collect(),
        expected,
        exact_columns=1,
        slack=2,
    )


def test_approx_silver_profile_within_tolerance(spark, data_dir, exact):
    expected = [
        exact(
            f"SELECT '{table}', '{column}', count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        )[0]
        for table, schema in (
            ("dim_customers", schemas.DIM_CUSTOMERS),
            ("fact_orders", schemas.FACT_ORDERS),
        )
        for column in schema.names
    ]
    assert_close(
        analytics.approx_silver_profile(spark, data_dir).collect(),
        expected,
        exact_columns=4,
        slack=1,
    )


def test_approx_order_value_quantiles_within_rank_error(spark, data_dir, exact):
    monthly_values = exact(
        """SELECT CAST(date_trunc('month', placed) AS DATE), list(value ORDER BY value) FROM (
            SELECT min(order_date) AS placed, CAST(sum(CAST(total_item_cost AS DECIMAL(18, 2))) AS DOUBLE) AS value
            FROM fact_orders WHERE COLUMNS(['order_id', 'order_date', 'total_item_cost']) IS NOT NULL GROUP BY order_id
        ) GROUP BY 1"""
    )
    actual = analytics.approx_order_value_quantiles(spark, data_dir).collect()
    assert bag(row[:2] for row in actual) == bag(
        (month, len(values)) for month, values in monthly_values
    )
    for month, order_count, *quantiles in actual:
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [
                rank
                for rank, value in enumerate(dict(monthly_values)[month], start=1)
                if value == quantile
            ]
            assert any(
                abs(rank - probability * order_count) <= 0.002 * order_count + 1
                for rank in ranks
            )


def test_approx_heavy_keys_within_tolerance(spark, data_dir, exact):
    heavy_hitters = {
        row[:2]: row[2:]
        for row in analytics.approx_heavy_keys(spark, data_dir).collect()
    }
    for column in ("customer_id", "item_name"):
        counts = dict(
            exact(f"SELECT {column}::VARCHAR, count(*) FROM fact_orders GROUP BY 1")
        )
        counts.pop(None, None)
        total = sum(counts.values())
        for value, count in counts.items():
            if (column, value) in heavy_hitters:
                assert count >= 0.005 * total
                assert heavy_hitters.pop((column, value)) == (
                    pytest.approx(count, abs=0.005 * total),
                    total,
                )
            else:
                assert count < 0.01 * total
    assert not heavy_hitters
