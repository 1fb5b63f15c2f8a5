"""Tests for physical plan properties that matter at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from tests.support import bag, get_query_plan, settings, get_shuffle_row_counts
from tillhouse.operators import ordered, partitioning
from tillhouse.operators.joins import lookup_join, prune_to_batch_ids, skew_lookup_join
from tillhouse.operators.merge import find_rows_to_insert
from tillhouse.operators.partitioning import HOT_KEY_ROWS_SETTING, repartition_if_small
from tillhouse.plans import gold, records
from tillhouse.queries import analytics, loading, refining
from tillhouse.queries.extract import read
from tillhouse.reports import sales


@pytest.fixture(scope="module")
def data_dir(test_data):
    return str(test_data / "sf0.001")


def max_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_json_is_parsed_once_in_jvm_despite_filters(spark, data_dir):
    lines_df = records.order_lines(read(spark, data_dir, "orders_raw")).where(
        "order_id > 0 AND qty > 0"
    )
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        plan = get_query_plan(lines_df)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, data_dir):
    facts_df = read(spark, data_dir, "fact_orders")
    assert (
        "struct<order_id:bigint,total_item_cost:double,order_date:timestamp_ntz>"
        in get_query_plan(gold.daily_sales(facts_df))
    )
    assert "LessThan(total_item_cost,0.0)" in get_query_plan(
        refining.quality_gate(spark, data_dir), "formatted"
    )


def test_batch_id_pruning_pushes_down_ranges_without_shuffling_target(spark, data_dir):
    batch_df = spark.range(5, 9, 3).toDF("order_id")
    plan = get_query_plan(
        prune_to_batch_ids(read(spark, data_dir, "fact_orders"), batch_df, "order_id"),
        "formatted",
    )
    assert (
        "Or(And(GreaterThanOrEqual(order_id,5),LessThanOrEqual(order_id,5)),And(GreaterThanOrEqual("
        in plan
    )
    assert not any(
        "item_name" in columns for columns in re.findall(r"Exchange\nInput .*", plan)
    )


def test_top_customers_per_city_applies_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(analytics.top_customers_per_city(spark, data_dir)),
    )


def test_repartition_if_small_skips_tiny_and_large_inputs(spark):
    assert [
        "Exchange" in get_query_plan(repartition_if_small(spark.range(num_rows)))
        for num_rows in (9, 10**6, 10**9)
    ] == [False, True, False]


def test_merge_uses_no_more_exchanges_than_plain_join(spark, data_dir):
    facts_df = read(spark, data_dir, "fact_orders")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            get_query_plan(
                find_rows_to_insert(facts_df, facts_df, ["order_id", "item_name"])
            ).count("Exchange")
            == 2
        )


def test_order_totals_scans_fact_table_once(spark, data_dir):
    plan = get_query_plan(analytics.order_totals(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


def generate_order_lines(spark, num_rows, order_id_expr):
    return spark.range(0, num_rows, 1, 4).selectExpr(
        f"{order_id_expr} AS order_id",
        "nullif(id div 5 % 7, 0) AS customer_id",
        "nullif(string(id div 2 % 11), '0') AS item_name",
        "nullif(id % 4, 0) AS qty",
        "nullif(id % 9, 0) / 100 AS total_item_cost",
        "timestamp_seconds(nullif(id div 4 % 5, 0)) AS order_date",
        "timestamp_seconds(id div 7 % 3) AS loaded_at",
    )


def test_order_totals_repartitions_large_input_regardless_of_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        totals_df = sales.order_totals(generate_order_lines(spark, 600_000, "id div 3"))
        assert max_partition_share(totals_df) < 0.3
        _, pre_shuffle_plan = get_query_plan(totals_df).split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan


def test_order_totals_sizes_partitions_preserves_results_and_isolates_hot_key(
    spark, monkeypatch
):
    facts_df = generate_order_lines(
        spark, 6_000, "if(id < 3000, 7, nullif(id div 3, 1500))"
    )
    expected = bag(sales.order_totals(facts_df))
    monkeypatch.setattr(partitioning, "_ROWS_PER_TASK", 500)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "500"}):
        totals_df = sales.order_totals(facts_df)
    assert len(expected) == 1_000 and bag(totals_df) == expected
    assert re.search(r"hashpartitioning\(order_id#\w+, 12\)", get_query_plan(totals_df))
    assert max(get_shuffle_row_counts(totals_df)) <= 3_000


def test_customer_history_avoids_redundant_global_sort(spark, data_dir):
    assert "Exchange rangepartitioning" not in get_query_plan(
        analytics.customer_history(spark, data_dir)
    )


def test_schema_drift_avoids_python_udfs_for_typical_documents(
    spark, data_dir, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda self, path: (
            plans.append(get_query_plan(self._df)),
            original_write(self, path),
        ),
    )
    plans.append(get_query_plan(loading.feed_schema_drift(spark, data_dir)))
    assert len(plans) > 2 and not re.search("Python|Arrow", "".join(plans))


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where one key holds 90% of rows, with thresholds lowered to trigger skew handling."""
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        HOT_KEY_ROWS_SETTING: "10000",
    }
    with settings(spark, skew_conf):
        yield spark.range(0, 100_000, 1, 10).selectExpr(
            "if(id % 10 = 0, id, 7) AS key", "xxhash64(id) AS value"
        )


def test_lookup_join_splits_hot_key_when_joining_to_own_aggregate(skewed):
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"], "inner")
    assert max_partition_share(joined_df.where("value != count")) < 0.2


def test_merge_splits_hot_key_across_partitions(skewed):
    assert (
        max_partition_share(
            find_rows_to_insert(skewed.where("key % 20 = 0"), skewed, ["key"]).where(
                "value != rand()"
            )
        )
        < 0.2
    )


def test_skew_lookup_join_does_not_shuffle_hot_key_rows(spark, skewed):
    key_counts_df = skewed.groupBy("key").count()
    with settings(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        joined_df = skew_lookup_join(skewed, key_counts_df, ["key"])
        assert max_partition_share(joined_df.where("value != count")) < 0.1
    assert bag(joined_df.groupBy(col("count").alias("size")).count()) == bag(
        [(1, 10_000), (90_000, 90_000)]
    )


def test_ordered_scan_splits_hot_key_across_partitions(skewed):
    numbered_df = (
        ordered.ordered_groups(skewed, ["key"], ["value"])
        .scan(place=ordered.row_number())
        .rows()
    )
    assert max_partition_share(numbered_df.where("place > 0")) < 0.35
