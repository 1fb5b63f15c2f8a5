"""Test on synthetic purchases that recommendations are independent of block size and shuffle few rows."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import bag, day, fact, create_df, get_shuffle_row_counts
from tillhouse import schemas
from tillhouse.models import recommendations

CUTOFF = day(1_000)


def build_purchase_facts(histories, first_day=0):
    return [
        fact(1, customer_id, item, ordered=day(first_day + day_offset))
        for customer_id, items in histories.items()
        for day_offset, item in enumerate(items)
    ]


def brute_force_recommendations(histories, count):
    """Return model and popularity baseline recommendations by scoring every item for every customer."""
    buyer_counts = Counter(item for items in histories.values() for item in items)
    items_by_popularity = sorted(
        buyer_counts, key=lambda item: (-buyer_counts[item], item)
    )
    cooccurrence = defaultdict(Counter)
    similarity = defaultdict(Counter)
    for items in histories.values():
        for index, item in enumerate(items):
            for neighbour in (
                items[max(0, index - 12) : index] + items[index + 1 : index + 13]
            ):
                cooccurrence[item][neighbour] += math.ceil(1e6 / math.sqrt(len(items)))
    for item, weights in cooccurrence.items():
        top_neighbours = sorted(
            (neighbour for neighbour in items_by_popularity if neighbour in weights),
            key=weights.get,
            reverse=True,
        )[:30]
        total_weight = sum(weights[neighbour] for neighbour in top_neighbours)
        similarity[item] = Counter(
            {
                neighbour: math.ceil(1e6 * (weights[neighbour] / total_weight))
                for neighbour in top_neighbours
            }
        )
    model_recs, baseline_recs = [], []
    for customer_id, items in histories.items():
        scores = sum((similarity[item] for item in items), Counter())
        candidates = {
            item: scores[item] for item in items_by_popularity if item not in items
        }
        model_recs += [
            (customer_id, *ranked_item)
            for ranked_item in enumerate(
                sorted(candidates, key=candidates.get, reverse=True)[:count], 1
            )
        ]
        baseline_recs += [
            (customer_id, *ranked_item)
            for ranked_item in enumerate(list(candidates)[:count], 1)
        ]
    return model_recs, baseline_recs


@pytest.mark.parametrize("block_purchases", [3, 40, 25_000])
def test_recommendations_match_brute_force_for_any_block_size(
    spark, monkeypatch, block_purchases
):
    rng = random.Random(1)
    items = [f"item {index}" for index in range(90)]
    histories = {
        customer_id: rng.sample(items, rng.randint(1, 6)) for customer_id in range(150)
    }
    histories |= {
        2**62: rng.sample(items, 88),
        **{-index: [f"lone item {index}"] for index in range(1, 20)},
    }
    holdout = {customer_id: rng.sample(items, 9) for customer_id in histories}
    monkeypatch.setattr(recommendations, "_BLOCK_PURCHASES", block_purchases)
    facts_df = create_df(
        spark,
        schemas.FACT_ORDERS,
        build_purchase_facts(histories) + build_purchase_facts(holdout, 1_000),
    )
    actual = recommendations.recommend(facts_df, CUTOFF, 10)
    expected = brute_force_recommendations(histories, 10)

    assert bag(actual.rows) == bag(expected[0])
    hits = [
        sum(item in holdout[customer_id] for customer_id, _, item in recs)
        for recs in expected
    ]
    assert actual.report == dict(zip(["hits", "hits_of_popularity"], hits))


def test_per_purchase_neighbours_are_not_shuffled_or_materialized(spark, monkeypatch):
    rng = random.Random(1)
    items = [f"item {index}" for index in range(300)]
    fact_rows = build_purchase_facts(
        {customer_id: rng.sample(items, 4) for customer_id in range(4_000)}
    )
    row_counts = []
    original_write = DataFrameWriter.parquet

    def count_rows_and_write(writer, path):
        row_counts.append(len(writer._df.collect()))
        row_counts.extend(get_shuffle_row_counts(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_rows_and_write)
    assert (
        recommendations.recommend(
            create_df(spark, schemas.FACT_ORDERS, fact_rows), CUTOFF, 2
        ).rows.count()
        == 8_000
    )
    assert sum(row_counts) / len(fact_rows) < 20
