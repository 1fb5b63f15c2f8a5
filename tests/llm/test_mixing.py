import math
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import col, lit

from tests.llm import plain
from tests.support import bag, create_df, get_query_plan
from tillhouse.llm import mixing, queries, recipes


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while weights:
        budget_per_weight = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source in weights
            if budget_per_weight * weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                budget_per_weight * weights.pop(source), 3 * sizes[source]
            )
    return {source: float(target) for source, target in targets.items()}


def test_sample_documents_match_reference_targets(spark, corpus):
    docs = {row["doc_id"]: row for row in plain.table(corpus, "documents")}
    sizes = Counter()
    for doc in docs.values():
        doc["size"] = len(plain.WORD_PATTERN.findall(doc["text"]))
        sizes[doc["source"]] += doc["size"]
    targets = exact_targets(sizes)
    mixed_df = queries.source_mix(spark, corpus)
    rows = mixed_df.collect()
    assert sorted(row["doc_id"] for row in rows) == sorted(docs)
    for row in rows:
        size = docs[row["doc_id"]]["size"]
        source = docs[row["doc_id"]]["source"]
        assert row[1:4] == (size, sizes[source], pytest.approx(targets[source]))
        rate = targets[source] / sizes[source]
        assert row["taken"] in (size * math.floor(rate), size * math.ceil(rate))
    assert "Python" not in get_query_plan(mixed_df) and "Arrow" not in get_query_plan(
        mixed_df
    )


def test_redistributes_excess_budget_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 1, "a": 40, "b": 1000, "é": 160, "\uffff": 0, "😀": 300, None: 250}
    rates_df = recipes.compute_source_rates(
        create_df(spark, "source string, size long", sizes.items()), col("size")
    )
    targets = dict(rates_df.select("source", "target").collect())
    assert targets == pytest.approx(exact_targets(sizes))
    assert targets["é"] == 480 and sum(targets.values()) == pytest.approx(
        sum(sizes.values())
    )


def test_handles_budget_exceeding_all_caps_and_zero_or_null_weights(spark):
    sources = [("a", 10, 1.0), ("b", 10, 0.0), ("c", 10, None), ("d", 0, 1.0)]
    rates_df = mixing.compute_sampling_rates(
        create_df(spark, "source string, source_size long, weight double", sources), 9.0
    )
    assert bag(rates_df.select("source", "target", "rate")) == bag(
        [("a", 30, 3), ("b", 0, 0), ("c", 0, 0), ("d", 0, 0)]
    )


def test_sampling_approximates_source_targets_and_is_deterministic(spark):
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'hot', string(id % 5)) AS source"
    )
    rates_df = recipes.compute_source_rates(docs, lit(1))
    mixed_df = mixing.mix(docs, rates_df)
    targets = dict(rates_df.select("source", "target").collect())
    assert dict(mixed_df.groupBy("source").count().collect()) == pytest.approx(
        targets, rel=0.04
    )
    assert bag(mixed_df) == bag(mixing.mix(docs.repartition(7), rates_df))
    assert not mixing.mix(docs, rates_df, seed=2).exceptAll(mixed_df).isEmpty()


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (None, "x\x0by\xa0z", "a"),
        (3, "w", "a"),
        (3, "w", "a"),
    ]
    docs = create_df(
        spark,
        "doc_id long, text string, source string",
        [*rows, (4, "w " * 200_000, None)],
    )
    docs = docs.selectExpr("*", "7 AS rate", "8 AS plan", "9 AS copy")
    rates_df = recipes.compute_source_rates(docs, mixing.word_count(col("text")))
    assert bag(rates_df.select("source", "source_size", "target")) == bag(
        [("a", 4, 12), (None, 200_000, 199_992)]
    )
    assert bag(mixing.mix(docs, rates_df).where("source = 'a'")) == bag(
        3 * [(*row, 7, 8, 9) for row in rows]
    )
    assert mixing.mix(docs, rates_df.where("source = 'a'")).count() == 15
    assert bag(
        mixing.with_rates(docs, rates_df.where("source = 'a'")).select("rate", "plan")
    ) == {(3, 8): 5, (None, 8): 1}
    assert mixing.mix(
        docs.limit(0), recipes.compute_source_rates(docs.limit(0), lit(1))
    ).isEmpty()
