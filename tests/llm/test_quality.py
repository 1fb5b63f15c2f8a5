import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm import plain
from tests.support import bag, create_df, get_query_plan
from tillhouse.llm import quality, queries, recipes

GOOD_TEXTS = [plain.generate_text(seed, 40 + seed) for seed in range(80)]
# Synthetic, deliberately corrupted text.
BAD_TEXTS = [text.upper().replace(" ", "!! ") for text in GOOD_TEXTS[:10]] + [
    f"{text[:5]} " * 60 for text in GOOD_TEXTS[:10]
]


def create_labels_df(spark, rows):
    return create_df(spark, "doc_id long, quality int", rows)


@pytest.fixture(scope="module")
def signals(spark):
    return quality.compute_corpus_signals(
        plain.create_documents_df(spark, GOOD_TEXTS + BAD_TEXTS)
    )


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(1, None), (3, 7), (None, 0), (999, 0), (0, 1)]
    return create_labels_df(
        spark,
        [
            *((doc_id, int(doc_id < len(GOOD_TEXTS))) for doc_id in range(0, 100, 2)),
            *edge_cases,
        ],
    )


def test_held_out_accuracy_on_sample_documents(spark, test_data):
    data_dir = str(test_data / "sf0.1")
    rows = queries.quality_scores(spark, data_dir).collect()
    true_labels = {
        row["doc_id"]: row["quality"] for row in plain.table(data_dir, "labels")
    }
    assert len(rows) == len(plain.table(data_dir, "documents"))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert predictions.count(label) / len(predictions) >= (0.99 if label else 0.8)


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, corpus):
    docs_df, labels_df = (
        recipes.read(spark, corpus, name) for name in ("documents", "labels")
    )
    flipped_label = when(
        recipes.is_held_out(col("doc_id")), 1 - col("quality")
    ).otherwise(col("quality"))
    signals_df = quality.compute_corpus_signals(docs_df).repartition(7)
    model = recipes.train_quality_filter(
        signals_df, labels_df.withColumn("quality", flipped_label)
    )
    scores_df = signals_df.select("id", model.score(col("signals")))
    assert bag(scores_df) == bag(
        queries.quality_scores(spark, corpus).select("doc_id", "score")
    )


def test_ranker_learns_from_pairwise_preferences(spark, signals):
    rng = np.random.default_rng(1)
    prefer_longer_pairs = [
        (max(pair), min(pair))
        for pair in rng.choice(range(0, 80, 2), (400, 2)).tolist()
    ]
    ranker = quality.fit_ranker(
        signals,
        create_df(
            spark,
            "winner long, loser long",
            [*prefer_longer_pairs, (None, 1), (999, 1)],
        ),
    )
    held_out_df = signals.where("id < 80 AND id % 2 = 1").select(
        "id", ranker.strength(col("signals"))
    )
    assert np.corrcoef(np.array(held_out_df.collect()).T)[0, 1] > 0.95


@pytest.mark.parametrize(("quantile", "kept"), [(None, 80), (0.0, 100), (0.5, 50)])
def test_threshold_is_quantile_of_all_document_scores(
    spark, signals, labels, quantile, kept
):
    model = quality.fit_quality_filter(signals, labels, quantile)
    accepted_ids = {
        row["doc_id"]
        for row in model.keep(
            plain.create_documents_df(spark, GOOD_TEXTS + BAD_TEXTS)
        ).collect()
    }
    assert model.quantile == pytest.approx(1 - kept / 100)
    assert kept <= len(accepted_ids) <= kept + 2
    assert quantile == 0 or accepted_ids <= set(range(80))


def test_edge_case_rows_are_scored_on_full_text(spark, signals, labels):
    model = quality.fit_quality_filter(signals, labels)
    rows = [
        (None, GOOD_TEXTS[5]),
        (1, GOOD_TEXTS[7]),
        (1, GOOD_TEXTS[7]),
        (1, BAD_TEXTS[1]),
        (2, GOOD_TEXTS[5] + " " + BAD_TEXTS[1] * 3000),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "0 AS score", "0 AS signals"
    )
    assert bag(model.keep(docs_df)) == bag((*row, 0, 0) for row in rows[:3])
    assert "Exchange" not in get_query_plan(model.keep(docs_df))
    blank_scores_df = quality.compute_corpus_signals(
        plain.create_documents_df(spark, [None, ""])
    ).select(model.score(col("signals")))
    ((score,),) = set(bag(blank_scores_df))
    assert 0 <= score <= 1


@pytest.mark.parametrize("rows", [[], [(0, 1), (1, 1)], [(90, 0)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, signals, rows):
    model = quality.fit_quality_filter(signals, create_labels_df(spark, rows))
    assert (
        model.keep(plain.create_documents_df(spark, GOOD_TEXTS + BAD_TEXTS)).count()
        == 100
    )


def test_empty_corpus_produces_no_rows(spark, labels):
    docs_df = plain.create_documents_df(spark, [])
    assert (
        quality.fit_quality_filter(quality.compute_corpus_signals(docs_df), labels)
        .keep(docs_df)
        .isEmpty()
    )
