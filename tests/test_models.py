"""Check that models beat simple baselines on the holdout period without data leakage. Accounts are synthetic."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tests.awkward import generate_edge_case_tables, write_extract
from tests.support import bag, day, fact, create_df, settings, version
from tillhouse import schemas
from tillhouse.models import common, demand, lifetime, matching, recommendations
from tillhouse.queries import learning
from tillhouse.queries.extract import read
from tillhouse.session import run_in_parallel

CUTOFF = datetime(2025, 4, 1)
FORECASTS = {
    learning.repeat_purchase_model: "probability",
    learning.customer_value_forecast: "predicted_spend",
    learning.item_demand_forecast: "predicted_units",
}


@pytest.fixture(scope="module")
def sample(spark, test_data):
    """Return each model's output on the sample tables, keyed by query function."""
    queries = [*FORECASTS, learning.customer_segments, learning.item_recommendations]
    return dict(zip(queries, run_queries(spark, queries, str(test_data / "sf0.01"))))


def run_queries(spark, queries, data_dir, *args):
    def run_query(query):
        return query(spark, data_dir, *args).toArrow().to_pandas()

    return run_in_parallel(spark, *(partial(run_query, query) for query in queries))


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repeat_purchase_model_beats_baselines_on_auc_and_brier_score(
    sample, test_data
):
    predictions = sample[learning.repeat_purchase_model].set_index("customer_id")
    facts = pd.read_parquet(test_data / "sf0.01/fact_orders.parquet")
    last_order_date = (
        facts[facts.order_date < CUTOFF].groupby("customer_id").order_date.max()
    )
    holdout = facts[
        facts.order_date.between(
            CUTOFF, CUTOFF + pd.Timedelta(days=90), inclusive="left"
        )
    ]
    labels = predictions.ordered_again

    assert sorted(predictions.index) == sorted(last_order_date.index)
    assert (labels == predictions.index.isin(holdout.customer_id)).all()
    assert area_under_roc(predictions.probability, labels) > area_under_roc(
        last_order_date[predictions.index], labels
    )
    assert ((predictions.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_spend_forecast_beats_previous_period_and_zero_baselines(sample):
    predictions = sample[learning.customer_value_forecast]
    forecasts = (predictions.predicted_spend, predictions.previous_spend, 0)
    model_error, *baseline_errors = (
        abs(predictions.actual_spend - spend).mean() for spend in forecasts
    )
    assert model_error < min(baseline_errors)


def test_demand_forecast_beats_last_week_and_zero_baselines(sample):
    predictions = sample[learning.item_demand_forecast]
    forecasts = (predictions.predicted_units, predictions.last_week_units, 0)
    model_error, *baseline_errors = (
        ((predictions.actual_units - units) ** 2).sum() for units in forecasts
    )
    assert model_error < min(baseline_errors)
    assert set(predictions.groupby("item_name").size()) == {4}


def test_forecast_baseline_and_actual_columns_are_exact(spark):
    def make_line(customer_id, offset_days, amount, qty=1):
        return fact(
            1, customer_id, "pen", amount, CUTOFF + timedelta(days=offset_days), qty=qty
        )

    eps = 1e-9
    lines = [
        make_line(1, -90 - eps, 1.0),
        make_line(1, -90, 0.1),
        make_line(1, -7 - eps, 0.2),
        make_line(1, -7, None, 5),
    ]
    lines += [
        make_line(1, 0, 8.0, 2),
        make_line(1, 0, 8.0, 2),
        make_line(1, 90 - eps, -1.0),
        make_line(1, 90, 64.0),
        make_line(2, -200, 1.0),
    ]
    lines += [
        make_line(None, -eps, 1.0, -1),
        make_line(3, 7, 1.0, 3),
        make_line(3, 28 - eps, 1.0, 7),
        make_line(3, 28, 1.0, 9),
    ]
    facts_df = create_df(spark, schemas.FACT_ORDERS, lines)
    spend_df = lifetime.forecast_customer_value(facts_df, CUTOFF.date()).rows.select(
        "customer_id", "previous_spend", "actual_spend"
    )
    assert bag(spend_df) == bag([(1, 0.3, 15.0), (2, 0.0, 0.0)])
    units_df = demand.forecast_weekly_demand(facts_df, CUTOFF.date()).rows.select(
        "week_start", "last_week_units", "actual_units"
    )
    assert bag(units_df) == bag(
        (CUTOFF.date() + timedelta(weeks=week), 4, units_sold)
        for week, units_sold in enumerate([4, 3, 0, 7])
    )


def test_model_reports_are_persisted(spark, tmp_path):
    extract_dir = write_extract(
        tmp_path,
        {"fact_orders": [fact(1, ordered=day(-100)), fact(2, ordered=day(-27), qty=3)]},
    )
    with settings(spark, {common.REPORT_DIR_CONFIG_KEY: str(tmp_path / "reports")}):
        learning.item_demand_forecast(spark, extract_dir)
        learning.item_recommendations(spark, extract_dir)
        stored_metrics = bag(
            common.read_reports(spark).select("model", "figure", "value")
        )
    assert {
        ("item demand", "squared_error_of_zero", "9.0"),
        ("recommendations", "hits", "0"),
    } < set(stored_metrics)


def test_forecasts_beat_baselines_with_heavily_duplicated_line(spark, test_data):
    facts_df = read(spark, str(test_data / "sf0.01"), "fact_orders")
    customer_id, item = (
        facts_df.groupBy("customer_id", "item_name")
        .count()
        .dropna()
        .orderBy(desc("count"))
        .first()[:2]
    )
    duplicates_df = create_df(
        spark,
        schemas.FACT_ORDERS,
        [fact(1, customer_id, item, 50.0, datetime(2024, 12, 20))] * 20_000,
    )
    spend_forecast = lifetime.forecast_customer_value(
        facts_df.unionByName(duplicates_df), CUTOFF.date()
    )
    demand_forecast = demand.forecast_weekly_demand(
        facts_df.unionByName(duplicates_df), CUTOFF.date()
    )
    for model_error, *baseline_errors in (
        spend_forecast.report.values(),
        demand_forecast.report.values(),
    ):
        assert model_error < min(baseline_errors)


def test_segments_have_lower_inertia_than_spend_quintiles(sample):
    customers = sample[learning.customer_segments].sort_values(
        ["total_spent", "customer_id"]
    )
    log_features = np.log1p(
        customers[["recency_days", "total_orders", "total_spent"]].clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.segment).mean()
    nearest_centroid = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == list(range(5))
    assert (nearest_centroid == customers.segment).mean() >= 0.9
    assert compute_inertia(customers.segment) < compute_inertia(
        np.arange(len(features)) * 5 // len(features)
    )


def test_recommendations_beat_popularity_baseline(sample, test_data):
    facts = pd.read_parquet(test_data / "sf0.01/fact_orders.parquet").dropna(
        subset=["customer_id", "item_name"]
    )
    train_pairs, holdout_pairs = (
        set(zip(pdf.customer_id, pdf.item_name))
        for pdf in (
            facts[(facts.qty > 0) & split_mask]
            for split_mask in (facts.order_date < CUTOFF, facts.order_date >= CUTOFF)
        )
    )
    buyer_counts = Counter(item for _, item in train_pairs)
    popular_items = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline = set()
    for customer_id in {customer_id for customer_id, _ in train_pairs}:
        baseline.update(
            [
                (customer_id, item)
                for item in popular_items
                if (customer_id, item) not in train_pairs
            ][:10]
        )
    actual = sample[learning.item_recommendations]
    assert len(set(zip(actual.customer_id, actual.item_name)) & holdout_pairs) > len(
        baseline & holdout_pairs
    )


def test_recommends_only_unpurchased_items_bought_by_other_customers(spark):
    facts = generate_edge_case_tables(5)["fact_orders"]
    purchased_items = defaultdict(set)
    for _, customer_id, item, _, qty, _, order_date, _ in facts:
        if (
            None not in (customer_id, item, qty, order_date)
            and qty > 0
            and order_date < CUTOFF
        ):
            purchased_items[customer_id].add(item)
    actual = recommendations.recommend(
        create_df(spark, schemas.FACT_ORDERS, facts), CUTOFF, 6
    ).rows.collect()
    for customer_id, items in purchased_items.items():
        candidates, recommended = set.union(*purchased_items.values()) - items, [
            row for row in actual if row.customer_id == customer_id
        ]
        assert sorted(row.place for row in recommended) == list(
            range(1, min(6, len(candidates)) + 1)
        )
        assert len({row.item_name for row in recommended} & candidates) == len(
            recommended
        )


def test_consecutive_purchases_are_neighbours_in_very_large_account(spark):
    lines = [
        fact(n, 1, f"item {n}", ordered=CUTOFF - timedelta(minutes=n + 1))
        for n in range(10_001)
    ]
    lines.append(fact(-1, 2, "item 5000", ordered=CUTOFF - timedelta(days=1)))
    result_df = recommendations.recommend(
        create_df(spark, schemas.FACT_ORDERS, lines), CUTOFF, 24
    ).rows
    expected = [(2, f"item {n}") for n in range(4988, 5013) if n != 5000]
    assert bag(result_df.select("customer_id", "item_name")) == bag(expected)


def test_holdout_data_does_not_leak_into_models(spark, tmp_path_factory):
    facts = generate_edge_case_tables(5)["fact_orders"]
    train_facts = [row for row in facts if row[6] and row[6] < CUTOFF]
    extract_dirs = [
        write_extract(tmp_path_factory.mktemp("extract"), {"fact_orders": rows})
        for rows in (facts, train_facts)
    ]
    with_holdout, without_holdout = (
        run_queries(spark, FORECASTS, extract_dir, CUTOFF.date())
        for extract_dir in extract_dirs
    )
    for column, actual, expected in zip(
        FORECASTS.values(), with_holdout, without_holdout
    ):
        actual, expected = (
            pdf.sort_values(pdf.columns[0])[column].to_numpy()
            for pdf in (actual, expected)
        )
        assert len(actual) and np.isfinite(actual).all() and (actual >= 0).all()
        assert actual == pytest.approx(expected)
    actual, expected = (
        bag(learning.item_recommendations(spark, extract_dir, CUTOFF, count=2))
        for extract_dir in extract_dirs
    )
    assert actual and actual == expected


@pytest.mark.parametrize(
    ("facts", "sizes"),
    [([], [0] * 6), ([fact(1, ordered=day(-100))] * 2, [1, 1, 4, 1, 0, 0])],
)
def test_models_handle_empty_or_minimal_history(spark, tmp_path, facts, sizes):
    queries = [
        *FORECASTS,
        learning.customer_segments,
        learning.item_recommendations,
        learning.fuzzy_customer_matching,
    ]
    results = run_queries(
        spark, queries, write_extract(tmp_path, {"fact_orders": facts})
    )
    assert [len(pdf.dropna()) for pdf in results] == sizes


def test_finds_duplicates_despite_shared_names_and_households(spark):
    rng = random.Random(1)
    common_names = [
        f"{first} {last}"
        for first in ("Ada", "Benno", "Cyrus")
        for last in ("Miller", "Taylor")
    ]
    unrelated_accounts = [
        (rng.choice(common_names), f"user{i}@example.com", "Aville") for i in range(600)
    ]
    accounts = {
        1: ("Zoë van Quill", "zoe.quill@example.com", "Aville"),
        2: ("QUILL, Zoe", " ZoeQuill+shop@example.com", "Bville"),
        3: ("Zoe Quil", "zoequill@example.org", "Aville"),
        4: ("Otto Quill", "zoe.quill@example.com", "Aville"),
        5: ("Ysolde Vantreck", "a@example.com", "Cville"),
        6: ("Ysolde Vantrek", None, "cville "),
        7: ("Ysolde Vantreck", "b@example.com", "Dville"),
        8: (None, "none", None),
        9: (" ", "none", None),
        **dict(enumerate(unrelated_accounts, start=100)),
    }
    rows = [
        version(customer_id, day(1), city=city, email=email, name=name)
        for customer_id, (name, email, city) in accounts.items()
    ]
    matches_df = matching.find_probable_duplicates(
        create_df(spark, schemas.DIM_CUSTOMERS, rows + rows[:3])
    )
    assert dict(matches_df.select("customer_id", "person_id").collect()) == {
        1: 1,
        2: 1,
        3: 1,
        5: 5,
        6: 5,
    }


def get_matches_by_customer(spark, accounts):
    rows = [
        version(customer_id, day(1), city=city, email=email, name=name)
        for customer_id, (name, email, city) in enumerate(accounts)
    ]
    matches = matching.find_probable_duplicates(
        create_df(spark, schemas.DIM_CUSTOMERS, rows)
    ).collect()
    return {row.customer_id: row for row in matches}


def test_single_typo_in_any_field_matches_with_lower_score(spark):
    duplicate_pairs = [
        [
            ("Ysolde Vantreck", "yv@example.com", "Aville"),
            ("Ysolde Vantrack", "yv@example.com", "Aville"),
        ],
        [
            ("Mira Holloway", "mira@example.com", "Aville"),
            ("Mira Hollowya", "mira@example.com", "Aville"),
        ],
        [
            ("John Reed", "reed@example.com", "Aville"),
            ("Jon Reed", "reed@example.com", "Aville"),
        ],
        [
            ("Edda Stone", "edda.stone@example.com", "Aville"),
            ("Edda Stone", "eda.stone@example.com", "Aville"),
        ],
        [
            ("Nils Berg", "nils@example.com", "Northampton"),
            ("Nils Berg", "nils@mail.test", "Northamton"),
        ],
    ]
    distinct_pairs = [
        [
            ("Ana Maria Costa", "costa@example.com", "Aville"),
            ("Ana Beatriz Costa", "costa@example.com", "Aville"),
        ],
        [
            ("Mia Roth", "roth@example.com", "Aville"),
            ("Max Roth", "roth@example.com", "Aville"),
        ],
        [
            ("Tom Hill", "tom.hill81@example.com", "Aville"),
            ("Tom Hill", "tom.hill87@example.com", "Aville"),
        ],
    ]
    matches = get_matches_by_customer(
        spark,
        [account for pair in duplicate_pairs + distinct_pairs for account in pair],
    )
    assert {customer_id: row.person_id for customer_id, row in matches.items()} == {
        i: i - i % 2 for i in range(2 * len(duplicate_pairs))
    }
    assert all(matching.MIN_SCORE <= row.score < 1 for row in matches.values())


def test_precision_and_recall_on_injected_duplicates_with_large_blocks(
    spark, record_property
):
    rng = random.Random(2)

    def random_word():
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    def add_typo(text):
        pos = rng.choice([i for i in range(len(text) - 1) if text[i : i + 2].isalpha()])
        pair = text[pos : pos + 2]
        return (
            text[:pos]
            + rng.choice([pair[1], pair[::-1], f"x{pair[1]}", f"x{pair}"])
            + text[pos + 2 :]
        )

    first_names, last_names, cities = (
        [random_word() for _ in range(count)] for count in (60, 60, 5)
    )
    accounts = []
    for i in range(3000):
        first = rng.choice(first_names)
        last = rng.choice(last_names)
        email = (
            f"info@{random_word()}{random_word()}.example"
            if i % 3 == 0
            else f"{first}.{last}{i}@example.com"
        )
        accounts.append((f"{first} {last}", email, rng.choice(cities)))
    duplicates = [
        (*account[: n % 3], add_typo(account[n % 3]), *account[n % 3 + 1 :])
        for n, account in enumerate(accounts[:600:2])
    ]
    matches = get_matches_by_customer(
        spark, accounts + duplicates + [accounts[-1]] * 100
    )

    ground_truth = {3000 + i: 2 * i for i in range(300)} | dict.fromkeys(
        range(3300, 3400), 2999
    )
    predicted = {
        customer_id: row.person_id
        for customer_id, row in matches.items()
        if customer_id != row.person_id
    }
    true_positives = len(ground_truth.items() & predicted.items())
    record_property(
        "precision and recall",
        (true_positives / len(predicted), true_positives / len(ground_truth)),
    )
    assert (
        true_positives / len(predicted) >= 0.98
        and true_positives / len(ground_truth) >= 0.98
    )
