"""Check the generic operators against brute force on random data with a skewed key and frequent nulls and ties."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.support import bag, day, create_df
from tillhouse.functions.money import money_sum
from tillhouse.operators import ordered
from tillhouse.operators.as_of import with_valid_version
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import find_frequent_pairs, find_frequent_itemsets
from tillhouse.operators.joins import compute_id_ranges, lookup_join, prune_to_batch_ids
from tillhouse.operators.merge import keep_first_arrivals, find_rows_to_insert, upsert
from tillhouse.operators.sampling import sample_exact
from tillhouse.operators.series import fill_missing_days, with_rolling_metrics


@pytest.fixture
def rng():
    return random.Random(1)


def random_skewed_key(rng):
    return 7 if rng.random() < 0.4 else rng.choice([None, *range(12)])


def test_money_sum_is_exact_regardless_of_row_order(spark, rng):
    cents = [
        (random_skewed_key(rng), rng.randrange(-(10 ** rng.randrange(1, 13)), 10**12))
        for _ in range(3000)
    ]
    expected = defaultdict(int)
    for key, amount in cents:
        expected[key] += amount
    amounts = [
        *((key, amount / 100) for key, amount in cents),
        (98, None),
        (99, 1e27),
        (99, 0.01),
        (99, -1e27),
    ]
    sums_df = (
        create_df(spark, "key long, amount double", amounts)
        .repartition(5)
        .groupBy("key")
        .agg(money_sum("amount"))
    )
    assert dict(sums_df.collect()) == {98: None, 99: 0.01} | {
        key: float(Decimal(n) / 100) for key, n in expected.items()
    }


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = create_df(spark, "key long", [(1,), (1,), (2,), (None,)])
    lookup_df = create_df(spark, "key long, value string", [(1, "one"), (None, "none")])
    assert bag(lookup_join(df, lookup_df, ["key"])) == {
        (1, "one"): 2,
        (2, None): 1,
        (None, None): 1,
    }
    assert bag(lookup_join(df, lookup_df, ["key"], "inner", null_safe=True)) == {
        (1, "one"): 2,
        (None, "none"): 1,
    }


@pytest.mark.parametrize("most_ranges", [1, 32])
def test_pruning_keeps_exactly_the_batch_ids(spark, rng, most_ranges):
    ids = [-(2**63), 2**63 - 1, *range(-200, 200), *(i << 32 for i in range(300, 400))]
    batch_ids = {*ids[:2], *rng.sample(ids, 40)}
    target_df, batch_df = (
        create_df(spark, "id long", [(row_id,) for row_id in [*id_values, None]])
        for id_values in (ids, batch_ids)
    )
    assert bag(prune_to_batch_ids(target_df, batch_df, "id", most_ranges)) == bag(
        zip(batch_ids)
    )
    assert prune_to_batch_ids(target_df, batch_df.limit(0), "id", most_ranges).isEmpty()


def test_id_ranges_exclude_largest_gaps(spark):
    ids_df = create_df(
        spark, "id long", zip([2**62, 17, 500_000, *range(10**6, 10**6 + 5000)])
    )
    assert compute_id_ranges(ids_df, 4) == [
        (17, 17),
        (500_000, 500_000),
        (10**6, 10**6 + 4999),
        (2**62, 2**62),
    ]


def test_upsert_replaces_whole_rows_and_keeps_other_keys(spark):
    target_df = create_df(
        spark, "key long, value long", [(1, 10), (1, 11), (2, 20), (2, 20), (None, 30)]
    )
    source_df = create_df(spark, "key long, value long", [(1, None), (3, 3), (None, 4)])
    expected = [(1, None), (2, 20), (2, 20), (3, 3), (None, 4)]
    assert bag(upsert(target_df, source_df, ["key"], null_safe=True)) == bag(expected)
    assert bag(upsert(target_df, source_df, ["key"])) == bag([*expected, (None, 30)])


def test_single_merge_of_first_arrivals_matches_sequential_merges(spark, rng):
    schema = "key long, item string, arrival long"
    rows = [
        (random_skewed_key(rng), rng.choice([None, "a", "A"]), rng.randrange(4))
        for _ in range(99)
    ]
    target_rows, source_rows, inserted_rows = rows[:9], rows[9:], []
    for arrival in range(4):
        existing_keys = {
            row[:2] for row in target_rows + inserted_rows if None not in row
        }
        inserted_rows += [
            row
            for row in source_rows
            if row[2] == arrival and row[:2] not in existing_keys
        ]
    first_arrivals_df = keep_first_arrivals(
        create_df(spark, schema, source_rows), ["key", "item"], "arrival"
    )
    assert bag(
        find_rows_to_insert(
            create_df(spark, schema, target_rows), first_arrivals_df, ["key", "item"]
        )
    ) == bag(inserted_rows)


@pytest.mark.usefixtures("either_path")
def test_ordered_scans_span_partitions_of_skewed_group(spark, rng):
    rows = [
        (random_skewed_key(rng), step, rng.choice([None] * 6 + [1, 2]))
        for step in range(200)
    ]
    groups, expected = defaultdict(list), []
    for row in rows:
        groups[row[0]].append(row)
    for group in groups.values():
        steps = [None, *(row[1] for row in group), None]
        last_non_null = None
        for row_num, row in enumerate(group, start=1):
            last_non_null = row[2] or last_non_null
            running_total = sum(steps[1 : row_num + 1])
            expected.append(
                (
                    *row,
                    row_num,
                    steps[row_num - 1],
                    steps[row_num + 1],
                    steps[1],
                    last_non_null,
                    running_total,
                )
            )

    scan_result = ordered.ordered_groups(
        create_df(spark, "key long, step long, value long", rows), ["key"], ["step"]
    ).scan(
        place=ordered.row_number(),
        before=ordered.previous_row("step"),
        after=ordered.next_row("step"),
        first=ordered.first_row("step"),
        known=ordered.last_known(col("value")),
        total=ordered.running_sum(col("step")),
    )
    result_df = scan_result.rows().withColumns(
        {name: col(name)["step"] for name in ("before", "after", "first")}
    )
    assert bag(result_df) == bag(expected)


@pytest.mark.usefixtures("either_path")
def test_global_row_numbers_have_no_gaps(spark, rng):
    keys = [random_skewed_key(rng) or 0 for _ in range(300)]
    numbered_df = ordered.number_rows(
        create_df(spark, "key long", zip(keys)).repartition(3), ["key"], "place"
    )
    assert bag(numbered_df) == bag(enumerate(sorted(keys), start=1))


@pytest.mark.parametrize("short_history", [1000, 5])
def test_as_of_join_selects_latest_valid_version(spark, rng, short_history):
    def random_timestamp():
        return day(rng.randrange(30))

    versions = [
        (
            random_skewed_key(rng),
            random_timestamp(),
            rng.choice([None, *[random_timestamp()] * 9]),
            rng.choice("ab"),
        )
        for _ in range(70)
    ]
    events = [
        (random_skewed_key(rng), rng.choice([None, *[random_timestamp()] * 9]))
        for _ in range(300)
    ]

    def get_expected_version(key, event_time):
        key_versions = [
            row[1:]
            for row in versions
            if row[0] == key and None not in (key, event_time)
        ]
        return max(
            (
                (start, city)
                for start, end, city in key_versions
                if start <= event_time < (end or day(99))
            ),
            default=None,
        )

    result_df = with_valid_version(
        create_df(spark, "key long, time timestamp_ntz", events),
        create_df(
            spark,
            "key long, start_date timestamp_ntz, end_date timestamp_ntz, city string",
            versions,
        ),
        *("key", "time", ["city"], short_history),
    )
    assert bag(result_df) == bag(
        (*event, get_expected_version(*event)) for event in events
    )


def test_connected_components_handles_long_chains_and_large_stars(spark, rng):
    chain = rng.sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 400)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = {
        node: min(component)
        for component in (chain, [500, *range(200, 400)], [700, 701])
        for node in component
    }
    result_df = connected_components(
        create_df(spark, "a long, b long", edges), "a", "b"
    )
    assert bag(result_df) == bag(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.fixture
def basket_lines(rng):
    """Return (basket, item) rows for small baskets with skewed, repeated items, plus three with almost every item."""
    items = [f"item {i}" for i in range(11)]
    small_basket_lines = [
        (basket, item)
        for basket in range(80)
        for item in rng.choices(items, range(1, 12), k=rng.randrange(1, 6))
    ]
    return (
        small_basket_lines
        + [
            (basket, item)
            for basket in (100, 101, 102)
            for item in rng.sample(items, 10)
        ]
        + [(1, "rare")] * 9
    )


def count_itemsets(lines):
    baskets = defaultdict(set)
    for basket, item in lines:
        baskets[basket].add(item)
    return Counter(
        itemset
        for basket_items in baskets.values()
        for size in range(len(basket_items))
        for itemset in combinations(sorted(basket_items), size + 1)
    )


@pytest.mark.parametrize("shelf_items", [2048, 12, 4])
def test_frequent_pair_counts_are_exact_for_any_block_size(
    spark, basket_lines, shelf_items
):
    counts = count_itemsets(basket_lines)
    pairs = [items for items, count in counts.items() if len(items) == 2 and count >= 4]
    expected = [
        (*pair, counts[pair], counts[pair[:1]], counts[pair[1:]]) for pair in pairs
    ]
    assert bag(
        find_frequent_pairs(
            create_df(spark, "basket long, item string", basket_lines), 4, shelf_items
        )
    ) == bag(expected)


def test_frequent_itemset_counts_are_exact_for_all_sizes(spark, basket_lines):
    expected = [
        (items, count)
        for items, count in count_itemsets(basket_lines).items()
        if count >= 4
    ]
    assert max(len(items) for items, _ in expected) > 3
    assert bag(
        find_frequent_itemsets(
            create_df(spark, "basket long, item string", basket_lines), 4
        )
    ) == bag(expected)


def test_rolling_metrics_span_missing_days_and_block_boundaries(spark, rng):
    days = [date(2025, 1, 1) + timedelta(days=offset) for offset in range(200)]
    sales = {
        sale_date: rng.randrange(9)
        for sale_date in [days[0], days[-1], *rng.sample(days, 90)]
    }
    filled_df = fill_missing_days(
        create_df(spark, "day date, sales long", sales.items()), "day"
    ).fillna(0)
    result_df = with_rolling_metrics(
        filled_df, "day", {"quarter": (90, F.sum("sales").over)}
    ).select("day", "quarter")
    assert bag(result_df) == bag(
        (
            end,
            sum(
                n for sale_date, n in sales.items() if 0 <= (end - sale_date).days < 90
            ),
        )
        for end in days
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    ids_df = spark.range(500)
    sample = sample_exact(ids_df, "id", 20, seed=1).collect()
    assert [row.draw_no for row in sample] == list(range(1, 21))
    assert sample_exact(ids_df.repartition(7), "id", 20, seed=1).collect() == sample
    assert sample_exact(ids_df, "id", 20, seed=2).collect() != sample
    assert sample_exact(ids_df.where("id < 3"), "id", 20, seed=1).count() == 3
