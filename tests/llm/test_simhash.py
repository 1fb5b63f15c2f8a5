import random
from itertools import product

import numpy as np
import pytest

from tests.llm import plain
from tests.support import bag, create_df
from tillhouse.llm import pigeonhole, queries
from tillhouse.llm.simhash import drop_near_duplicates, cluster_near_duplicates


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def create_fingerprints_df(spark, fingerprints):
    return create_df(
        spark,
        "id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()],
    )


def test_sample_document_clusters_match_brute_force(spark, corpus):
    fingerprints = {
        row["doc_id"]: plain.simhash(row["text"])
        for row in plain.table(corpus, "documents")
    }
    roots = plain.hamming_clusters(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", roots[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert bag(queries.simhash_classes(spark, corpus)) == bag(expected)


@pytest.mark.parametrize(
    ("distance", "partitions"), [(3, None), (3, 3), (3, 2), (6, 4), (0, None)]
)
def test_links_preserve_connectivity_in_dense_clusters_and_hot_buckets(
    spark, distance, partitions
):
    rng = random.Random(1)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centres = [rng.getrandbits(64) for _ in range(100)]
    values = {
        *centres,
        *(
            flip_bits(centre, num_bits)
            for centre in centres
            for num_bits in (distance, distance + 1)
        ),
    }
    values |= {flip_bits(centres[0], rng.randint(1, 6)) for _ in range(200)}
    values |= {rng.getrandbits(20) for _ in range(250)}
    fingerprints = dict(enumerate(rng.sample(sorted(values), len(values))))
    links = pigeonhole.find_hamming_links(
        create_fingerprints_df(spark, fingerprints), distance, partitions, tile_rows=200
    ).collect()
    assert plain.connected_components(fingerprints, links) == plain.hamming_clusters(
        fingerprints, distance
    )


def test_threshold_allocation_minimizes_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(1).exponential(size=(50, 3, 5)).cumsum(axis=2)
    valid_allocations = [
        units for units in product(range(5), repeat=3) if sum(units) == 4
    ]
    for cost_table, thresholds in zip(costs, pigeonhole.allocate_thresholds(costs)):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: cost_table[range(3), units].sum()
        )


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(1)
    bits = (
        np.tile(rng.random((4000, 4)), 16) + 0.5 * rng.random((4000, 64)) > 0.75
    ).astype(float)
    groups = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, groups)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]


def test_fingerprint_skips_partition_where_its_value_is_frequent(spark):
    rng = random.Random(1)
    fingerprints = {
        doc_id: rng.getrandbits(48) << 16 | (0xFFFF if doc_id % 2 else 0)
        for doc_id in range(3000)
    }
    partitioning = pigeonhole.Partitioning.fit(
        create_fingerprints_df(spark, fingerprints),
        len(fingerprints),
        distance=3,
        count=4,
    )
    skewed_index = [sorted(partition) for partition in partitioning.partitions].index(
        list(range(16))
    )
    thresholds = partitioning.thresholds(
        np.array([to_signed_int64(value) for value in fingerprints.values()])
    )
    assert set(thresholds[:, skewed_index]) == {-1} and set(thresholds.sum(axis=1)) == {
        0
    }


def test_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 3) for power in (5, 7, 10)
    ] == [4, 3, 2]


def test_handles_edge_case_texts_and_rows(spark):
    long_text = plain.generate_text(1, 70_000)
    texts = [
        None,
        "",
        " \t\x0b",
        "One",
        "oNE",
        "one  two",
        "ONE\ntwo",
        "É",
        "é",
        "a\xa0b c",
        "x " * 70_000,
        long_text,
    ]
    texts += [long_text + " end", "a b c d"]
    rows = [*enumerate(texts), (3, "One"), (None, "one")]
    docs_df = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS fingerprint", "2 AS copy", "3 AS id"
    )
    fingerprints = dict(enumerate(map(plain.simhash, texts)))
    roots = plain.hamming_clusters(fingerprints)
    expected_clusters = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), roots[doc_id])
        for doc_id, _ in rows[:-1]
    ]
    assert bag(cluster_near_duplicates(docs_df)) == bag(expected_clusters)
    expected_deduplicated = [
        (*row, 1, 2, 3) for row in rows if roots.get(row[0]) == row[0]
    ]
    assert bag(drop_near_duplicates(docs_df)) == bag(expected_deduplicated)
    assert cluster_near_duplicates(docs_df.limit(0)).isEmpty()
