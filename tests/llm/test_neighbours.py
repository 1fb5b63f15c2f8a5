from collections import defaultdict
from itertools import islice

import numpy as np
import pytest

from tests.llm import plain
from tests.support import bag, create_df
from tillhouse.llm import queries
from tillhouse.llm.neighbours import Forest, ForestSettings, find_nearest_neighbours


def compute_recall(result_df, vectors, query_ids, count=10):
    neighbours_by_query = defaultdict(list)
    for query_id, rank, neighbour_id, distance in sorted(result_df.collect()):
        assert rank == len(neighbours_by_query[query_id]) + 1
        assert distance == pytest.approx(
            np.linalg.norm(vectors[query_id] - vectors[neighbour_id]), abs=1e-12
        )
        neighbours_by_query[query_id].append((distance, neighbour_id))
    hits = 0
    for query_id in query_ids:
        assert len(set(neighbours_by_query[query_id])) == count and neighbours_by_query[
            query_id
        ] == sorted(neighbours_by_query[query_id])
        ranked_ids = np.argsort(
            np.linalg.norm(vectors - vectors[query_id], axis=1), kind="stable"
        )
        hits += len(
            set(ranked_ids[ranked_ids != query_id][:count])
            & {neighbour_id for _, neighbour_id in neighbours_by_query[query_id]}
        )
    assert set(neighbours_by_query) == set(query_ids)
    return hits / (count * len(query_ids))


def test_recall_on_sample_embeddings(spark, test_data):
    sf_dir = str(test_data / "sf0.1")
    rows = sorted(plain.table(sf_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.array([row["embedding"] for row in rows])
    result_df = queries.embedding_neighbours(spark, sf_dir, every=50)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert compute_recall(result_df, vectors, range(0, len(rows), 50)) >= 0.95


def test_recall_with_exact_duplicates_dense_cluster_and_small_tiles(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 6))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 1e-7 * rng.normal(size=(500, 6))
    df = plain.create_embeddings_df(spark, vectors)
    result_df = find_nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), 10, ForestSettings(4, 32, tile_rows=24)
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 20)) >= 0.93
    duplicates = result_df.where("query_id = 60").orderBy("rank").collect()
    assert [(row["neighbour_id"], row["distance"]) for row in duplicates] == [
        (3 * i, 0) for i in range(10)
    ]


def test_traversal_starts_with_query_leaf_in_each_tree_and_visits_all_leaves():
    vectors = np.random.default_rng(1).normal(size=(512, 3))
    forest = Forest.fit(vectors, trees=5, depth=6, seed=1)
    leaves = forest.leaves(vectors)
    assert set(np.bincount(leaves.ravel())) == {8}
    assert list(islice(forest.walk(vectors[9]), 5)) == leaves[9].tolist()
    assert sorted(forest.walk(vectors[9])) == list(range(5 * 64))


def test_handles_edge_case_rows_ties_and_column_name_collisions(spark):
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, 9.0]),
        (None, [1.0, 0.0]),
        (4, None),
        (5, [0.0, -0.0]),
        (6, [1.0, None]),
        (7, [1.0, float("nan")]),
        (8, [1.0, float("-inf")]),
        (9, []),
        (10, [1.0, 0.0, 0.0]),
    ]
    df = create_df(spark, "vec_id long, embedding array<float>", rows).selectExpr(
        "*", "'x' AS id", "1 AS vector"
    )
    result_df = find_nearest_neighbours(
        df, df.where("vec_id IS NULL OR vec_id NOT IN (2, 3)")
    )
    assert bag(result_df) == bag([(1, 1, 2, 1.0), (1, 2, 3, 1.0)])


def test_returns_no_rows_when_either_input_is_empty(spark):
    df = plain.create_embeddings_df(spark, np.eye(3))
    assert find_nearest_neighbours(df.limit(0), df).isEmpty()
    assert find_nearest_neighbours(df, df.limit(0)).isEmpty()
