import numpy as np

from tests.llm import plain
from tests.support import bag, create_df
from tillhouse.llm import queries
from tillhouse.llm.embedding_dedup import (
    PivotSettings,
    find_embedding_duplicates,
    nearest_pivots,
)


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(vectors):
    adjacency = normalize(vectors) @ normalize(vectors).T >= 0.95
    roots = plain.connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_skewed_exact_and_near_duplicate_groups_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(300, 32)))
    near_duplicates = rotate_to_cosine(np.tile(base[0], (300, 1)), 0.996, rng)
    exact_duplicates = np.tile(near_duplicates[0], (300, 1))
    scaled = 7 * rotate_to_cosine(base[:50], 0.99, rng)
    vectors = rng.permutation(
        np.vstack([base, near_duplicates, exact_duplicates, scaled])
    )
    result_df = find_embedding_duplicates(
        plain.create_embeddings_df(spark, vectors),
        settings=PivotSettings(tile_rows=100),
    )
    assert bag(result_df) == bag(brute_force_duplicates(vectors))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    base = normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:1000], 0.950001, rng),
            rotate_to_cosine(base[1000:], 0.949999, rng),
        ]
    )
    link_counts = [
        row["n_links"]
        for row in sorted(
            find_embedding_duplicates(
                plain.create_embeddings_df(spark, vectors)
            ).collect()
        )
    ]
    assert np.mean(link_counts[:1000]) >= 0.99 and max(link_counts) == 1
    assert not any(link_counts[1000:2000])


def test_transitive_matches_form_one_connected_component(spark):
    angles = np.radians([45, 15, 30, 0, 90])
    result_df = find_embedding_duplicates(
        plain.create_embeddings_df(
            spark, np.column_stack([np.cos(angles), np.sin(angles)])
        )
    )
    assert bag(result_df) == bag(
        [
            (0, 1, 0, True),
            (1, 2, 0, False),
            (2, 2, 0, False),
            (3, 1, 0, False),
            (4, 0, 4, True),
        ]
    )


def test_pivots_are_listed_nearest_first():
    assert nearest_pivots(np.array([[0.1, 0.7, 0.2, 0.5]]), np.eye(4), 3).tolist() == [
        [1, 3, 2]
    ]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        None,
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 0.0],
        [],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e300, 0.0]),
        (11, [1e-300, 0.0]),
        (11, [1e-300, 0.0]),
    ]
    rows += [(None, [1.0, 0.0]), (12, [1.0, 0.0, 0.0])]
    df = create_df(spark, "vec_id long, embedding array<double>", rows).selectExpr(
        "*", "0 AS digest", "0 AS kept"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 12)
    ]
    assert bag(find_embedding_duplicates(df)) == bag(
        [*singletons, (10, 2, 10, True), (11, 2, 10, False), (11, 2, 10, False)]
    )
    assert find_embedding_duplicates(df.limit(0)).isEmpty()


def test_sample_embeddings_match_brute_force(spark, corpus):
    rows = sorted(plain.table(corpus, "embeddings"), key=lambda row: row["vec_id"])
    result_df = queries.embedding_classes(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert bag(result_df) == bag(
        brute_force_duplicates(np.array([row["embedding"] for row in rows]))
    )
