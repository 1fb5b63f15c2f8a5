"""Approximate nearest neighbour search using a forest of random-projection trees.

Each tree recursively splits the space at the median of a random projection, so every row belongs to one leaf per
tree. A query traverses all trees best-first through a shared priority queue, always visiting the nearest leaf in any
tree, and the rows in the visited leaves are ranked by exact distance.

The number of leaves to visit depends on the data, so it is calibrated: a brute-force search finds the true neighbours
of a sample of rows, and queries visit as many leaves as are needed to reach the target recall on that sample.

Rows and queries are co-located by shuffling on subtree. Only the splits are broadcast, and their number is bounded by
the size of the sample they are fitted on.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    dense_rank,
    explode,
    row_number,
    shiftright,
)

from tillhouse.llm.support.arrays import to_list_array, to_matrix, row_blocks
from tillhouse.llm.support.columns import collect_bounded_sample
from tillhouse.llm.support.tiles import probe_in_tiles
from tillhouse.llm.support.vectors import (
    select_vectors_with_id,
    is_valid_vector,
    filter_by_dimension,
    count_by_dimension,
)
from tillhouse.sources.scratch import materialize

_NEIGHBOURS_SCHEMA = "query_id long, id long, distance double"
_EMPTY_NEIGHBOURS = pa.schema(
    {"query_id": pa.int64(), "id": pa.int64(), "distance": pa.float64()}
).empty_table()
_MIN_SAMPLES_PER_LEAF = 4
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class ForestSettings:
    """Settings for building and searching the index."""

    trees: int = 8
    leaf_rows: int = 128
    # Target recall, and the number of sample queries used to measure it.
    recall: float = 0.98
    trial_queries: int = 256
    # Maximum sample size for fitting the splits. This also caps the leaves per tree at a quarter of this value.
    sample_rows: int = 32_768
    # Approximate maximum number of rows, and of queries, that a task holds in memory at once.
    tile_rows: int = 16_384
    seed: int = 1


@dataclass(frozen=True)
class Forest:
    """Complete binary trees with one direction per level. The root is node 1; node n has children 2n and 2n + 1."""

    # Projection directions, indexed by tree, level and component.
    directions: np.ndarray
    # Split thresholds, indexed by tree and node.
    splits: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, trees: int, depth: int, seed: int) -> "Forest":
        """Draw random directions, orthogonal where the dimension allows, and split at the sample's medians."""
        rng = np.random.default_rng(seed)
        dim = sample.shape[1]
        bases = np.linalg.qr(
            rng.normal(size=(trees, depth // dim + 1, dim, min(dim, depth + 1)))
        )[0]
        directions = bases.swapaxes(2, 3).reshape(trees, -1, dim)[:, :depth]
        splits = np.zeros((trees, 2**depth))
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for projections in directions[tree] @ sample.T:
                order = np.lexsort((projections, nodes))
                node_ids, starts, sizes = np.unique(
                    nodes[order], return_index=True, return_counts=True
                )
                splits[tree, node_ids] = projections[
                    order[[starts + (sizes - 1) // 2, starts + sizes // 2]]
                ].mean(axis=0)
                nodes = 2 * nodes + (projections > splits[tree, nodes])
        return cls(directions, splits)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in each tree. Leaf ids are zero-based and unique across the forest."""
        trees = np.arange(len(self.splits))
        leaves_per_tree = self.splits.shape[1]
        nodes = np.ones((len(vectors), len(trees)), np.int64)
        for directions in self.directions.swapaxes(0, 1):
            nodes = 2 * nodes + (vectors @ directions.T > self.splits[trees, nodes])
        return nodes + (trees - 1) * leaves_per_tree

    def walk(self, vector: np.ndarray) -> Iterator[int]:
        """Yield the leaves of all trees, ordered by the sum of squared margins of the splits crossed to reach them."""
        projections = (self.directions @ vector).tolist()
        leaves_per_tree = self.splits.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(self.splits))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                margin = projections[tree][node.bit_length() - 1] - self.splits.item(
                    tree, node
                )
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield node + (tree - 1) * leaves_per_tree


def find_nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    count: int = 10,
    settings: ForestSettings = ForestSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Find the `count` approximate nearest neighbours of each query.

    Returns `query_id`, one-based `rank`, `neighbour_id` and Euclidean `distance`. Rows with the query's own id are
    excluded. Ties go to the smaller id, and a query gets fewer neighbours only if there are not enough rows. Rows and
    queries are skipped if their id is null, or their vector is null, zero or has a null or non-finite component. Only
    vectors of the same dimension are compared. Duplicate ids count once, at their minimum distance. Other columns are
    ignored, and empty input returns an empty result.
    """
    stored, valid_queries = (
        select_vectors_with_id(df, id_column, vector_column).where(
            is_valid_vector(col("vector"))
        )
        for df in (corpus, queries)
    )
    # Among identical vectors, only the smallest ids can ever win a tie.
    id_rank = dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    stored = materialize(
        stored.withColumn("place", id_rank)
        .where(col("place") <= count + 1)
        .drop("place")
        .distinct()
    )
    results = [
        _search(
            filter_by_dimension(stored, dim),
            num_rows,
            filter_by_dimension(valid_queries, dim),
            count,
            settings,
        )
        for dim, num_rows in count_by_dimension(stored).items()
    ]
    ranked = _merge_and_rank(
        reduce(
            DataFrame.union,
            results or [corpus.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)],
        ),
        count,
    )
    return ranked.select(
        "query_id", "rank", col("id").alias("neighbour_id"), "distance"
    )


def _search(
    stored: DataFrame,
    num_rows: int,
    queries: DataFrame,
    count: int,
    settings: ForestSettings,
) -> DataFrame:
    sample = collect_bounded_sample(
        stored, num_rows, settings.sample_rows, "id", "vector"
    )
    max_depth = math.floor(math.log2(len(sample) / _MIN_SAMPLES_PER_LEAF))
    depth = max(0, min(math.ceil(math.log2(num_rows / settings.leaf_rows)), max_depth))
    forest = Forest.fit(
        to_matrix(sample["vector"]),
        settings.trees if depth else 1,
        depth,
        settings.seed,
    )

    @arrow_udf("array<long>")
    def assign_leaves(vectors: pa.Array) -> pa.Array:
        return to_list_array(forest.leaves(to_matrix(vectors)))

    index = materialize(stored.withColumn("leaves", assign_leaves("vector")))
    min_visits = _estimate_leaf_visits(
        forest, index, sample.slice(0, settings.trial_queries), count, settings.recall
    )
    samples_per_leaf = np.bincount(
        forest.leaves(to_matrix(sample["vector"])).ravel(), minlength=forest.splits.size
    )
    # Each query is shuffled once per subtree (about half a tile), regardless of how many leaves it visits there.
    subtree_depth = min(
        depth,
        max(0, math.floor(math.log2(settings.tile_rows / 2 * 2**depth / num_rows))),
    )
    postings = index.select("id", "vector", explode("leaves").alias("leaf"))
    return probe_in_tiles(
        materialize(
            _build_probes(
                queries, forest, min_visits, samples_per_leaf, count, subtree_depth
            )
        ),
        postings.withColumn("bucket", shiftright("leaf", subtree_depth)),
        partial(_search_tile, count=count),
        _NEIGHBOURS_SCHEMA,
        settings.tile_rows,
    )


def _estimate_leaf_visits(
    forest: Forest, index: DataFrame, trial_queries: pa.Table, count: int, recall: float
) -> int:
    """Estimate the number of leaf visits needed to reach the target recall on the trial queries."""
    trial_ids = trial_queries["id"].to_numpy()
    trial_vectors = to_matrix(trial_queries["vector"])

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            neighbours = _exact_knn(
                trial_ids,
                trial_vectors,
                batch["id"].to_numpy(),
                to_matrix(batch["vector"]),
                count,
            )
            leaves = batch["leaves"].take(pc.index_in(neighbours["id"], batch["id"]))
            yield from neighbours.append_column("leaves", leaves).to_batches()

    candidates = index.mapInArrow(
        brute_force_search, f"{_NEIGHBOURS_SCHEMA}, leaves array<long>"
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    missing_neighbours = defaultdict(list)
    for row in (
        candidates.withColumn("rank", rank).where(col("rank") <= count).collect()
    ):
        missing_neighbours[row["query_id"]].append(set(row["leaves"]))

    visits_needed = [len(forest.splits)]
    for query_id, vector in zip(trial_ids.tolist(), trial_vectors):
        for visits, leaf in enumerate(forest.walk(vector), 1):
            remaining = [
                leaves for leaves in missing_neighbours[query_id] if leaf not in leaves
            ]
            visits_needed += [visits] * (
                len(missing_neighbours[query_id]) - len(remaining)
            )
            missing_neighbours[query_id] = remaining
            if not remaining:
                break
    return max(len(forest.splits), math.ceil(np.quantile(visits_needed, recall)))


def _build_probes(
    queries: DataFrame,
    forest: Forest,
    min_visits: int,
    samples_per_leaf: np.ndarray,
    count: int,
    subtree_depth: int,
) -> DataFrame:
    """Return one row per query and visited subtree, listing the leaves to search in that subtree."""
    # Visiting this many sampled rows guarantees enough distinct candidates in at least one tree.
    min_samples = len(forest.splits) * (count + 1)

    def group_leaves_by_subtree(vector: np.ndarray) -> dict[int, list[int]]:
        visited, samples_seen = defaultdict(list), 0
        for visits, leaf in enumerate(forest.walk(vector), 1):
            visited[leaf >> subtree_depth].append(leaf)
            samples_seen += samples_per_leaf.item(leaf)
            if visits >= min_visits and samples_seen >= min_samples:
                break
        return visited

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                sub_batch = batch.slice(start, _QUERY_BATCH_SIZE)
                routes = [
                    group_leaves_by_subtree(vector)
                    for vector in to_matrix(sub_batch["vector"])
                ]
                buckets, leaves = zip(
                    *(entry for route in routes for entry in route.items())
                )
                replicated = sub_batch.take(
                    np.repeat(np.arange(len(sub_batch)), list(map(len, routes)))
                )
                yield replicated.append_column(
                    "bucket", pa.array(buckets)
                ).append_column("leaves", pa.array(leaves))

    vector_type = dict(queries.dtypes)["vector"]
    return queries.mapInArrow(
        route_queries, f"id long, vector {vector_type}, bucket long, leaves array<long>"
    )


def _search_tile(probes: pa.Table, stored: pa.Table, count: int) -> pa.Table:
    """Find each query's nearest neighbours among the leaves it visits in one subtree."""
    if not len(probes) or not len(stored):
        return _EMPTY_NEIGHBOURS
    query_ids = probes["id"].to_numpy()
    queries = to_matrix(probes["vector"])
    ids = stored["id"].to_numpy()
    vectors = to_matrix(stored["vector"])
    leaves = stored["leaf"].to_numpy()
    probed_leaves = pc.list_flatten(probes["leaves"]).to_numpy()
    probe_idx = np.repeat(
        np.arange(len(probes)), pc.list_value_length(probes["leaves"]).to_numpy()
    )
    results = [_EMPTY_NEIGHBOURS]
    for leaf in np.intersect1d(probed_leaves, leaves):
        query_idx = probe_idx[probed_leaves == leaf]
        in_leaf = leaves == leaf
        results.append(
            _exact_knn(
                query_ids[query_idx],
                queries[query_idx],
                ids[in_leaf],
                vectors[in_leaf],
                count,
            )
        )
        if sum(map(len, results)) > 8 * count * len(probes):
            results = [_select_top_k(pa.concat_tables(results), count)]
    return _select_top_k(pa.concat_tables(results), count)


def _exact_knn(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
) -> pa.Table:
    """Find exact nearest neighbours, prefiltering with a matrix product and a tolerance for its rounding error."""
    results = []
    squared_norms = np.square(vectors).sum(axis=1)
    kth = min(count, len(ids)) - 1
    for block in row_blocks(len(queries), vectors.size, cells=2**23):
        is_not_self = query_ids[block, None] != ids
        scores = np.where(
            is_not_self, squared_norms - 2 * queries[block] @ vectors.T, np.inf
        )
        tolerance = 1e-12 * (
            squared_norms.max() + np.square(queries[block]).sum(axis=1)
        )
        query_idx, row_idx = np.nonzero(
            is_not_self
            & (scores <= (np.partition(scores, kth)[:, kth] + tolerance)[:, None])
        )
        distances = np.sqrt(
            np.square(queries[block][query_idx] - vectors[row_idx]).sum(axis=1)
        )
        candidates = pa.table(
            [query_ids[block][query_idx], ids[row_idx], distances],
            schema=_EMPTY_NEIGHBOURS.schema,
        )
        results.append(_select_top_k(candidates, count))
    return pa.concat_tables(results)


def _select_top_k(candidates: pa.Table, count: int) -> pa.Table:
    query_ids, ids, distances = (column.to_numpy() for column in candidates.columns)
    order = np.lexsort((ids, distances, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    return candidates.take(order[ranks < count])


def _merge_and_rank(candidates: DataFrame, count: int) -> DataFrame:
    """Merge and rank the per-tile results, deduplicating neighbours found through multiple trees."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    # Spark also applies this limit before the shuffle.
    top_k = candidates.withColumn("rank", rank).where(col("rank") <= count)
    return (
        top_k.groupBy("query_id", "id")
        .agg(F.min("distance").alias("distance"))
        .withColumn("rank", rank)
    )
