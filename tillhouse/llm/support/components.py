"""Connected components of duplicate graphs, with one shuffle per iteration.

Nodes are hash-partitioned into shards. In each iteration, a shard receives the edges incident to its nodes, finds
their components, and rewires each into a two-level star: a node points to the smallest member in its own shard, and
only that member points to the component's root. This spreads a giant component evenly across shards. Iteration stops
when no edge changes, and the iteration count is logarithmic in the length of the longest chain. See Kim et al.,
"UniCon: A unified star-operation to efficiently find connected components on a cluster of commodity hardware" (2022).
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode

from tillhouse.sources.scratch import IterationState

_EDGES_PER_SHARD = 500_000
_MAX_BUFFERED_BATCHES = 100
_STARS_SCHEMA = "node long, parent long, node_shard long, parent_shard long, root long, seen_by long, changed boolean"
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest: return the sorted non-root nodes and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parent]
    return nodes[nodes != roots], roots[nodes != roots]


def rewire_edges(edges: pa.Table, num_shards: int, shard_id: int = -1) -> pa.Table:
    """Rewire (`node`, `parent`) edges into two-level stars and flag whether any edge changed."""

    def hash_to_shard(ids: np.ndarray) -> np.ndarray:
        return ((ids.view(np.uint64) * _HASH_MULTIPLIER) >> np.uint64(32)).astype(
            np.int64
        ) % num_shards

    old_nodes = edges["node"].to_numpy()
    old_parents = edges["parent"].to_numpy()
    nodes, roots = spanning_stars(old_nodes, old_parents)
    group_keys = np.unique(roots, return_inverse=True)[1] * num_shards + hash_to_shard(
        nodes
    )
    _, first_idx, group_idx = np.unique(
        group_keys, return_index=True, return_inverse=True
    )
    local_roots = nodes[first_idx[group_idx]]
    parents = np.where(nodes == local_roots, roots, local_roots)
    node_idx = np.searchsorted(nodes, old_nodes).clip(max=len(nodes) - 1)
    changed = np.any(
        (nodes[node_idx] != old_nodes) | (parents[node_idx] != old_parents)
    )
    return pa.table(
        {
            "node": nodes,
            "parent": parents,
            "node_shard": hash_to_shard(nodes),
            "parent_shard": hash_to_shard(parents),
            "root": roots,
            "seen_by": np.full(len(nodes), shard_id),
            "changed": np.full(len(nodes), changed),
        }
    )


def find_component_roots(
    links: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each linked `id` to its `root`, the smallest id in its connected component. Roots themselves are omitted."""
    state = IterationState()
    edges = state.advance(
        links.where(col(src_column) != col(dst_column))
        .select(src_column, dst_column)
        .toDF("node", "parent")
    )
    num_shards = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / _EDGES_PER_SHARD),
    )

    def rewire_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while buffered := list(islice(batches, _MAX_BUFFERED_BATCHES)):
            yield from rewire_edges(
                pa.Table.from_batches(buffered), num_shards
            ).to_batches()

    def rewire_shard(shard_edges: pa.Table) -> pa.Table:
        return rewire_edges(shard_edges, num_shards, shard_edges["shard"][0].as_py())

    # Rewire map-side to spread the edges of high-degree nodes before the first shuffle.
    stars = edges.mapInArrow(rewire_partition, _STARS_SCHEMA)
    endpoint_shards = explode(
        array_distinct(array("node_shard", "parent_shard"))
    ).alias("shard")
    while True:
        edges_by_shard = stars.select("node", "parent", endpoint_shards).groupBy(
            "shard"
        )
        stars = state.advance(edges_by_shard.applyInArrow(rewire_shard, _STARS_SCHEMA))
        if stars.where("changed").isEmpty():
            return stars.where("node_shard = seen_by").select(
                col("node").alias("id"), "root"
            )
