"""Find near-duplicate embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots (reference points). Near-duplicates have almost the
same pivots. Each pivot has an inverted list of the vectors whose signatures contain it. Two vectors in a list form a
candidate pair if they share enough pivots, and are linked if their exact cosine similarity meets the threshold.

Each pair is evaluated only in the list of its lowest shared pivot, so no link is counted twice. Tasks return link
counts and spanning edges rather than pairs, which keeps the output linear even for large clusters of near-duplicates.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    lit,
    sha2,
    sort_array,
    unhex,
    when,
)

from tillhouse.llm.support.arrays import to_list_array, to_matrix, row_blocks
from tillhouse.llm.support.columns import collect_bounded_sample
from tillhouse.llm.support.components import find_component_roots, spanning_stars
from tillhouse.llm.support.tiles import pair_in_tiles
from tillhouse.llm.support.vectors import (
    select_vectors_with_id,
    is_valid_vector,
    filter_by_dimension,
    count_by_dimension,
)
from tillhouse.sources.scratch import materialize

_LINKS_SCHEMA = "id long, links long, anchor long"
_EMPTY_LINKS = pa.schema(
    dict.fromkeys(["id", "links", "anchor"], pa.int64())
).empty_table()
# Above this fraction of candidate pairs in a tile, one matrix multiplication is cheaper than per-pair dot products.
_DENSITY_THRESHOLD = 0.02


@dataclass(frozen=True)
class PivotSettings:
    """Settings for building and searching the pivot index."""

    # Number of nearest pivots in a vector's signature, and the minimum number that a candidate pair must share.
    described_by: int = 10
    shared: int = 3
    # Upper bound on the pivot sample size, which is otherwise 4 * sqrt(row count).
    max_pivots: int = 16_384
    # Longer inverted lists are compared in tiles of roughly this many vectors.
    tile_rows: int = 1_024


def find_embedding_duplicates(
    df: DataFrame,
    threshold: float = 0.95,
    settings: PivotSettings = PivotSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings and return each row's id with `n_links`, `component_id` and `kept`.

    Two rows are linked if the index selects them as candidates and their cosine similarity is at least `threshold`.
    Identical vectors are always linked. `n_links` counts the other rows directly linked to a row. `component_id` is the
    smallest id in the connected component, and `kept` is true for the row with that id.

    Vectors that are null, all zero, or contain a null or non-finite value are never linked, nor are vectors of
    different dimensions. Rows with a null id are dropped, and each duplicate row counts as an additional copy. Other
    columns are ignored, and an empty input produces an empty result.
    """
    vectors = select_vectors_with_id(df, id_column, vector_column)
    digest = when(
        is_valid_vector(col("vector")), unhex(sha2(col("vector").cast("string"), 256))
    )
    hashed = vectors.withColumn("digest", digest)
    distinct_vectors = materialize(
        hashed.where(is_valid_vector(col("vector")))
        .groupBy("digest", "vector")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
    links_by_dim = [
        _find_links(
            filter_by_dimension(distinct_vectors, dim).drop("digest"),
            num_vectors,
            threshold,
            settings,
        )
        for dim, num_vectors in count_by_dimension(distinct_vectors).items()
    ]
    links = materialize(
        reduce(
            DataFrame.union,
            links_by_dim or [df.sparkSession.createDataFrame([], _LINKS_SCHEMA)],
        )
    )
    duplicates = materialize(
        distinct_vectors.join(
            links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(find_component_roots(links, "id", "anchor"), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(root, id) AS root",
        )
        .where("n_links > 0")
    )
    component_id = coalesce("root", "id")
    return hashed.join(duplicates, "digest", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
    )


def _find_links(
    vectors: DataFrame, n_rows: int, threshold: float, settings: PivotSettings
) -> DataFrame:
    """Return each linked vector's link count and the smallest id in its connected component, per tile."""
    sample = collect_bounded_sample(
        vectors,
        n_rows,
        min(settings.max_pivots, math.ceil(4 * math.sqrt(n_rows))),
        "vector",
    )
    pivots = _select_separated_vectors(_unit_vectors(sample["vector"]), threshold)
    signature_length = min(settings.described_by, len(pivots))
    # With few pivots, any two signatures are guaranteed to overlap.
    min_shared = max(
        min(settings.shared, signature_length), 2 * signature_length - len(pivots)
    )
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("array<int>")
    def compute_signatures(batch: pa.Array) -> pa.Array:
        return to_list_array(
            nearest_pivots(
                _unit_vectors(batch), broadcast_pivots.value, signature_length
            )
        )

    indexed = materialize(vectors.withColumn("pivots", compute_signatures("vector")))
    # Skip each vector's highest `min_shared - 1` pivots, which can't be a candidate pair's lowest shared pivot.
    buckets = explode(
        F.slice(sort_array("pivots"), 1, signature_length - min_shared + 1)
    )
    link_tile = partial(_link_tile, shared=min_shared, threshold=threshold)
    return pair_in_tiles(
        indexed.withColumn("bucket", buckets),
        link_tile,
        _LINKS_SCHEMA,
        settings.tile_rows,
    )


def _unit_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _rescale_vectors(list_array)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_vectors(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring, without changing cosine similarity."""
    vectors = to_matrix(list_array)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _select_separated_vectors(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the sampled vectors that have no earlier vector within twice the threshold angle.

    Otherwise a large cluster of near-duplicates would supply many pivots, which its members would rank arbitrarily.
    """
    max_similarity = math.cos(min(math.pi, 2 * math.acos(min(threshold, 0.95))))
    is_redundant = [
        np.tril(sample[block] @ sample.T >= max_similarity, block.start - 1).any(axis=1)
        for block in row_blocks(len(sample), len(sample))
    ]
    return sample[~np.concatenate(is_redundant)]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each unit vector's `k` nearest pivots, nearest first."""
    results = []
    for block in row_blocks(len(vectors), len(pivots)):
        distances = -vectors[block] @ pivots.T
        nearest = np.argpartition(distances, k - 1)[:, :k]
        order = np.take_along_axis(distances, nearest, axis=1).argsort()
        results.append(np.take_along_axis(nearest, order, axis=1))
    return np.concatenate(results).astype(np.int32)


def _candidates(
    left: np.ndarray, right: np.ndarray, pivot: int, shared: int
) -> np.ndarray:
    """Return a mask of the signature pairs with at least `shared` common pivots, of which `pivot` is the lowest."""
    pivot_ids, inverse = np.unique(np.concatenate([left, right]), return_inverse=True)
    inverse = inverse.reshape(-1, left.shape[1])
    incidence = np.zeros((len(pivot_ids), len(right)), np.int16)
    incidence[inverse[len(left) :], np.arange(len(right))[:, None]] = 1
    # Weight lower pivots negatively so that sharing even one disqualifies the pair.
    incidence[pivot_ids < pivot] *= -left.shape[1]
    return sum(incidence[column] for column in inverse[: len(left)].T) >= shared


def _link_tile(
    left: pa.Table, right: pa.Table, shared: int, threshold: float
) -> pa.Table:
    if not len(left) or not len(right):
        return _EMPTY_LINKS
    signatures = (to_matrix(side["pivots"], np.int32) for side in (left, right))
    candidates = _candidates(*signatures, left["bucket"][0].as_py(), shared)
    left_idx, right_idx = np.nonzero(
        np.triu(candidates, 1) if left is right else candidates
    )

    left_vectors = _rescale_vectors(left["vector"])
    right_vectors = _rescale_vectors(right["vector"])
    if len(left_idx) > _DENSITY_THRESHOLD * candidates.size:
        dot_products = (left_vectors @ right_vectors.T)[left_idx, right_idx]
    else:
        dot_products = np.einsum(
            "ij,ij->i", left_vectors[left_idx], right_vectors[right_idx]
        )
    norms = np.sqrt(
        np.square(left_vectors).sum(axis=1)[left_idx]
        * np.square(right_vectors).sum(axis=1)[right_idx]
    )
    is_link = dot_products / norms >= threshold
    left_idx = left_idx[is_link]
    right_idx = right_idx[is_link]

    endpoints = left["id"].to_numpy()[left_idx], right["id"].to_numpy()[right_idx]
    ids, inverse = np.unique(np.concatenate(endpoints), return_inverse=True)
    link_weights = np.concatenate(
        [right["copies"].to_numpy()[right_idx], left["copies"].to_numpy()[left_idx]]
    )
    members, roots = spanning_stars(*endpoints)
    anchors = ids.copy()
    anchors[np.searchsorted(ids, members)] = roots
    return pa.table(
        [ids, np.bincount(inverse, link_weights).astype(np.int64), anchors],
        schema=_EMPTY_LINKS.schema,
    )
