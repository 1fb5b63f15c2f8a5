"""Find all 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and assign partition i a threshold t_i >= -1. If the thresholds sum to d - m + 1,
two fingerprints within distance d differ by at most t_i bits in some partition i. Any such allocation finds every
neighbour, so each fingerprint uses the one with the lowest estimated cost: it skips partitions where its value is
common and searches a larger radius where its value is rare. Grouping correlated bits increases the skew that this
exploits. See Qin et al., "GPH: Similarity Search in Hamming Space" (2018).

The statistics cover all fingerprints and have a fixed size. They affect performance only, never the result.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from tillhouse.llm.support.arrays import (
    enumerate_counts,
    row_blocks,
    batch_slices_by_size,
)
from tillhouse.llm.support.components import spanning_stars
from tillhouse.llm.support.tiles import probe_in_tiles

FINGERPRINT_BITS = 64

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 20
# Maximum bit width of an exact histogram. Wider partitions are estimated by combining several histograms.
_HISTOGRAM_BITS = 16
_CANDIDATE_BATCH_SIZE = 2**20


def unpack_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant first."""
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, FINGERPRINT_BITS)


def _bit_mask(bits: tuple[int, ...]) -> np.int64:
    return np.uint64(sum(1 << bit for bit in bits)).astype(np.int64)


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [(total + part) // num_parts for part in range(num_parts)]


def _uniform_probe_counts(num_partitions: int, distance: int) -> list[tuple[int, int]]:
    """Return each partition's width and probe count, assuming evenly allocated thresholds."""
    allocations = zip(
        _split_evenly(FINGERPRINT_BITS, num_partitions),
        _split_evenly(distance + 1, num_partitions),
    )
    return [
        (width, _hamming_ball_size(width, units - 1)) for width, units in allocations
    ]


def choose_partition_count(total: int, distance: int) -> int:
    """Return the bit partition count with the lowest estimated cost. Larger inputs favour fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        return sum(
            probes * (_PROBE_COST + total / 2**width)
            for width, probes in _uniform_probe_counts(num_partitions, distance)
        )

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, total: int, num_partitions: int
) -> list[tuple[int, ...]]:
    """Build evenly sized partitions by greedily adding the unassigned bit most correlated with the current group."""
    means = np.diag(cooccurrence) / total
    std_devs = np.sqrt(means * (1 - means)).clip(1e-9)
    correlation = np.abs(cooccurrence / total - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    np.fill_diagonal(correlation, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for width in _split_evenly(FINGERPRINT_BITS, num_partitions):
        group = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(group) < width:
            group.append(
                unassigned.pop(
                    correlation[np.ix_(group, unassigned)].sum(axis=0).argmax()
                )
            )
        groups.append(tuple(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds for each fingerprint and partition by dynamic programming.

    `costs[f, i, u]` is the cost of threshold u - 1 in partition i for fingerprint f. The units u allocated across
    partitions must sum to the budget, `costs.shape[2] - 1`.
    """
    num_rows, num_partitions, num_levels = costs.shape
    # Minimum cost of each budget over the partitions processed so far.
    min_costs, backpointers = costs[:, 0], []
    for partition in range(1, num_partitions):
        candidate_costs = np.full((num_rows, num_levels, num_levels), np.inf)
        for units in range(num_levels):
            candidate_costs[:, units:, units] = (
                min_costs[:, : num_levels - units] + costs[:, partition, units, None]
            )
        min_costs = candidate_costs.min(axis=2)
        backpointers.append(candidate_costs.argmin(axis=2))
    remaining = np.full(num_rows, num_levels - 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[np.arange(num_rows), remaining])
        remaining = remaining - allocations[-1]
    return np.column_stack([remaining, *reversed(allocations)]) - 1


def _histogram_groups(partition: tuple[int, ...]) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _HISTOGRAM_BITS))


def _pack_bit_group(bits: np.ndarray, group: np.ndarray) -> np.ndarray:
    return bits[:, group] @ (1 << np.arange(len(group)))


def _distance_distribution(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    """Return, for each value, the fraction of fingerprints at each Hamming distance from 0 to `distance`."""
    values = np.arange(2**width)
    distribution = np.zeros((2**width, distance + 1), np.float32)
    distribution[:, 0] = histogram[values] / histogram.sum()
    for bit in range(width):
        distribution[:, 1:] += distribution[values ^ (1 << bit), :-1]
    return distribution


def _aggregate_bit_counts(
    df: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply `count` to each batch of unpacked fingerprints and sum the resulting arrays of `size` elements."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += (
                count(unpack_bits(batch["fingerprint"].to_numpy()))
                .astype(np.int64)
                .ravel()
            )
        slots = np.flatnonzero(counts)
        yield pa.record_batch({"slot": slots, "count": counts[slots]})

    partial_sums = df.select("fingerprint").mapInArrow(
        compute_partial_sums, "slot long, count long"
    )
    slots, sums = partial_sums.groupBy("slot").sum("count").toArrow().columns
    return np.bincount(slots.to_numpy(), sums.to_numpy(), size)


@dataclass(frozen=True)
class Partitioning:
    """Bit partitions and the statistics used to estimate their candidate counts."""

    partitions: list[tuple[int, ...]]
    # Hamming distance distributions, indexed by partition and histogram group.
    rings: list[list[np.ndarray]]
    total: int
    distance: int

    @classmethod
    def fit(
        cls, df: DataFrame, total: int, distance: int, count: int
    ) -> "Partitioning":
        """Group the bits into `count` partitions and build their histograms, in two scans of the fingerprints."""
        cooccurrence = _aggregate_bit_counts(
            df,
            lambda bits: bits.T.astype(float) @ bits.astype(float),
            FINGERPRINT_BITS * FINGERPRINT_BITS,
        )
        partitions = group_correlated_bits(
            cooccurrence.reshape(FINGERPRINT_BITS, FINGERPRINT_BITS), total, count
        )
        groups = [
            group for partition in partitions for group in _histogram_groups(partition)
        ]
        num_bins = 2**_HISTOGRAM_BITS

        def count_values(bits: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    np.bincount(_pack_bit_group(bits, group), minlength=num_bins)
                    for group in groups
                ]
            )

        histograms = iter(
            _aggregate_bit_counts(df, count_values, len(groups) * num_bins).reshape(
                -1, num_bins
            )
        )
        distributions = [
            [
                _distance_distribution(next(histograms), len(group), distance)
                for group in _histogram_groups(partition)
            ]
            for partition in partitions
        ]
        return cls(partitions, distributions, total, distance)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the search radius for each fingerprint and partition; -1 skips the partition."""
        bits = unpack_bits(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(bits), len(self.partitions), self.distance + 2))
        for index, (partition, tables) in enumerate(zip(self.partitions, self.rings)):
            probs, *rest = (
                table[_pack_bit_group(bits, group)]
                for group, table in zip(_histogram_groups(partition), tables)
            )
            for group_probs in rest:
                probs = np.column_stack(
                    [
                        (probs[:, : r + 1] * group_probs[:, r::-1]).sum(axis=1)
                        for r in radii
                    ]
                )
            probe_counts = np.array(
                [_hamming_ball_size(len(partition), radius) for radius in radii], float
            )
            costs[:, index, 1:] = (
                self.total * probs.cumsum(axis=1) + _PROBE_COST * probe_counts
            )
        return allocate_thresholds(costs)

    def probes(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield each row once per lookup `key`, covering every value within each partition's search radius."""
        fingerprints = batch["fingerprint"].to_numpy()
        for index, (partition, radii) in enumerate(
            zip(self.partitions, self.thresholds(fingerprints).T)
        ):
            flip_masks = []
            for radius in range(radii.max() + 1):
                flip_masks += map(_bit_mask, combinations(partition, radius))
                rows = np.flatnonzero(radii == radius)
                for block in row_blocks(len(rows), len(flip_masks)):
                    keys = (
                        (fingerprints[rows[block], None] & _bit_mask(partition))
                        ^ np.array(flip_masks)
                        ^ index
                    )
                    yield batch.take(
                        np.repeat(rows[block], len(flip_masks))
                    ).append_column("key", pa.array(keys.ravel()))


def find_hamming_links(
    df: DataFrame,
    distance: int,
    num_partitions: int | None = None,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return (`id`, `anchor`) edges with the same connected components as all pairs within `distance` bits.

    `df` must hold distinct fingerprints as `id` and `fingerprint`, and is scanned several times. By default, the
    number of bit partitions is derived from the row count.
    """
    spark, total = df.sparkSession, df.count()
    if not total:
        return spark.createDataFrame([], "id long, anchor long")
    num_partitions = num_partitions or choose_partition_count(total, distance)
    partitioning = Partitioning.fit(df, total, distance, num_partitions)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from partitioning.probes(batch)

    index_keys = [
        col("fingerprint")
        .bitwiseAND(lit(int(_bit_mask(partition))).cast("long"))
        .bitwiseXOR(index)
        for index, partition in enumerate(partitioning.partitions)
    ]
    expected_probes = total * sum(
        probes for _, probes in _uniform_probe_counts(num_partitions, distance)
    )
    bucket = pmod(xxhash64("key"), math.ceil(2 * expected_probes / tile_rows))
    fingerprints = df.select("id", "fingerprint")
    return probe_in_tiles(
        fingerprints.mapInArrow(
            generate_probes, "id long, fingerprint long, key long"
        ).withColumn("bucket", bucket),
        fingerprints.withColumn("key", explode(array(*index_keys))).withColumn(
            "bucket", bucket
        ),
        partial(_verify_candidates, distance=distance),
        "id long, anchor long",
        tile_rows,
    )


def _verify_candidates(probes: pa.Table, stored: pa.Table, distance: int) -> pa.Table:
    stored = stored.sort_by("key")
    probe_ids, probe_fingerprints, probe_keys = (
        probes[name].to_numpy() for name in ("id", "fingerprint", "key")
    )
    ids, fingerprints, keys = (
        stored[name].to_numpy() for name in ("id", "fingerprint", "key")
    )
    starts = np.searchsorted(keys, probe_keys)
    counts = np.searchsorted(keys, probe_keys, "right") - starts
    members = roots = np.empty(0, np.int64)
    for batch in batch_slices_by_size(counts, _CANDIDATE_BATCH_SIZE):
        probe_idx, stored_idx = enumerate_counts(counts[batch])
        stored_idx += starts[batch][probe_idx]
        is_match = (
            np.bitwise_count(
                (probe_fingerprints[batch][probe_idx] ^ fingerprints[stored_idx]).view(
                    np.uint64
                )
            )
            <= distance
        )
        src = probe_ids[batch][probe_idx[is_match]]
        dst = ids[stored_idx[is_match]]
        # Each edge is found in both directions, so keep only one.
        members, roots = spanning_stars(
            np.append(members, src[src > dst]), np.append(roots, dst[src > dst])
        )
    return pa.table({"id": members, "anchor": roots})
