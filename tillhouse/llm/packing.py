"""Pack tokenized documents into fixed-capacity sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of exactly g free tokens. Each piece is placed to minimize the
sum of all N(g) squared. This keeps many gap sizes available, so later pieces tend to fit one exactly.
See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).

The algorithm is sequential, so pieces are hash-partitioned into shards of bounded size that are packed in parallel.
Every shard sees the same length distribution, and sharding costs about one partially filled sequence per shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.support.arrays import to_binary_array, enumerate_counts
from tillhouse.llm.support.columns import named, text_bytes
from tillhouse.llm.support.tokenizer import Tokenizer, split_batch
from tillhouse.operators.partitioning import (
    repartition_by_keys,
    detect_hot_keys,
    repartition_if_small,
)
from tillhouse.sources.scratch import materialize

# At up to 2,048 tokens per piece, a shard of this size takes at most 64 MB including token ids.
PIECES_PER_SHARD = 8_192

_REPACK_ATTEMPTS = 300
_SEQUENCES_PER_REPACK = 24


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and return rows of `doc_id`, `piece`, `start`, `length` and `ids`.

    Only documents longer than `capacity` are split. The first piece holds the remainder and the others are full. `ids`
    holds little-endian unsigned 32-bit integers. Null or empty text yields only `end_id`. Every row is a document,
    even if its id is null or duplicated. Other columns are ignored, and empty input returns no pieces.
    """

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sub_batch in split_batch(batch, "text"):
                token_ids, doc_offsets = tokenizer.encode(sub_batch["text"])
                num_full_pieces, remainder = np.divmod(np.diff(doc_offsets), capacity)
                doc_idx, piece_idx = enumerate_counts(num_full_pieces + 1)
                first_length = remainder[doc_idx] + 1
                length = np.where(piece_idx == 0, first_length, capacity)
                terminated_ids = np.insert(token_ids, doc_offsets[1:], end_id)
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": first_length + piece_idx * capacity - length,
                        "length": length,
                        "ids": to_binary_array(
                            terminated_ids, np.append(0, np.cumsum(length))
                        ).cast(pa.binary()),
                    }
                )

    texts = docs.select(
        named(id_column).cast("long").alias("doc_id"),
        text_bytes(named(text_column)).alias("text"),
    )
    return repartition_if_small(texts).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths in input order and return zero-based sequence ids and offsets. Ties go to the smallest gap."""
    # Change in the sum of squares when N(g) is decremented: infinite if N(g) is 0, and zero for a new sequence.
    removal_cost = np.append(np.full(capacity, np.inf), 0)
    # Change in the sum of squares when N(g) is incremented. Full sequences (gap 0) are not counted.
    insertion_cost = np.append(0, np.ones(capacity))
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence_ids, offsets, num_sequences = [], [], 0
    for length in lengths.tolist():
        gap = length + int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        if gap == capacity:
            sequences_by_gap[gap].append(num_sequences)
            num_sequences += 1
        sequence_ids.append(sequences_by_gap[gap].pop())
        offsets.append(capacity - gap)
        sequences_by_gap[gap - length].append(sequence_ids[-1])
        for changed_gap in (gap, gap - length):
            if 0 < changed_gap < capacity:
                count = len(sequences_by_gap[changed_gap])
                removal_cost[changed_gap], insertion_cost[changed_gap] = (
                    1 - 2 * count if count else np.inf
                ), 2 * count + 1
    return np.array(sequence_ids, np.int64), np.array(offsets, np.int64)


def _pack_partially_shuffled(
    lengths: np.ndarray, capacity: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run `pack_sum_of_squares` longest first, shuffling medium lengths because it packs varied input better."""
    is_medium = (lengths > capacity // 16) & (lengths <= capacity // 3)
    order = np.lexsort(
        (rng.random(len(lengths)), -np.where(is_medium, capacity // 3, lengths))
    )
    sequence_ids, offsets = pack_sum_of_squares(lengths[order], capacity)
    return sequence_ids[order.argsort()], offsets[order.argsort()]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack lengths into sequences and return the zero-based sequence id and offset of each.

    The initial pass leaves gaps that no later piece fills. Small groups of partially filled sequences are therefore
    repacked, and the result is accepted if it concentrates their free space in fewer sequences.
    """
    rng = np.random.default_rng(1)
    sequence_ids, offsets = _pack_partially_shuffled(lengths, capacity, rng)
    gaps = capacity - np.bincount(sequence_ids, lengths)
    for _ in range(_REPACK_ATTEMPTS):
        unfilled = np.flatnonzero((gaps > 0) & (gaps < capacity))
        if gaps[unfilled].sum() < capacity:
            break
        probabilities = gaps[unfilled] / gaps[unfilled].sum()
        group = rng.choice(
            unfilled,
            min(len(unfilled), _SEQUENCES_PER_REPACK),
            replace=False,
            p=probabilities,
        )
        piece_idx = np.flatnonzero(np.isin(sequence_ids, group, kind="table"))
        local_ids, new_offsets = _pack_partially_shuffled(
            lengths[piece_idx], capacity, rng
        )
        new_gaps = capacity - np.bincount(local_ids, lengths[piece_idx], len(group))
        if (
            len(new_gaps) == len(group)
            and np.square(new_gaps).sum() > np.square(gaps[group]).sum()
        ):
            sequence_ids[piece_idx], offsets[piece_idx], gaps[group] = (
                group[local_ids],
                new_offsets,
                new_gaps,
            )
    return np.unique(sequence_ids, return_inverse=True)[1], offsets


def pack_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = PIECES_PER_SHARD
) -> DataFrame:
    """Add a `sequence_id` and an `offset` to rows that have a `doc_id` and a `length` from 1 to `capacity`.

    Each sequence is filled contiguously from offset 0. Ties are broken by id, so packing is deterministic, and
    duplicate rows are packed individually. Other columns are shuffled with their piece, so drop unneeded ones first;
    existing `sequence_id` and `offset` columns are overwritten. A null or out-of-range length raises an error, and
    empty input returns an empty result.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    length = when(col("length").between(1, capacity), col("length").cast("long"))
    validated = materialize(
        pieces.select(
            "doc_id",
            length.otherwise(
                raise_error(f"a piece's length must be from 1 to {capacity}")
            ).alias("length"),
            monotonically_increasing_id().alias("serial"),
            struct(*map(named, passthrough_cols)).alias("row"),
        )
    )
    # Full-length pieces form their own sequences and skip the shuffle. They get the even sequence ids.
    full_pieces = validated.where(col("length") == capacity).selectExpr(
        "row", "2 * serial AS sequence_id", "0L AS offset"
    )
    short_pieces = validated.where(col("length") < capacity)
    num_shards = max(1, math.ceil(short_pieces.count() / shard_pieces))
    is_hot_key = detect_hot_keys(short_pieces, ["doc_id"], limit=shard_pieces / 10)
    salt = lit(None) if is_hot_key is None else when(is_hot_key, col("serial"))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("length", "doc_id", "serial")]
        )
        local_ids, offsets = pack_lengths(shard["length"].to_numpy(), capacity)
        sequence_ids = 2 * (local_ids * num_shards + shard["shard"][0].as_py()) + 1
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    sharded = repartition_by_keys(
        short_pieces.withColumn("shard", pmod(xxhash64("doc_id", salt), num_shards)),
        "shard",
    )
    packed = sharded.groupBy("shard").applyInArrow(pack_shard, full_pieces.schema)
    return full_pieces.union(packed).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed `tokenize_into_pieces` output into training rows: `sequence_id`, `length`, `ids` and `pieces`."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
