"""Compute sizes and digests of each conversation's model input, to validate formatted data against its source."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tillhouse.llm.chat_trees import decode_conversations
from tillhouse.llm.support.tokenizer import Tokenizer


def conversation_digests(trees: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the tokens from `build_prefix_trees` and return one row of sizes and digests per conversation.

    `turns_sha256` covers each turn's role and text, each followed by a newline, and `loss_sha256` the text under the
    loss mask. SHA-256 is sequential, so the parts of a long conversation are decoded in parallel and then hashed
    incrementally in order, one part at a time.
    """
    is_unsplit = col("part").isNull()
    unsplit_df = _build_transcripts(trees.where(is_unsplit), tokenizer).select(
        "conv_id",
        "n_turns",
        sha2("said", 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
    parts_df = _build_transcripts(trees.where(~is_unsplit), tokenizer).repartition(
        "conv_id"
    )
    return unsplit_df.union(
        parts_df.sortWithinPartitions("conv_id", "part").mapInArrow(
            _digest_parts, unsplit_df.schema
        )
    )


def _build_transcripts(trees: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return decode_conversations(trees, tokenizer).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("said"),
        "loss_text",
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _digest_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **_compute_digests(conv_parts)}]
        )


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["said"].encode())
        loss_hash.update(part["loss_text"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["loss_text"])
        formatted_chars += part["formatted_chars"]
    return {
        "n_turns": n_turns,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_chars": loss_chars,
        "loss_sha256": loss_hash.hexdigest(),
        "formatted_chars": formatted_chars,
    }
