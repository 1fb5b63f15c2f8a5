"""Naive reference implementations of the operators, and helpers for generating synthetic test data."""

import os
import random
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import sentencepiece
import tokenizers
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession

from tests.support import create_df
from tillhouse.llm.recipes import TRAINING_TOKENIZER

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
            for _ in range(num_words)
        )
        + "."
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def create_embeddings_df(spark: SparkSession, vectors: np.ndarray) -> DataFrame:
    return create_df(
        spark, "vec_id long, embedding array<double>", enumerate(vectors.tolist())
    )


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def simhash(text: str | None, length: int = 3) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + length])
        for start in range(max(1, len(words) - length + 1))
        if words
    ]
    bit_strings = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def hamming_clusters(fingerprints: dict[int, int], distance: int = 3) -> dict[int, int]:
    pairs = (
        (left_id, right_id)
        for left_id in fingerprints
        for right_id in fingerprints
        if left_id < right_id
    )
    return connected_components(
        fingerprints,
        (
            pair
            for pair in pairs
            if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= distance
        ),
    )


@cache
def library_encoder(name: str) -> Callable[[str], list[int]]:
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def get_chunk_spans(
    lines: list[str], window: int = 2, spacing: int = 256, min_chars: int = 64
) -> list[tuple[int, int]]:
    nonblank_indices = [i for i, line in enumerate(lines) if line.strip(" \t\r")]
    offsets = [0, *accumulate(len(lines[i]) + 1 for i in nonblank_indices)]
    boundaries = {0, len(nonblank_indices)}
    for start in range(len(nonblank_indices) - window + 1):
        rolling_hash = 0
        for position in range(window):
            line_hash = xxhash.xxh64_intdigest(
                lines[nonblank_indices[start + position]].encode(), 42
            )
            rolling_hash ^= (line_hash << position | line_hash >> 64 - position) % 2**64
        if ((rolling_hash ^ 2**63) - 2**63) % spacing < offsets[
            start + window
        ] - offsets[start]:
            boundaries |= {start, start + window}
    chunks = []
    for start in sorted(boundaries):
        ends = (end for end in range(start + 2, len(offsets)) if end in boundaries)
        if end := next(
            (end for end in ends if offsets[end] - offsets[start] >= min_chars), None
        ):
            chunks.append((start, end))
    if len(nonblank_indices) > 1:
        chunks.append((chunks[-1][0] if chunks else 0, len(nonblank_indices)))
    return sorted(
        {
            (nonblank_indices[start], nonblank_indices[end - 1] + 1)
            for start, end in chunks
        }
    )


def deduplicate_chunks(texts: dict[int, str], *chunking: int) -> dict[int, str]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed_indices = text.split("\n"), set()
        for start, end in get_chunk_spans(lines, *chunking):
            if tuple(lines[start:end]) in seen:
                removed_indices.update(range(start, end))
            seen.add(tuple(lines[start:end]))
        results[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
    return results


def split_into_pieces(
    doc_id: int | None, text: str | None, capacity: int
) -> Iterable[tuple]:
    token_ids = [*library_encoder(TRAINING_TOKENIZER)(text or ""), 0]
    ends = range(len(token_ids), 0, -capacity)[::-1]
    for piece_index, end in enumerate(ends):
        start = max(0, end - capacity)
        yield doc_id, piece_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def sequence_lengths(rows: Iterable[Row], capacity: int) -> list[int]:
    """Return each packed sequence's length, asserting that it has no gaps or overlaps and fits within `capacity`."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == lengths[row["sequence_id"]]
        lengths[row["sequence_id"]] += row["length"]
    assert max(lengths.values()) <= capacity
    return list(lengths.values())
