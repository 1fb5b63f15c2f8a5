"""Third-party tokenizers, loaded once per Python worker: `tokenizers` for .json files, `sentencepiece` for .model."""

import hashlib
import json
import os
from importlib import metadata
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from tillhouse.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    batch_slices_by_size,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
_MAX_BATCH_BYTES = 2 * 1024 * 1024
_WORD_BATCH_SIZE = 4096
# Together these limit each worker's word cache to about 100 MB.
_MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_BYTES = 32


def _flatten_token_ids(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(encoded), TOKEN_ID_DTYPE), np.cumsum(
        [0, *map(len, encoded)]
    )


class _SentencePieceTokenizer:
    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            [
                self._model.encode(text.decode(errors="replace"))
                for text in texts.to_pylist()
            ]
        )

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids)


class _JsonTokenizer:
    """A `tokenizers` wrapper that caches token ids per word for byte-level BPE, which never merges across words.

    Caching is several times faster and produces the same ids. Other tokenizer types encode each text in full.
    """

    def __init__(self, content: bytes) -> None:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._model = tokenizers.Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._by_word = _supports_word_splitting(json.loads(content))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = flatten_bytes(texts)
        word_offsets = _word_bounds(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, offsets = flatten_bytes(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def decode(self, ids: list[int]) -> str:
        return self._model.decode(ids, skip_special_tokens=False)

    def _encode_whole(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode(errors="replace") for text in texts]
        return _flatten_token_ids(
            [
                encoding.ids
                for encoding in self._model.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
        )

    def _encode_words(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._known.get, words))
        uncached_indices = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(uncached_indices), _WORD_BATCH_SIZE):
            batch_indices = uncached_indices[start : start + _WORD_BATCH_SIZE]
            encoded_batch = to_binary_array(
                *self._encode_whole([words[index] for index in batch_indices])
            )
            for index, ids in zip(
                batch_indices, encoded_batch.to_numpy(zero_copy_only=False)
            ):
                encoded[index] = ids
                if (
                    len(self._known) < _MAX_CACHED_WORDS
                    and len(words[index]) <= _MAX_CACHED_WORD_BYTES
                ):
                    self._known[words[index]] = ids
        return pa.array(encoded, pa.large_binary())


def _supports_word_splitting(config: dict) -> bool:
    """Return whether splitting a text at its `_word_bounds` is guaranteed to preserve its token ids."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in config.get("added_tokens", ())
        )
    )


def _word_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of the surrounding text."""
    padded = np.concatenate([np.zeros(3, np.uint8), data, np.zeros(1, np.uint8)])
    current = padded[3:]
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    is_letter = (padded | 0x20) - np.uint8(ord("a")) < 26
    # Non-ASCII whitespace is encoded as two bytes starting with C2, or three bytes starting with E1 to E3.
    after_non_space = (prev1 > 0x20) & (prev2 != 0xC2) & (prev3 - np.uint8(0xE1) > 2)
    is_line_end = after_non_space & (current == ord("\n"))
    is_boundary = (
        is_line_end
        | after_non_space & (current == ord(" "))
        | is_letter[2:-1] & ((current == ord(".")) | (current == ord(",")))
    )
    is_boundary[text_offsets] = True
    is_boundary[1:] |= is_line_end[:-1] & is_letter[4:]
    return np.flatnonzero(is_boundary)


class Tokenizer:
    """A broadcast tokenizer that is safe to use in tasks. The vocabulary file only needs to exist on the driver."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike) -> None:
        path = Path(path)
        if path.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        content = path.read_bytes()
        self._library = _LIBRARY_BY_SUFFIX[path.suffix]
        library_version = f"{self._library} {metadata.version(self._library)}\n"
        # Changes whenever the vocabulary, its config or the tokenizer library changes.
        self.version = hashlib.sha256(library_version.encode() + content).hexdigest()
        self._shared = spark.sparkContext.broadcast({"content": content})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 byte strings into concatenated token ids and per-text offsets, without adding special tokens."""
        return self._loaded().encode(texts)

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids into text."""
        return self._loaded().decode(ids.tolist())

    def _loaded(self) -> _SentencePieceTokenizer | _JsonTokenizer:
        # Cache the model in the broadcast value, which each worker reuses across tasks.
        state = self._shared.value
        if "model" not in state:
            state["model"] = (
                _JsonTokenizer
                if self._library == "tokenizers"
                else _SentencePieceTokenizer
            )(state["content"])
        return state["model"]


def split_batch(batch: pa.RecordBatch, text_column: str) -> list[pa.RecordBatch]:
    """Split a batch at row boundaries into chunks whose tokens comfortably fit in memory."""
    return [
        batch[row_slice]
        for row_slice in batch_slices_by_size(
            pc.binary_length(batch[text_column]).to_numpy(), _MAX_BATCH_BYTES
        )
    ]
