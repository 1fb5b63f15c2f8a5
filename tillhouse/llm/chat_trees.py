"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Each node is a turn, and a conversation is the path from the root to its last turn. A tree's tokens are laid out in
depth-first order. Position ids increase along the path, and a token attends to its node's ancestors and to earlier
tokens in the same node, so the model sees each conversation exactly as it would in isolation.

Sorting conversations by their turn hashes puts them in depth-first order without shuffling any text. Conversations
with the same first turn share a root. When many share a root, as with a common system prompt, they are split into
contiguous ranges. The text is then range-partitioned, and each task builds its trees in a single streaming pass.

A conversation that is too long for one row becomes a tree without branches. Its turns are split into parts that are
encoded in parallel, and a running sum of token counts then offsets each part's positions and intervals.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.chat_template import parse, render_turn, unescape
from tillhouse.llm.support.arrays import batch_slices_by_size
from tillhouse.llm.support.columns import named
from tillhouse.llm.support.tokenizer import Tokenizer
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import (
    number_rows,
    ordered_groups,
    row_number,
    running_sum,
)
from tillhouse.operators.partitioning import repartition_by_keys
from tillhouse.sources.scratch import materialize

# Conversations larger than this are split into parts of roughly this size.
PART_BYTES = 1024 * 1024

_TREES_SCHEMA = """
    tree_id long, token_ids array<int>, position_ids array<long>, loss_mask array<boolean>,
    nodes array<struct<start: long, end: long, ancestors: array<struct<start: long, end: long>>, weight: int>>,
    conversations array<struct<conv_id: long, last_node: int>>
"""
_DECODED_SCHEMA = """
    seen array<struct<
        conv_id: long, formatted: string, turns: array<struct<role: string, text: string>>, loss_text: string
    >>
"""

_PER_TOKEN_COLUMNS = ("token_ids", "position_ids", "loss_mask")
_MARKER_BYTES = len("".join(render_turn("", "")))
_CONVERSATIONS_PER_GROUP = 256
_MAX_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class _Turn:
    said: tuple[str, str]
    ids: np.ndarray
    loss_mask: np.ndarray


class _PrefixTree:
    """A prefix tree built incrementally from conversations added in depth-first order."""

    def __init__(self) -> None:
        self.size = 0
        self._conversations: list[dict] = []
        self._turns: list[_Turn] = []
        self._nodes: list[dict] = []
        self._positions: list[np.ndarray] = []
        # Node indices of the most recently added conversation.
        self._path: list[int] = []

    def shared_turns(self, turns: Sequence[_Turn]) -> int:
        matches = (
            self._turns[node].said == turn.said for node, turn in zip(self._path, turns)
        )
        return sum(takewhile(bool, matches))

    def add(self, conv_id: int, turns: Sequence[_Turn]) -> None:
        prefix_length = self.shared_turns(turns)
        del self._path[prefix_length:]
        for turn in turns[prefix_length:]:
            ancestors = (
                _get_attention_intervals(self._nodes[self._path[-1]])
                if self._path
                else []
            )
            position = sum(
                interval["end"] - interval["start"] for interval in ancestors
            )
            end = self.size + len(turn.ids)
            self._path.append(len(self._nodes))
            self._nodes.append(
                {"start": self.size, "end": end, "ancestors": ancestors, "weight": 0}
            )
            self._positions.append(np.arange(position, position + len(turn.ids)))
            self._turns.append(turn)
            self.size = end
        for node in self._path:
            self._nodes[node]["weight"] += 1
        self._conversations.append({"conv_id": conv_id, "last_node": self._path[-1]})

    def row(self) -> dict:
        return {
            "tree_id": min(conv["conv_id"] for conv in self._conversations),
            "token_ids": np.concatenate([turn.ids for turn in self._turns]).astype(
                np.int32
            ),
            "position_ids": np.concatenate(self._positions),
            "loss_mask": np.concatenate([turn.loss_mask for turn in self._turns]),
            "nodes": self._nodes,
            "conversations": self._conversations,
        }


def _get_attention_intervals(node: dict) -> list[dict]:
    """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
    intervals = node["ancestors"]
    if intervals and intervals[-1]["end"] == node["start"]:
        return [*intervals[:-1], {"start": intervals[-1]["start"], "end": node["end"]}]
    return [*intervals, {"start": node["start"], "end": node["end"]}]


def _decode_tree(
    tree: dict, tokenizer: Tokenizer, first_token: int = 0
) -> Iterator[dict]:
    """Decode each conversation in a tree row from the row's tokens that its last node attends to."""
    for conv in tree["conversations"]:
        intervals = _get_attention_intervals(tree["nodes"][conv["last_node"]])
        indices = np.concatenate(
            [
                np.arange(max(span["start"], first_token), span["end"])
                for span in intervals
            ]
        )
        ids, positions, mask = (
            tree[name][indices - first_token] for name in _PER_TOKEN_COLUMNS
        )
        if not np.array_equal(positions, first_token + np.arange(len(indices))):
            raise ValueError(
                f"the positions of conversation {conv['conv_id']} don't count up from {first_token}"
            )
        formatted = tokenizer.decode(ids)
        yield {
            "conv_id": conv["conv_id"],
            "formatted": formatted,
            "turns": parse(formatted),
            "loss_text": unescape(tokenizer.decode(ids[mask])),
        }


@dataclass(frozen=True)
class _TreeFormatter:
    """Encodes conversations and formats trees as output rows within a task."""

    tokenizer: Tokenizer
    trained_roles: Sequence[str]
    decoded: bool

    @property
    def columns(self) -> str:
        return f"{_TREES_SCHEMA}, {_DECODED_SCHEMA}" if self.decoded else _TREES_SCHEMA

    def conversations(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, int, list[_Turn]]]:
        """Yield each row's `group`, `conv_id` and encoded `turns`, tokenizing in chunks sized by `bytes`."""
        for batch in batches:
            for row_slice in batch_slices_by_size(
                batch["bytes"].to_numpy(), _MAX_BATCH_SIZE
            ):
                chunk = batch[row_slice]
                raw_turns = list(
                    zip(
                        *(
                            field.to_pylist()
                            for field in chunk["turns"].flatten().flatten()
                        )
                    )
                )
                encoded = iter(self._encoded(raw_turns))
                columns = (
                    chunk["group"],
                    chunk["conv_id"],
                    chunk["turns"].value_lengths(),
                )
                for group, conv_id, num_turns in zip(
                    *(column.to_pylist() for column in columns)
                ):
                    yield group, conv_id, list(islice(encoded, num_turns))

    def row(self, tree: _PrefixTree) -> dict:
        row = tree.row()
        return (
            row | {"seen": list(_decode_tree(row, self.tokenizer))}
            if self.decoded
            else row
        )

    def _encoded(self, raw_turns: list[tuple[str, str]]) -> list[_Turn]:
        """Encode turns, tokenizing markers and text separately so that no token spans a loss mask boundary."""
        rendered = pa.array(
            [part.encode() for turn in raw_turns for part in render_turn(*turn)],
            pa.binary(),
        )
        ids, offsets = self.tokenizer.encode(rendered)
        is_trained = [
            flag
            for role, _ in raw_turns
            for flag in (False, role in self.trained_roles, False)
        ]
        mask = np.repeat(is_trained, np.diff(offsets))
        turn_spans = zip(raw_turns, offsets[::3], offsets[3::3])
        return [
            _Turn(turn, ids[start:end], mask[start:end])
            for turn, start, end in turn_spans
        ]


def _estimate_row_size(row: dict) -> int:
    """Estimate a row's size as its token count plus its decoded character count."""
    return len(row.get("token_ids", ())) + sum(
        len(conv["formatted"]) for conv in row.get("seen", ())
    )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += _estimate_row_size(row)
        if size >= _MAX_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return df.mapInArrow(lambda batches: _to_record_batches(func(batches), schema), ddl)


def _turn_bytes() -> Column:
    return octet_length("text").cast("long") + octet_length("role") + _MARKER_BYTES


def _collect_in_turn_order(value: Column) -> Column:
    sort_keys = (col("turn").isNull().alias("unnumbered"), "turn")
    return sort_array(collect_list(struct(*sort_keys, value.alias("value"))))["value"]


def _turn_aggregates() -> tuple[Column, Column]:
    return _collect_in_turn_order(struct("role", "text")).alias("turns"), F.sum(
        _turn_bytes()
    ).alias("bytes")


def _group_by_shared_prefix(turns: DataFrame) -> DataFrame:
    """Assign a depth-first rank (`place`) to each conversation that shares its first turn with another.

    A tree never spans more than one `group`. `bundle` is the partition key, so each bundle goes to a single task.
    A root with few conversations maps to one group and one bundle.
    """
    paths = turns.groupBy("conv_id").agg(
        _collect_in_turn_order(xxhash64("role", "text")).alias("path")
    )
    ranked = number_rows(paths, ["path", "conv_id"], "place").select(
        "conv_id", "place", col("path")[0].alias("root")
    )
    root_stats = ranked.groupBy("root").agg(
        F.min("place").alias("eldest"), count("*").alias("members")
    )
    group = col("place") - (col("place") - col("eldest")) % _CONVERSATIONS_PER_GROUP
    partition_key = when(
        col("members") > _CONVERSATIONS_PER_GROUP, col("place")
    ).otherwise(col("eldest"))
    with_shared_root = lookup_join(
        ranked, root_stats.where("members > 1"), ["root"], "inner"
    )
    return with_shared_root.select(
        "conv_id", "place", group.alias("group"), partition_key.alias("bundle")
    )


def _order_depth_first(turns: DataFrame) -> DataFrame:
    """Return one row per conversation, keeping groups contiguous. If few share a prefix, text is shuffled only once."""
    return (
        turns.join(materialize(_group_by_shared_prefix(turns)), "conv_id", "left")
        .withColumn("alone", when(col("group").isNull(), col("conv_id")))
        .repartitionByRange("bundle", "alone")
        .groupBy("bundle", "alone", "group", "place", "conv_id")
        .agg(*_turn_aggregates())
        .sortWithinPartitions("place")
        .select("group", "conv_id", "turns", "bytes")
    )


def _build_whole_trees(
    turns: DataFrame, formatter: _TreeFormatter, max_tokens: int
) -> DataFrame:
    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tree, tree_group = _PrefixTree(), None
        for group, conv_id, encoded in formatter.conversations(batches):
            prefix_length = tree.shared_turns(encoded)
            num_new_tokens = sum(len(turn.ids) for turn in encoded[prefix_length:])
            is_full = num_new_tokens and tree.size + num_new_tokens > max_tokens
            if tree.size and (is_full or not prefix_length or group != tree_group):
                yield formatter.row(tree)
                tree = _PrefixTree()
            tree.add(conv_id, encoded)
            tree_group = group
        if tree.size:
            yield formatter.row(tree)

    trees = _map_rows(_order_depth_first(turns), build_trees, formatter.columns)
    return trees.withColumns(
        {"part": lit(None).cast("long"), "first_token": lit(0).cast("long")}
    )


def _build_split_trees(
    turns: DataFrame, formatter: _TreeFormatter, part_bytes: int
) -> DataFrame:
    def build_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for group, conv_id, encoded in formatter.conversations(batches):
            tree = _PrefixTree()
            tree.add(conv_id, encoded)
            yield formatter.row(tree) | {"group": group}

    ordered_turns = ordered_groups(
        turns, ["conv_id"], [asc_nulls_last("turn"), "role", "text"]
    )
    group = floor((col("so_far") - _turn_bytes()) / part_bytes)
    bucketed = (
        ordered_turns.scan(so_far=running_sum(_turn_bytes()))
        .rows()
        .withColumn("group", group)
    )
    parts = (
        repartition_by_keys(bucketed, "conv_id", "group")
        .groupBy("conv_id", "group")
        .agg(*_turn_aggregates())
    )
    return _assign_part_offsets(
        materialize(_map_rows(parts, build_parts, f"{formatter.columns}, group long"))
    )


def _assign_part_offsets(parts: DataFrame) -> DataFrame:
    """Number each tree's parts in `group` order and offset each part by the number of preceding tokens."""
    sizes = materialize(
        parts.select("tree_id", "group", F.size("token_ids").alias("tokens"))
    )
    offsets = (
        ordered_groups(sizes, ["tree_id"], ["group"])
        .scan(number=row_number(), so_far=running_sum(col("tokens")))
        .rows()
        .selectExpr(
            "tree_id", "group", "number - 1 AS part", "so_far - tokens AS first_token"
        )
    )

    def shift_node(node: Column) -> Column:
        start, end = (node[bound] + col("first_token") for bound in ("start", "end"))
        prefix_interval = struct(lit(0).cast("long").alias("start"), start.alias("end"))
        ancestors = array_repeat(prefix_interval, (start > 0).cast("int"))
        return (
            node.withField("start", start)
            .withField("end", end)
            .withField("ancestors", ancestors)
        )

    shifted_columns = {
        "position_ids": transform(
            "position_ids", lambda position: position + col("first_token")
        ),
        "nodes": transform("nodes", shift_node),
    }
    return (
        parts.join(offsets, ["tree_id", "group"])
        .withColumns(shifted_columns)
        .drop("group")
    )


def build_prefix_trees(
    df: DataFrame,
    tokenizer: Tokenizer,
    max_tokens: int = 32_768,
    trained_roles: Sequence[str] = ("assistant",),
    columns: Sequence[str] = ("conv_id", "turn", "role", "text"),
    part_bytes: int = PART_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Convert one row per turn to one row per tree. `columns` names the conversation id, turn number, role and text.

    Each tree has `token_ids`, `position_ids` and a `loss_mask` that covers only the text of the trained roles. Each
    entry in `nodes` holds its token interval, the intervals of its `ancestors`, and a `weight` that counts the
    conversations passing through it. `conversations` gives each conversation's last node, and `tree_id` is the
    smallest conversation id.

    When a tree would exceed `max_tokens` or 256 conversations, it is emitted and the next tree repeats the shared
    prefix. A conversation longer than `max_tokens` gets its own tree. Trees are also split at partition boundaries,
    but only when more than 256 conversations share a first turn.

    A conversation larger than `part_bytes` shares no turns, and its tree is split across rows at turn boundaries.
    `part` numbers these rows from 0 and is null for all other trees. Positions and intervals are continuous across
    parts, and `first_token` is the offset of a row's first token within its tree.

    If `decoded` is true, each finished row is immediately decoded from its tokens into the `seen` column. A call to
    `decode_conversations` in the same job then avoids a second Python worker, with its own tokenizer, on every core.

    Null roles and texts are treated as empty strings. Turns with a null number sort last, ties are broken by role and
    text, and duplicate rows become repeated turns. Rows with a null conversation id are dropped, other columns are
    ignored, and an empty input produces no trees.
    """
    conv_id, turn, role, text = map(named, columns)
    strings = (
        make_valid_utf8(coalesce(value.cast("string"), lit("")))
        for value in (role, text)
    )
    turns = df.select(conv_id.cast("long"), turn, *strings).toDF(
        "conv_id", "turn", "role", "text"
    )
    turns = turns.where(col("conv_id").isNotNull())
    formatter = _TreeFormatter(tokenizer, trained_roles, decoded)

    sizes = turns.groupBy("conv_id").agg(F.sum(_turn_bytes()).alias("bytes"))
    oversized = materialize(sizes.where(col("bytes") > part_bytes).select("conv_id"))
    if oversized.isEmpty():
        return _build_whole_trees(turns, formatter, max_tokens)
    trees = _build_whole_trees(
        turns.join(oversized, "conv_id", "left_anti"), formatter, max_tokens
    )
    return trees.unionByName(
        _build_split_trees(
            turns.join(oversized, "conv_id", "left_semi"), formatter, part_bytes
        )
    )


def decode_conversations(trees: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each conversation as the model sees it, from the tokens that its last node attends to.

    Returns `conv_id`, the `formatted` text, the parsed `turns`, and the unescaped `loss_text` selected by the loss
    mask. Requires a lossless tokenizer, such as a byte-level one, and fails if position ids are not consecutive along
    the path. A split tree produces one row per `part`, containing that part's turns.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            tree = {
                name: (
                    np.asarray(row[name].values)
                    if name in _PER_TOKEN_COLUMNS
                    else row[name].as_py()
                )
                for name in row
            }
            yield {
                "part": tree["part"],
                "seen": list(_decode_tree(tree, tokenizer, tree["first_token"])),
            }

    if "seen" not in trees.columns:
        projected = trees.select(
            *_PER_TOKEN_COLUMNS, "nodes", "conversations", "part", "first_token"
        )
        trees = _map_rows(projected, decode, f"part long, {_DECODED_SCHEMA}")
    return trees.select(inline("seen"), "part")
