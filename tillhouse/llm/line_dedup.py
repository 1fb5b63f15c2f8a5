"""Deduplicate runs of lines, such as boilerplate, using content-defined chunking. No Python runs on the executors.

A rolling hash is computed over each text's line hashes, and a boundary is placed on both sides of every window whose
hash is below a threshold. A boundary depends only on its window, so a passage is split the same way regardless of its
position or context. The threshold grows with the window's character count, so a menu is split every few entries and
prose at every paragraph.

A chunk extends from a boundary to the first later boundary that satisfies the minimum size. Chunks may therefore
overlap, which prevents the minimum size from shifting all later chunks and allows a duplicate passage to be removed
along with its first and last lines.

Chunks are first compared by digest only. Text is fetched just for duplicate digests and compared byte for byte with
the first occurrence of that digest, so a hash collision never causes a removal.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.support.columns import let, named, unique_column_name
from tillhouse.sources.scratch import materialize

_SPANS_TYPE = "array<struct<first_line: int, n_lines: int>>"
_MIN_LINES = 2


def _lines(text: Column) -> Column:
    return split(text, "\n")


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["first_line"] + 1, span["n_lines"])


def _make_span(start: Column, end: Column) -> Column:
    return struct(start.alias("first_line"), (end - start).alias("n_lines"))


def _span_end(span: Column) -> Column:
    return span["first_line"] + span["n_lines"]


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk boundary settings. Blank lines are ignored, and a line's character count includes its line feed."""

    # Rolling hash window size, in lines.
    window: int = 2
    # A window with this many characters always creates boundaries; a shorter one does with proportional probability.
    spacing: int = 256
    # Minimum chunk size in characters. Shorter runs repeat by chance, so they only count if they are the whole text.
    least_chars: int = 64

    def spans(self, line_hashes: Column, line_lengths: Column) -> Column:
        """Return the chunk spans (zero-based `first_line`, `n_lines`) covering lines with these hashes and lengths."""

        def build_spans(boundaries: Column) -> Column:
            def build_span(start: Column, index: Column) -> Column:
                def find_end_boundary(min_lines: Column) -> Column:
                    return get(
                        F.filter(
                            F.slice(boundaries, index + 2, min_lines),
                            lambda pos: pos >= start + min_lines,
                        ),
                        0,
                    )

                return _make_span(
                    start,
                    let(self._lines_needed(line_lengths, start), find_end_boundary),
                )

            return F.filter(
                transform(boundaries, build_span),
                lambda span: span["n_lines"].isNotNull(),
            )

        def append_tail_span(chunks: Column) -> Column:
            last_start = coalesce(array_max(chunks["first_line"]), lit(0))
            tail = _make_span(last_start, size(line_lengths))
            return array_append(array_remove(chunks, tail), tail)

        return let(
            let(
                let(self._low_windows(line_hashes, line_lengths), self._cuts),
                build_spans,
            ),
            append_tail_span,
        )

    def _low_windows(self, line_hashes: Column, line_lengths: Column) -> Column:
        """Flag whether the window starting at each line hashes below the threshold; null for incomplete windows.

        Uses a cyclic polynomial hash: the XOR of the window's line hashes, each rotated by its offset in the window.
        """

        def rotate_hash(index: Column, offset: int) -> Column:
            value = get(line_hashes, index + offset)
            return shiftleft(value, offset).bitwiseOR(
                shiftrightunsigned(value, 64 - offset)
            )

        def is_below_threshold(first_hash: Column, index: Column) -> Column:
            rolling_hash = reduce(
                lambda acc, i: acc.bitwiseXOR(rotate_hash(index, i)),
                range(1, self.window),
                first_hash,
            )
            window_chars = reduce(
                operator.add, (get(line_lengths, index + i) for i in range(self.window))
            )
            return pmod(rolling_hash, self.spacing) < window_chars

        return transform(line_hashes, is_below_threshold)

    def _cuts(self, window_flags: Column) -> Column:
        """Return the line indices to split before, including the start and end of the text."""
        end = size(window_flags)
        return F.filter(
            sequence(lit(0), end),
            lambda i: (i == 0)
            | (i == end)
            | get(window_flags, i)
            | get(window_flags, i - self.window),
        )

    def _lines_needed(self, line_lengths: Column, start: Column) -> Column:
        """Count the lines from `start` needed to reach the minimum chunk size; null if too little text remains."""

        def make_accumulator(lines: Column, chars: Column) -> Column:
            return struct(lines.alias("lines"), chars.alias("chars"))

        def meets_min_size(acc: Column) -> Column:
            return (acc["lines"] >= _MIN_LINES) & (acc["chars"] >= self.least_chars)

        def add_line(acc: Column, length: Column) -> Column:
            return when(meets_min_size(acc), acc).otherwise(
                make_accumulator(acc["lines"] + 1, acc["chars"] + length)
            )

        def scan_lines(max_lines: int) -> Column:
            lookahead = F.slice(line_lengths, start + 1, max_lines)
            initial = make_accumulator(lit(0), lit(0))
            return aggregate(
                lookahead,
                initial,
                add_line,
                lambda acc: when(meets_min_size(acc), acc["lines"]),
            )

        # The minimum line count usually suffices. Every line has at least two characters, which bounds the fallback.
        return coalesce(
            scan_lines(_MIN_LINES), scan_lines(_MIN_LINES + self.least_chars // 2)
        )


def chunk_digest(line_hashes: Column) -> Column:
    """Return the digest used to find candidate duplicate chunks before the byte-level comparison."""
    return xxhash64(line_hashes)


def _hash_chunks(text: Column, chunking: ChunkingSettings) -> Column:
    """Return each chunk's `span` and `digest`, including interior blank lines; null if too few lines are non-blank."""

    def build_chunks(line_hashes: Column, non_blank: Column) -> Column:
        def hash_span(span: Column) -> Column:
            full_span = _make_span(
                non_blank[span["first_line"]]["number"],
                non_blank[_span_end(span) - 1]["number"] + 1,
            )
            return struct(
                full_span.alias("span"),
                chunk_digest(_slice_lines(line_hashes, full_span)).alias("digest"),
            )

        non_blank_hashes = transform(
            non_blank, lambda line: line_hashes[line["number"]]
        )
        spans = let(
            non_blank_hashes,
            lambda hashes: let(
                non_blank["chars"], lambda lengths: chunking.spans(hashes, lengths)
            ),
        )
        return when(size(non_blank) >= _MIN_LINES, transform(spans, hash_span))

    def get_line_stats(line: Column, index: Column) -> Column:
        stats = struct(index.alias("number"), (F.length(line) + 1).alias("chars"))
        return when(line.rlike(r"[^ \t\r]"), stats)

    def chunk_lines(lines: Column) -> Column:
        non_blank = F.filter(
            transform(lines, get_line_stats), lambda line: line.isNotNull()
        )
        line_hashes = transform(lines, lambda line: xxhash64(line))
        return let(
            line_hashes,
            lambda hashes: let(non_blank, lambda stats: build_chunks(hashes, stats)),
        )

    return let(_lines(text), chunk_lines)


def _extract_chunk_texts(text: Column, spans: Column) -> Column:
    def extract_chunks(lines: Column) -> Column:
        return transform(
            spans,
            lambda span: struct(
                span.alias("span"),
                array_join(_slice_lines(lines, span), "\n").alias("chunk"),
            ),
        )

    return let(_lines(text), extract_chunks)


def _merge_overlapping_chunks(chunks: Column) -> Column:
    """Merge sorted chunks that are adjacent or overlap. Assumes a later chunk never ends before an earlier one."""

    def has_gap_before(index: Column) -> Column:
        return coalesce(
            get(chunks, index)["first_line"] > _span_end(get(chunks, index - 1)),
            lit(True),
        )

    start_chunks = F.filter(chunks, lambda _, index: has_gap_before(index))
    end_chunks = F.filter(chunks, lambda _, index: has_gap_before(index + 1))
    return zip_with(
        start_chunks,
        end_chunks,
        lambda first, last: _make_span(first["first_line"], _span_end(last)),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given sorted line spans from the text."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = concat(array(lit(0)), transform(spans, _span_end))
        ends = concat(spans["first_line"], array(size(lines)))
        return flatten(
            zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return array_join(let(_lines(text), get_remaining_lines), "\n")


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingSettings = ChunkingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    spans_column: str = "removed",
) -> DataFrame:
    """Remove chunks seen earlier in the corpus from each row's text, and record the removed spans in `spans_column`.

    Occurrences are ordered by document id (nulls first), then by position in the document. Lines are delimited by
    line feeds. A chunk requires two non-blank lines, so a single repeated line is kept. Null and empty texts pass
    through unchanged, and a text with all its lines removed becomes empty. Identical rows are treated as one document
    and get the same result; distinct rows with the same id are ordered by hash. All rows and other columns are
    preserved, but an existing `spans_column` is overwritten. Empty input returns an empty result.
    """
    text = named(text_column)
    key_col = unique_column_name(docs, "document")
    spans_col = unique_column_name(docs, "spans")
    # The join key references every column, so all joins below share one shuffle of the documents, which Spark reuses.
    hashable_cols = [
        named(name)
        for name, dtype in docs.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    doc_key = struct(
        named(id_column).alias("id"), xxhash64(*hashable_cols).alias("row")
    )
    join_condition = named(id_column).eqNullSafe(col(key_col)["id"]) & (
        xxhash64(*hashable_cols) == col(key_col)["row"]
    )

    chunks = materialize(
        docs.select(doc_key.alias(key_col), inline(_hash_chunks(text, chunking)))
    )
    position = struct(key_col, "span")
    occurrences = chunks.groupBy("digest").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    candidates = materialize(
        chunks.join(
            materialize(occurrences.where(col("first") != col("last")).drop("last")),
            "digest",
        )
        .groupBy(key_col, (position == col("first")).alias("is_first"))
        .agg(collect_set("span").alias(spans_col))
    )

    def fetch_chunk_texts(predicate: Column) -> DataFrame:
        selected = candidates.where(predicate).select(key_col, spans_col)
        return docs.join(selected, join_condition).select(
            key_col, inline(_extract_chunk_texts(text, col(spans_col)))
        )

    removals = (
        fetch_chunk_texts(~col("is_first"))
        .join(fetch_chunk_texts(col("is_first")).select("chunk"), "chunk", "left_semi")
        .groupBy(key_col)
        .agg(
            let(sort_array(collect_set("span")), _merge_overlapping_chunks).alias(
                spans_col
            )
        )
    )
    column_updates = {
        text_column: when(col(spans_col).isNull(), text).otherwise(
            _remove_spans(text, col(spans_col))
        ),
        spans_column: coalesce(spans_col, array().cast(_SPANS_TYPE)),
    }
    return (
        docs.join(removals, join_condition, "left")
        .withColumns(column_updates)
        .drop(key_col, spans_col)
    )
