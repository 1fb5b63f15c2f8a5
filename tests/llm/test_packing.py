import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import bag, create_df
from tillhouse.llm import packing, queries, recipes


@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    gaps = []
    for length, sequence, offset in zip(
        lengths, *packing.pack_sum_of_squares(np.array(lengths, int), 12)
    ):

        def placement_cost(candidate):
            new_gaps = [
                gap - length * (i == candidate) for i, gap in enumerate([*gaps, 12])
            ]
            return (
                sum(
                    count**2 for gap, count in Counter(new_gaps).items() if 0 < gap < 12
                ),
                new_gaps[candidate],
            )

        assert placement_cost(sequence) == min(
            placement_cost(i) for i, gap in enumerate([*gaps, 12]) if gap >= length
        )
        gaps += [12] * (sequence == len(gaps)).item()
        assert offset == 12 - gaps[sequence]
        gaps[sequence] -= length


def test_packs_sample_documents_with_minimal_padding(spark, corpus):
    packed_df = queries.packed_pieces(spark, corpus)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    rows = packed_df.collect()
    docs = plain.table(corpus, "documents")
    expected = [
        piece
        for doc in docs
        for piece in plain.split_into_pieces(doc["doc_id"], doc["text"], 2048)
    ]
    assert bag(row[:5] for row in rows) == bag(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = plain.sequence_lengths(rows, 2048)
    assert len(lengths) <= 1.01 * math.ceil(sum(lengths) / 2048)


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, byte_tokenizer):
    texts = [
        None,
        "",
        "a" + " a" * 14,
        "a" + " a" * 15,
        "a" + " a" * 30,
        "x <|endoftext|> 語",
        plain.generate_text(1, 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (9, "twice"), (9, "twice")]
    docs_df = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "0 AS length", "0 AS ids"
    )
    pieces_df = packing.tokenize_into_pieces(
        docs_df, byte_tokenizer, 16, end_id=0
    ).selectExpr("*", "'x' AS offset", "0 AS shard")
    actual = [
        (doc_id, piece, bytes(sequence["ids"][4 * offset : 4 * (offset + length)]))
        for sequence in packing.assemble_sequences(
            packing.pack_pieces(pieces_df, 16)
        ).collect()
        for offset, length, doc_id, piece in sequence["pieces"]
    ]
    assert bag(actual) == bag(
        (*piece[:2], piece[4])
        for row in rows
        for piece in plain.split_into_pieces(*row, 16)
    )
    assert packing.pack_pieces(
        recipes.build_training_pieces(docs_df.limit(0)), 2048
    ).isEmpty()


def test_skewed_doc_id_is_distributed_across_shards(spark):
    pieces_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, -1, id) AS doc_id", "pmod(hash(id), 40) + 1 AS length"
    )
    rows = packing.pack_pieces(pieces_df, 64, shard_pieces=1000).collect()
    lengths = plain.sequence_lengths(rows, 64)
    assert len(rows) == 9000 and len(lengths) <= 1.01 * sum(lengths) / 64
    assert max(Counter(row["sequence_id"] // 2 % 9 for row in rows).values()) < 1200


@pytest.mark.parametrize("length", [None, 0, 17])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(Exception, match="length must be from 1 to 16"):
        packing.pack_pieces(
            create_df(spark, "doc_id long, length long", [(1, length)]), 16
        )
