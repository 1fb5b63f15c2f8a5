import random
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from tests.support import bag, create_df
from tillhouse.llm import recipes
from tillhouse.llm.support.components import find_component_roots, rewire_edges
from tillhouse.llm.support.tiles import pair_in_tiles, probe_in_tiles

# Synthetic fragments that exercise edge cases in tokenizer word boundaries.
FRAGMENTS = [
    "a",
    "Z",
    "word",
    "7",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "é",
    "語",
    "\x85",
    "\xa0",
]
FRAGMENTS += ["\u2003", "\u3000", "\x1c", "\x00", "🙂", "<|endoftext|>", "\\", "@", "["]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1),
    st.integers(1, 9),
)
def test_rewiring_converges_to_connected_components(links, num_shards):
    links = [link for link in links if link[0] != link[1]] or [(0, 1)]
    star_edges = rewire_edges(
        pa.table(dict(zip(("node", "parent"), zip(*links)))), num_shards
    )
    for _ in range(20):
        shard_edges = [
            star_edges.filter(
                (pc.field("node_shard") == s) | (pc.field("parent_shard") == s)
            )
            for s in range(num_shards)
        ]
        star_edges = pa.concat_tables(
            rewire_edges(edges, num_shards, shard)
            for shard, edges in enumerate(shard_edges)
            if len(edges)
        )
        if not pc.any(star_edges["changed"]).as_py():
            break
    owned_edges = star_edges.filter(pc.field("node_shard") == pc.field("seen_by"))
    expected = plain.connected_components(
        {node for link in links for node in link}, links
    )
    actual = zip(owned_edges["node"].to_pylist(), owned_edges["root"].to_pylist())
    assert bag(actual) == bag(pair for pair in expected.items() if pair[0] != pair[1])


def test_finds_components_of_long_chain_and_large_star_across_partitions(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-(2**40), 2**40), 200)
    links = [*pairwise(chain), *((900, leaf) for leaf in range(500, 1500)), (7, 7)]
    links += [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    expected = plain.connected_components(
        {node for link in links for node in link}, links
    )
    roots_df = find_component_roots(
        create_df(spark, "a long, b long", links).repartition(9), "a", "b"
    )
    assert bag(roots_df) == bag(pair for pair in expected.items() if pair[0] != pair[1])


def test_hot_bucket_pairs_are_compared_exactly_once_in_small_tiles(spark):
    rows = [(row_id, 0 if row_id < 60 else row_id % 5 + 1) for row_id in range(80)]
    df = create_df(spark, "id long, bucket long", rows)
    schema = pa.schema(dict.fromkeys(["one", "other", "held"], pa.int64()))

    def generate_pairs(left, right):
        left_ids = left["id"].to_pylist()
        right_ids = right["id"].to_pylist()
        pairs = (
            combinations(left_ids, 2) if left is right else product(left_ids, right_ids)
        )
        tile_size = max(len(left_ids), len(right_ids))
        return pa.Table.from_pylist(
            [{"one": id_a, "other": id_b, "held": tile_size} for id_a, id_b in pairs],
            schema,
        )

    expected = [
        (id_a, id_b)
        for (id_a, bucket_a), (id_b, bucket_b) in product(rows, rows)
        if bucket_a == bucket_b
    ]
    probed = probe_in_tiles(
        df, df, generate_pairs, "one long, other long, held long", 10
    ).collect()
    paired = pair_in_tiles(
        df, generate_pairs, "one long, other long, held long", 10
    ).collect()
    assert bag(row[:2] for row in probed) == bag(expected)
    assert bag(sorted(row[:2]) for row in paired) == bag(
        pair for pair in expected if pair[0] < pair[1]
    )
    assert max(row["held"] for row in probed + paired) <= 20


def encode_texts(tokenizer, texts):
    ids, offsets = tokenizer.encode(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_does_not_change_tokens(byte_tokenizer, texts):
    assert encode_texts(byte_tokenizer, texts) == list(
        map(plain.library_encoder(recipes.TRAINING_TOKENIZER), texts)
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_encode_full_texts(spark, name):
    texts = ["", "Two  Words.\n", "".join(FRAGMENTS), "<s> </s>"]
    assert encode_texts(recipes.tokenizer(spark, name), texts) == list(
        map(plain.library_encoder(name), texts)
    )


def test_unsupported_vocabulary_format_raises(spark):
    with pytest.raises(ValueError, match="neither"):
        recipes.tokenizer(spark, "byte_bpe_50k.tiktoken")
