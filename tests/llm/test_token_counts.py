import hashlib

from pyspark.sql.functions import trim

from tests.llm import plain
from tests.support import bag, create_df
from tillhouse.llm import queries, recipes
from tillhouse.llm.token_counts import read_cached_counts, count_tokens


def expected_token_counts(rows, tokenizer_name=recipes.COUNTING_TOKENIZER):
    encode = plain.library_encoder(tokenizer_name)
    return [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]


def test_sample_document_counts_match_reference_tokenizer(spark, corpus):
    expected = expected_token_counts(
        (row["doc_id"], row["text"]) for row in plain.table(corpus, "documents")
    )
    assert bag(queries.document_tokens(spark, corpus)) == bag(
        (*row, row[2] > 4096) for row in expected
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, piece_tokenizer, tmp_path
):
    for texts, cache_size in (
        (["a b", "c", "a b", "a b"], 2),
        (["c", "new", "new"], 3),
        (["new", "a b"], 3),
    ):
        counts_df = count_tokens(
            plain.create_documents_df(spark, texts), piece_tokenizer, str(tmp_path)
        )
        assert bag(counts_df) == bag(expected_token_counts(enumerate(texts)))
        assert (
            read_cached_counts(spark, str(tmp_path), piece_tokenizer).count()
            == cache_size
        )


def test_cached_count_is_reused_only_for_same_tokenizer(
    spark, piece_tokenizer, byte_tokenizer, tmp_path
):
    # Seed the cache with two copies of a sentinel count that no tokenizer would produce.
    entries = 2 * [(piece_tokenizer.version, hashlib.sha256(b"a b").digest(), 999)]
    cache_dir = str(tmp_path / "cache")
    cache_df = create_df(
        spark, "tokenizer string, content binary, n_tokens long", entries
    )
    cache_df.write.partitionBy("tokenizer").parquet(cache_dir)
    docs_df = plain.create_documents_df(spark, ["a b"])
    assert bag(count_tokens(docs_df, piece_tokenizer, cache_dir)) == bag([(0, 3, 999)])
    assert bag(count_tokens(docs_df, byte_tokenizer, cache_dir)) == bag([(0, 3, 2)])


def test_texts_with_same_normalized_form_share_cache_entry(
    spark, piece_tokenizer, tmp_path
):
    counts_df = count_tokens(
        plain.create_documents_df(spark, ["a b", "  a b "]),
        piece_tokenizer,
        str(tmp_path),
        normalise=trim,
    )
    assert bag(counts_df) == bag(expected_token_counts([(0, "a b"), (1, "a b")]))
    assert read_cached_counts(spark, str(tmp_path), piece_tokenizer).count() == 1


def test_handles_edge_case_rows_and_column_name_collisions(
    spark, piece_tokenizer, tmp_path
):
    texts = [
        None,
        "",
        " ",
        "é",
        "e\u0301",
        "<s> </s>",
        "a\r\nb",
        "a\nb",
        plain.generate_text(1, 100_000),
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (20, "twice"),
        (20, "twice"),
        (20, "and another text"),
    ]
    docs_df = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "0 AS content", "0 AS n_tokens", "0 AS id"
    )
    assert count_tokens(docs_df.limit(0), piece_tokenizer, str(tmp_path)).isEmpty()
    assert bag(count_tokens(docs_df, piece_tokenizer, str(tmp_path))) == bag(
        expected_token_counts(rows)
    )
    assert read_cached_counts(spark, str(tmp_path), piece_tokenizer).count() == len(
        {text or "" for _, text in rows}
    )
