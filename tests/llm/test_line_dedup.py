import pytest
from pyspark.sql.functions import size

from tests.llm import plain
from tests.support import bag, create_df, get_query_plan, settings
from tillhouse.llm import line_dedup, queries, recipes
from tillhouse.llm.line_dedup import ChunkingSettings, remove_repeated_chunks


def generate_lines(seed, count):
    return [plain.generate_text(1000 * seed + i, 6) for i in range(count)]


def run_line_dedup(spark, texts, **options):
    return dict(
        remove_repeated_chunks(plain.create_documents_df(spark, texts), **options)
        .select("doc_id", "text")
        .collect()
    )


def test_sample_documents_match_brute_force(spark, corpus):
    texts = {row["doc_id"]: row["text"] for row in plain.table(corpus, "documents")}
    rows = queries.deduplicated_lines(spark, corpus).collect()
    assert (
        {row["doc_id"]: row["text"] for row in rows}
        == plain.deduplicate_chunks(texts)
        != texts
    )
    for row in rows:
        assert len(row["text"].splitlines()) + row["removed_lines"] == len(
            texts[row["doc_id"]].splitlines()
        )


@pytest.mark.parametrize("chunking", [(2, 256), (3, 500), (1, 128)])
def test_detects_duplicate_passage_at_any_line_offset(spark, chunking):
    passage = generate_lines(0, 60)
    unique_lines = [
        (generate_lines(offset + 1, offset), generate_lines(offset + 50, 3))
        for offset in range(7)
    ]
    texts = ["\n".join([*prefix, *passage, *suffix]) for prefix, suffix in unique_lines]
    actual = run_line_dedup(spark, texts, chunking=ChunkingSettings(*chunking))
    assert (
        actual == plain.deduplicate_chunks(dict(enumerate(texts)), *chunking)
        and actual[0] == texts[0]
    )
    for doc_id, (prefix, suffix) in list(enumerate(unique_lines))[1:]:
        remaining_lines = actual[doc_id].split("\n")
        assert [
            line for line in remaining_lines if line not in passage
        ] == prefix + suffix
        assert len(remaining_lines) - len(prefix + suffix) <= 16


@pytest.mark.parametrize("line_end", ["\n", "\n\n"])
def test_removes_entire_multi_paragraph_duplicate_and_keeps_surrounding_lines(
    spark, line_end
):
    texts, expected = [], []
    for count in range(2, 7):
        passage = [plain.generate_text(100 * count + i, 30) for i in range(count)]
        for offset in range(4):
            prefix = generate_lines(len(texts) + 1, offset)
            suffix = generate_lines(len(texts) + 50, 3 - offset)
            texts.append(line_end.join([*prefix, *passage, *suffix]))
            expected.append([*prefix, *([] if offset else passage), *suffix])
    actual = run_line_dedup(spark, texts)
    assert [
        [line for line in actual[doc_id].split("\n") if line]
        for doc_id in range(len(texts))
    ] == expected


def test_keeps_short_repeated_lines_but_empties_duplicate_documents(spark):
    first_text, second_text = (
        f"{plain.generate_text(seed, 60)}\n{plain.generate_text(seed + 9, 60)}\nYes.\nNo."
        for seed in (1, 2)
    )
    assert run_line_dedup(spark, [first_text, second_text, first_text]) == {
        0: first_text,
        1: second_text,
        2: "",
    }


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "chunk_digest", size)
    assert run_line_dedup(spark, ["a\nb", "a\nB", "a\r\nb", "a\nb"]) == {
        0: "a\nb",
        1: "a\nB",
        2: "a\r\nb",
        3: "",
    }


def test_deduplicates_within_a_long_document(spark):
    text = "\n".join(generate_lines(1, 500) * 100)
    assert run_line_dedup(spark, [text]) == plain.deduplicate_chunks({0: text})


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "lone"),
        (4, "lone"),
        (5, "x\n\n \n"),
        (6, "x\n\n \n"),
        (None, "a\nb"),
    ]
    unchanged_rows += [(7, "c\nd"), (7, "c\nd")]
    extra_columns = [
        "'d' AS document",
        "'s' AS spans",
        "'g' AS digest",
        "map(1, 2)[1] AS `a.b`",
        "map(1, 2) AS chunk",
    ]
    docs = create_df(
        spark,
        "doc_id long, text string",
        [*unchanged_rows, (0, "a\nb"), (8, "c\nd"), (8, "c\nd"), (8, "e\nf")],
    )
    result_df = remove_repeated_chunks(
        docs.selectExpr("*", *extra_columns, "0 AS removed")
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "document",
        "spans",
        "digest",
        "a.b",
        "chunk",
        "removed",
    ]
    expected = [(*row, 0, "d") for row in (*unchanged_rows, (8, "e\nf"))] + [
        (doc_id, "", 1, "d") for doc_id in (0, 8, 8)
    ]
    assert bag(result_df.select("doc_id", "text", size("removed"), "document")) == bag(
        expected
    )
    assert remove_repeated_chunks(docs.limit(0)).isEmpty()


def test_plan_scans_documents_once_and_has_no_python_udfs(spark, corpus):
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_query_plan(
            remove_repeated_chunks(recipes.read(spark, corpus, "documents"))
        )
    assert plan.count("FileScan parquet [doc_id") == 1
    assert "Python" not in plan and "Arrow" not in plan
