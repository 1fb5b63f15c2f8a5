from collections import Counter

import pytest

import corpus_pipeline
from tests.llm import plain
from tests.llm.plain import split_into_pieces, sequence_lengths
from tests.support import bag, create_df
from tillhouse.llm import recipes
from tillhouse.sources.scratch import materialize


def staged(spark, docs_df, data_dir):
    """Run each pipeline stage and return the collected input followed by each stage's output."""
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def get_texts_by_id(rows):
    return {row["doc_id"]: row["text"] for row in rows}


@pytest.fixture(scope="module")
def results(spark, corpus):
    return staged(spark, recipes.read(spark, corpus, "documents"), corpus)


def test_filters_low_quality_documents(results, corpus):
    retained_texts = get_texts_by_id(results[1])
    assert set(results[1]) < set(results[0])
    confusion = Counter(
        (row["quality"], row["doc_id"] in retained_texts)
        for row in plain.table(corpus, "labels")
    )
    assert (
        confusion[1, False] <= 0.02 * confusion[1, True]
        and confusion[0, True] <= 0.3 * confusion[0, False]
    )


def test_removes_duplicate_lines(results):
    expected = {
        doc_id: text
        for doc_id, text in plain.deduplicate_chunks(
            get_texts_by_id(results[1])
        ).items()
        if text
    }
    assert get_texts_by_id(results[2]) == expected
    assert all(row["n_chars"] == len(row["text"]) for row in results[2])


def test_keeps_one_document_per_near_duplicate_cluster(results):
    roots = plain.hamming_clusters(
        {row["doc_id"]: plain.simhash(row["text"]) for row in results[2]}
    )
    assert bag(results[3]) == bag(
        row for row in results[2] if roots[row["doc_id"]] == row["doc_id"]
    )
    assert len(results[3]) < len(results[2])


def test_mixing_upsamples_and_downsamples_documents(results):
    assert set(results[4]) < set(results[3])
    assert 1 < max(Counter(results[4]).values()) <= recipes.MAX_REPEATS


def test_packs_every_copy_and_matches_end_to_end_run(spark, corpus, results):
    expected = bag(
        piece
        for row in results[4]
        for piece in split_into_pieces(row["doc_id"], row["text"], 2048)
    )
    assert bag((*row[:4], bytes(row["ids"])) for row in results[5]) == expected
    pipeline_rows = corpus_pipeline.run_pipeline(spark, corpus).collect()
    assert bag(row[:5] for row in pipeline_rows) == bag(row[:5] for row in results[5])
    assert sorted(sequence_lengths(pipeline_rows, 2048)) == sorted(
        sequence_lengths(results[5], 2048)
    )


def test_all_stages_handle_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    create_df(spark, "doc_id long, quality int", [(1, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    long_text = "\n".join(plain.generate_text(seed, 20) for seed in range(3000))
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a b\nc d"),
        (3, "a b\nc d"),
        (4, "a b\nc d"),
        (5, long_text),
    ]
    colliding_cols = (
        "removed",
        "copy",
        "plan",
        "rate",
        "score",
        "fingerprint",
        "id",
        "length",
        "offset",
        "spans",
    )
    docs_df = create_df(spark, "doc_id long, text string", rows).selectExpr(
        "*",
        "string(NULL) AS source",
        "bigint(NULL) AS n_chars",
        *(f"'kept' AS {name}" for name in colliding_cols),
    )
    *_, mixed_rows, packed_rows = staged(spark, docs_df, str(tmp_path))
    expected_rows = [row for row in rows if row[0] not in (2, 4)]
    assert bag(mixed_rows) == bag(
        (*row, None, None, *["kept"] * len(colliding_cols)) for row in expected_rows
    )
    assert bag(row[:4] for row in packed_rows) == bag(
        piece[:4] for row in expected_rows for piece in split_into_pieces(*row, 2048)
    )


def test_empty_corpus_produces_no_rows(spark, corpus):
    assert not any(
        staged(spark, recipes.read(spark, corpus, "documents").limit(0), corpus)
    )
