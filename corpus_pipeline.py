"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages except the last preserve
the `documents` schema. Each stage's output is checkpointed to the shared scratch directory and read by the next stage,
so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tillhouse.llm import line_dedup, mixing, packing, quality, recipes, simhash
from tillhouse.llm.support.columns import unique_column_name
from tillhouse.sources.scratch import IterationState, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the corpus labels and filter out low-quality documents."""
    return recipes.train_quality_filter(
        quality.compute_corpus_signals(docs), recipes.read(spark, sf_dir, "labels")
    ).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate multi-line chunks, keeping the first occurrence, and drop documents that become blank."""
    spans_column = unique_column_name(docs, "removed")
    deduped_df = line_dedup.remove_repeated_chunks(docs, spans_column=spans_column)
    is_changed = size(spans_column) > 0
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.where(~is_changed | col("text").rlike(r"\S")).drop(spans_column)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each SimHash near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        docs, recipes.SHINGLE_WORDS, recipes.MAX_HAMMING_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Upsampled rows keep their original ID."""
    return mixing.mix(
        docs, recipes.compute_source_rates(docs, mixing.word_count(col("text")))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including upsampled copies, and pack the pieces of `ids` into training sequences."""
    return packing.pack_pieces(
        recipes.build_training_pieces(docs), recipes.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on `documents`, releasing each stage's input and scratch data once it completes."""
    docs = recipes.read(spark, sf_dir, "documents")
    state = IterationState()
    for _, stage in STAGES:
        with scratch_scope():
            docs = state.advance(stage(spark, docs, sf_dir))
    return docs
