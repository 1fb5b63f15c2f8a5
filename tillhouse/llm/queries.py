"""Queries that apply each operator to a full table in a corpus directory, as functions of `(spark, data_dir)`.

The directory is never modified and holds these `.parquet` tables: `documents` (doc_id, text, source),
`labels` (doc_id, quality), `embeddings` (vec_id, embedding) and `conversations` (conv_id, turn, role, text).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    count_if,
    format_string,
    lit,
)

from tillhouse.llm import chat_trees, mixing, packing, quality, recipes
from tillhouse.llm.chat_digests import conversation_digests
from tillhouse.llm.embedding_dedup import find_embedding_duplicates
from tillhouse.llm.licences import scan_licences
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.neighbours import find_nearest_neighbours
from tillhouse.llm.recipes import read
from tillhouse.llm.simhash import cluster_near_duplicates
from tillhouse.llm.token_counts import count_tokens
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.sources.scratch import materialize, create_scratch_folder


def embedding_neighbours(
    spark: SparkSession, data_dir: str, every: int = 100, count: int = 10
) -> DataFrame:
    """Search all vectors for the nearest neighbours of each vector whose id is divisible by `every`."""
    vectors = read(spark, data_dir, "embeddings")
    neighbours = find_nearest_neighbours(
        vectors, vectors.where(col("vec_id") % every == 0), count
    )
    return neighbours.withColumnsRenamed(
        {"neighbour_id": "vec_id", "distance": "score"}
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines seen earlier in the corpus, and count the passages and lines removed per document."""
    cleaned = remove_repeated_chunks(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    line_count = aggregate(
        "removed.n_lines", lit(0).cast("long"), lambda acc, x: acc + x
    )
    return cleaned.select(
        "doc_id",
        "text",
        F.size("removed").alias("removed_passages"),
        line_count.alias("removed_lines"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate cluster."""
    docs = read(spark, data_dir, "documents")
    clusters = cluster_near_duplicates(
        docs, recipes.SHINGLE_WORDS, recipes.MAX_HAMMING_DISTANCE
    )
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out from training."""
    signals = quality.compute_corpus_signals(read(spark, data_dir, "documents"))
    model = recipes.train_quality_filter(signals, read(spark, data_dir, "labels"))
    return signals.select(
        col("id").alias("doc_id"),
        recipes.is_held_out(col("id")).alias("held_out"),
        model.score(col("signals")).alias("score"),
    ).withColumn("predicted", (col("score") >= model.pass_score).cast("int"))


def embedding_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count, its cluster and whether it is kept as the cluster's representative."""
    return find_embedding_duplicates(read(spark, data_dir, "embeddings"), threshold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words it contributes to the mix."""
    size = mixing.word_count(col("text")).alias("size")
    doc_sizes = materialize(
        repartition_if_small(read(spark, data_dir, "documents")).select(
            "doc_id", "source", size
        )
    )
    rates = recipes.compute_source_rates(doc_sizes, col("size"))
    # Union with the input so that documents that are not sampled still get a row.
    combined = (
        mixing.mix(doc_sizes, rates)
        .withColumn("emitted", lit(True))
        .union(doc_sizes.withColumn("emitted", lit(False)))
    )
    copies = (
        (count_if("emitted") / count_if(~col("emitted"))).cast("long").alias("copies")
    )
    copy_counts = combined.groupBy(*doc_sizes.columns).agg(copies)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.with_rates(copy_counts, rates).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def chat_digests(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations as prefix trees and return the sizes and digests of each one's model input."""
    tokenizer = recipes.tokenizer(
        turns.sparkSession, recipes.TRAINING_TOKENIZER, tokenizer_dir
    )
    return conversation_digests(
        chat_trees.build_prefix_trees(turns, tokenizer, decoded=True), tokenizer
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = recipes.build_training_pieces(
        read(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_pieces(pieces.drop("ids"), recipes.SEQUENCE_TOKENS)


def document_tokens(
    spark: SparkSession,
    data_dir: str,
    limit: int = 4096,
    cache_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those over `limit`. Without `cache_dir` the cache starts empty."""
    tokenizer = recipes.tokenizer(spark, recipes.COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(
        read(spark, data_dir, "documents"),
        tokenizer,
        cache_dir or create_scratch_folder(spark),
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, the most restrictive licence kind and the supporting sentences."""
    return scan_licences(
        repartition_if_small(read(spark, data_dir, "documents"))
    ).select(
        "doc_id",
        array_join("licences", ",").alias("licences"),
        "licence_kind",
        array_join("licence_sentences", ",").alias("licence_sentences"),
    )
