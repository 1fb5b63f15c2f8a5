"""Operators configured with production parameters, shared by the named queries and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.llm import mixing, packing, quality
from tillhouse.llm.support.tokenizer import Tokenizer
from tillhouse.sources import files

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
PASS_SCORE = 0.3
LABEL_FOLDS = 5
SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 0
TRAINING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(files.literal(f"{data_dir}/{name}.parquet"))


def tokenizer(
    spark: SparkSession, name: str, tokenizer_dir: str | None = None
) -> Tokenizer:
    """Load a tokenizer from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Tokenizer(spark, Path(tokenizer_dir, name))


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the held-out test split (one fold in five)."""
    return crc32(doc_id.cast("string")) % LABEL_FOLDS == 0


def train_quality_filter(
    signals: DataFrame, labels: DataFrame
) -> quality.QualityFilter:
    """Train the quality filter on the labels that are not held out."""
    return quality.fit_quality_filter(
        signals, labels.where(~is_held_out(col("doc_id"))), pass_score=PASS_SCORE
    )


def compute_source_rates(docs: DataFrame, size: Column) -> DataFrame:
    """Compute per-source sampling rates for a mix the same size as the corpus."""
    weighted_sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(docs, size), SOURCE_WEIGHTS
    )
    return mixing.compute_sampling_rates(
        weighted_sources, budget_share=1.0, max_rate=MAX_REPEATS
    )


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in a sequence, each with a checksum of its token ids."""
    training_tokenizer = tokenizer(docs.sparkSession, TRAINING_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(
        docs, training_tokenizer, SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return pieces.select(
        *pieces.drop("ids").columns, crc32("ids").alias("ids_crc32"), "ids"
    )
