"""Count tokens using a cache, so that no text is encoded twice by the same tokenizer.

The cache is a Parquet table of `tokenizer` version, `content` digest and `n_tokens`, partitioned by `tokenizer`. Each
run joins the document digests to it, encodes one text per missing digest, and appends the new counts. The cache joins
never shuffle text. When there are few cache misses, neither does the join that fetches the uncached texts.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
    xxhash64,
)

from tillhouse.llm.support.columns import named, text_bytes
from tillhouse.llm.support.tokenizer import Tokenizer, split_batch
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

_COUNTS_SCHEMA = "content binary, n_tokens long"


def well_formed(text: Column) -> Column:
    """Convert null to an empty string and invalid UTF-8 to replacement characters. Token counts are unaffected."""
    return make_valid_utf8(coalesce(text, lit("")))


def _cache_path(cache_dir: str, tokenizer: Tokenizer) -> str:
    return f"{cache_dir}/tokenizer={tokenizer.version}"


def read_cached_counts(
    spark: SparkSession, cache_dir: str, tokenizer: Tokenizer
) -> DataFrame:
    """Read the `content` digests and `n_tokens` currently cached for a tokenizer."""
    if not files.exists(spark, _cache_path(cache_dir, tokenizer)):
        return (
            spark.range(0)
            .selectExpr("CAST(NULL AS BINARY) AS content", "id AS n_tokens")
            .limit(0)
        )
    return spark.read.schema(_COUNTS_SCHEMA).parquet(
        files.literal(_cache_path(cache_dir, tokenizer))
    )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_dir: str,
    normalise: Callable[[Column], Column] = well_formed,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with the `n_bytes` and `n_tokens` of its full normalised text, updating the cache eagerly.

    The cache key is a hash of the normalised text, so runs with different `normalise` functions can share a cache. Null
    text is treated as empty. Rows with null or duplicate ids each get the count of their own text. Other columns are
    ignored, and empty input returns an empty result. The cache supports one writer at a time; duplicate entries are
    harmless.
    """
    spark = docs.sparkSession
    content_hash = unhex(sha2("text", 256)).alias("content")
    texts = docs.select(
        named(id_column).alias("id"),
        text_bytes(normalise(named(text_column))).alias("text"),
    )
    digests = materialize(
        texts.select(
            "id", content_hash, octet_length("text").cast("long").alias("n_bytes")
        )
    )

    # Pick one row per digest by id hash. Adding it to the join key avoids skew when fetching heavily duplicated texts.
    id_hash = xxhash64("id").alias("holder")
    distinct_digests = (
        digests.select("content", id_hash)
        .groupBy("content")
        .agg(F.min("holder").alias("holder"))
    )
    cache_misses = materialize(
        distinct_digests.join(
            read_cached_counts(spark, cache_dir, tokenizer), "content", "left_anti"
        )
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, "text"):
                _, offsets = tokenizer.encode(chunk["text"])
                yield pa.record_batch(
                    {"content": chunk["content"], "n_tokens": np.diff(offsets)}
                )

    if not cache_misses.isEmpty():
        uncached_texts = texts.select(content_hash, id_hash, "text").join(
            cache_misses, ["content", "holder"], "left_semi"
        )
        new_counts = uncached_texts.dropDuplicates(["content", "holder"]).mapInArrow(
            count_batch_tokens, _COUNTS_SCHEMA
        )
        new_counts.write.mode("append").parquet(_cache_path(cache_dir, tokenizer))

    cached_counts = read_cached_counts(spark, cache_dir, tokenizer).join(
        distinct_digests, "content", "left_semi"
    )
    counts = materialize(
        cached_counts.groupBy("content").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return digests.join(counts, "content").select(
        col("id").alias(id_column), "n_bytes", "n_tokens"
    )
