"""Near-duplicate detection with SimHash: similar texts have fingerprints with a small Hamming distance."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from tillhouse.llm.pigeonhole import FINGERPRINT_BITS, unpack_bits, find_hamming_links
from tillhouse.llm.support.columns import named, text_bytes, unique_column_name
from tillhouse.llm.support.components import find_component_roots
from tillhouse.operators.partitioning import repartition_if_small
from tillhouse.sources.scratch import materialize

_HASH_SEED = 42
# The largest batch that cannot overflow the uint16 bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    # On bytes, `lower` and `split` only handle ASCII letters and ASCII whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes(),
        "little",
        signed=True,
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bitwise strict majority of the XXH64 hashes of all shingles, repeats included.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. A null text, or one without words, has a fingerprint of zero.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(text_bytes(text))


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most `distance` bits, and the search is exact. They are deduplicated
    first, so a large group of exact duplicates costs no more to search than one text. Null and empty texts are
    duplicates of each other. Rows with a null id are dropped, and duplicate rows are preserved. Other columns are
    ignored, and an empty input returns an empty result.
    """
    texts = docs.select(
        named(id_column).cast("long").alias("id"), named(text_column).alias("text")
    )
    texts = repartition_if_small(texts.where(col("id").isNotNull()))
    fingerprints = materialize(
        texts.select("id", fingerprint(col("text"), shingle_words).alias("fingerprint"))
    )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    clusters = materialize(
        distinct.join(
            find_component_roots(
                find_hamming_links(distinct, distance), "id", "anchor"
            ),
            "id",
            "left",
        )
        .where("copies > 1 OR root IS NOT NULL")
        .select("fingerprint", coalesce("root", "id").alias("root"))
    )
    return fingerprints.join(clusters, "fingerprint", "left").select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("root", "id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns.

    Rows that share an id count as one document and are kept or dropped together. Rows with a null id are kept.
    """
    clusters = cluster_near_duplicates(
        docs, shingle_words, distance, id_column, text_column
    ).toDF("id", "bits", "root")
    join_key = unique_column_name(docs, "copy")
    duplicate_ids = clusters.where("id != root").select(col("id").alias(join_key))
    return docs.join(duplicate_ids, named(id_column) == col(join_key), "left_anti")
