"""Input selection and validation helpers for the embedding operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size

from tillhouse.llm.support.columns import named


def select_vectors_with_id(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Select `id` and `vector`, dropping null ids. Float vectors aren't cast to double, which halves shuffle size."""
    vectors = df.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    if dict(vectors.dtypes)["vector"] != "array<float>":
        vectors = vectors.withColumn("vector", col("vector").cast("array<double>"))
    return vectors.where(col("id").isNotNull())


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, non-zero and has only finite components."""
    all_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return vector.isNotNull() & all_finite & exists(vector, lambda value: value != 0)


def count_by_dimension(vectors: DataFrame) -> dict[int, int]:
    """Count vectors by dimension. Only vectors of the same dimension can be compared."""
    return dict(sorted(vectors.groupBy(size("vector")).count().collect()))


def filter_by_dimension(vectors: DataFrame, dimension: int) -> DataFrame:
    """Return the vectors with the given dimension."""
    return vectors.where(size("vector") == dimension)
