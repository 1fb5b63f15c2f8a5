"""Deterministic, reproducible sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    lit,
    md5,
    posexplode,
    sort_array,
    struct,
)


def sample_exact(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Sample exactly `size` rows (or all rows if there are fewer), numbered by `draw_no`. `key` must be unique.

    Selects the rows with the lowest MD5 hash of `seed:key`, so the result is independent of row order and
    partitioning. Each partition contributes at most `size` candidate rows.
    """
    key_hash = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    sample_df = (
        df.select(key_hash.alias("ticket"), key, struct("*").alias("row"))
        .orderBy("ticket", key)
        .limit(size)
    )
    return (
        sample_df.agg(sort_array(collect_list(struct("*"))).alias("winners"))
        .select(posexplode("winners.row").alias("place", "row"))
        .select((col("place") + 1).alias("draw_no"), "row.*")
    )
