"""Compare rows pairwise within each bucket, in tasks of bounded size.

Rows have a `bucket` and an `id`. A bucket with more than `tile_rows` rows is salted by a hash of the id into parts of
about that size, and each pair of parts (a tile) forms its own group. Every pair of rows falls in exactly one tile, so
a skewed bucket is spread over many tasks without missing any pair. Pairs are never materialized as DataFrame rows.
"""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.sources.scratch import materialize

_TILE = ("bucket", "tile_row", "tile_column")


def _hash_salt(parts_column: str) -> Column:
    return pmod(xxhash64("id"), coalesce(parts_column, lit(1)))


def _explode_salts(parts_column: str) -> Column:
    return explode(sequence(lit(0), coalesce(parts_column, lit(1)) - 1))


def probe_in_tiles(
    probes: DataFrame,
    stored: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply `compare(probes, stored)` to each tile and return the combined results. Either side may be empty."""
    combined = probes.select("bucket", lit(True).alias("probing")).union(
        stored.select("bucket", lit(False))
    )
    part_counts = [
        greatest(ceil(count_if(condition) / tile_rows), lit(1)).alias(name)
        for name, condition in (
            ("probe_parts", col("probing")),
            ("stored_parts", ~col("probing")),
        )
    ]
    skewed_buckets = materialize(
        combined.groupBy("bucket")
        .agg(*part_counts)
        .where("probe_parts > 1 OR stored_parts > 1")
    )

    def assign_tiles(df: DataFrame, tile_row: Column, tile_column: Column) -> DataFrame:
        joined = df.join(skewed_buckets, "bucket", "left")
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        aliased_columns = [col(name).alias(name) for name in df.columns]
        return joined.select(
            *aliased_columns,
            tile_row.alias("tile_row"),
            tile_column.alias("tile_column")
        )

    left = assign_tiles(
        probes, _hash_salt("probe_parts"), _explode_salts("stored_parts")
    ).groupBy(*_TILE)
    right = assign_tiles(
        stored, _explode_salts("probe_parts"), _hash_salt("stored_parts")
    ).groupBy(*_TILE)
    # Wrap `compare` because Spark would also pass the grouping key if it had a third parameter.
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: compare(left_table, right_table), schema
    )


def pair_in_tiles(
    df: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    tile_rows: int,
) -> DataFrame:
    """Apply `compare(part, other_part)` to each tile. On diagonal tiles, both arguments are the same object."""
    part_counts = df.groupBy("bucket").agg(ceil(count("*") / tile_rows).alias("parts"))
    tiled = (
        df.join(materialize(part_counts.where("parts > 1")), "bucket", "left")
        .select(
            *df.columns,
            _hash_salt("parts").alias("part"),
            _explode_salts("parts").alias("partner")
        )
        .withColumns(
            {
                "tile_row": least("part", "partner"),
                "tile_column": greatest("part", "partner"),
            }
        )
    )

    def compare_parts(tile: pa.Table) -> pa.Table:
        if tile["tile_row"][0] == tile["tile_column"][0]:
            return compare(tile, tile)
        is_lower = pc.less(tile["part"], tile["partner"])
        return compare(tile.filter(is_lower), tile.filter(pc.invert(is_lower)))

    return tiled.groupBy(*_TILE).applyInArrow(compare_parts, schema)
