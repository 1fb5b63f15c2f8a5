"""Exact frequent itemset mining. The input has non-null `basket` and `item` columns and may contain duplicates.

Items below the minimum support are pruned first, and the rest are encoded as integers. The lines are shuffled
once, to group them by basket. Combinations are then partially aggregated as they are generated, before any shuffle.
MLlib's FP-growth isn't used because a single basket with a few thousand items causes a stack overflow.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.partitioning import repartition_by_keys
from tillhouse.sources.scratch import IterationState, materialize

ITEMS_PER_SHARD = 2048
_LARGE_BASKET_THRESHOLD = 256
_BITMASK_WIDTH = 63


def find_frequent_pairs(
    lines: DataFrame, min_baskets: int, items_per_shard: int = ITEMS_PER_SHARD
) -> DataFrame:
    """Return pairs `item_a` < `item_b` in at least `min_baskets` baskets, with `baskets_both`, `baskets_a` and `baskets_b`.

    Items are hashed into shards of about `items_per_shard` and baskets are grouped per shard, which spreads a huge
    basket across tasks. A frequent pair still occurs after excluding any `min_baskets - 1` baskets, so up to that many
    of the largest skip pair generation. A per-item bitmask tracks them, and their counts are added afterwards.
    """
    item_codes = _build_item_codes(lines, min_baskets)
    num_shards = max(math.ceil(item_codes.count() / items_per_shard), 1)
    baskets = _encode_baskets(lines, item_codes, num_shards)

    large_baskets = baskets.where(
        size("codes") > min(_LARGE_BASKET_THRESHOLD, items_per_shard // 2)
    ).groupBy("basket")
    baskets_by_size = large_baskets.agg(F.sum(size("codes")).alias("items")).orderBy(
        desc("items")
    )
    largest_basket_ids = [
        row["basket"]
        for row in baskets_by_size.take(min(min_baskets - 1, _BITMASK_WIDTH))
    ]
    basket_bits = (
        when(col("basket") == basket_id, 1 << index)
        for index, basket_id in enumerate(largest_basket_ids)
    )
    baskets = baskets.withColumn("mark", coalesce(*basket_bits, lit(0)))
    item_stats = materialize(
        baskets.select("mark", explode("codes").alias("code"))
        .groupBy("code")
        .agg(count("*").alias("baskets"), bit_or("mark").alias("widest"))
        .join(item_codes, "code")
        .select("code", struct("item", "baskets", "widest").alias("about"))
    )

    pairs = (
        _generate_item_pairs(baskets.where("mark = 0").drop("mark"), num_shards)
        .groupBy("one", "other")
        .count()
    )
    for side in ("one", "other"):
        pairs = lookup_join(pairs, item_stats.toDF(side, f"about_{side}"), [side])
    stats_a = least("about_one", "about_other")
    stats_b = greatest("about_one", "about_other")
    large_basket_count = bit_count(
        col("about_one.widest").bitwiseAND(col("about_other.widest"))
    )
    return pairs.select(
        stats_a["item"].alias("item_a"),
        stats_b["item"].alias("item_b"),
        (col("count") + large_basket_count).alias("baskets_both"),
        stats_a["baskets"].alias("baskets_a"),
        stats_b["baskets"].alias("baskets_b"),
    ).where(col("baskets_both") >= min_baskets)


def find_frequent_itemsets(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets in at least `min_baskets` baskets, as ascending `items` with their count of `baskets`.

    Itemsets grow by one item per iteration. Each frequent `prefix` in a basket is extended only with later items that
    were frequent with the prefix's parent, and the basket is pruned once none remain. `min_baskets` should be a fixed
    fraction of the basket count, which bounds the number of frequent items and therefore every array's size.
    """
    item_codes = _build_item_codes(lines, min_baskets)
    candidates = _encode_baskets(lines, item_codes, shelves=1).select(
        array().cast("array<long>").alias("prefix"), "codes"
    )
    levels, iteration_state = [], IterationState()
    while True:
        support_counts = (
            candidates.select("prefix", explode("codes").alias("code"))
            .groupBy("prefix", "code")
            .count()
        )
        frequent_df = materialize(support_counts.where(col("count") >= min_baskets))
        levels.append(frequent_df)
        siblings = (
            frequent_df.groupBy("prefix")
            .agg(collect_list("code").alias("kept"))
            .where(size("kept") > 1)
        )
        if siblings.isEmpty():
            return _decode_itemsets(reduce(DataFrame.unionByName, levels), item_codes)
        pruned_df = candidates.where(size("codes") > 1)
        # Infrequent single items were already pruned when the item codes were built.
        if len(levels) > 1:
            pruned_df = lookup_join(
                pruned_df, siblings, ["prefix"], "inner"
            ).withColumn("codes", array_intersect("codes", "kept"))
            pruned_df = iteration_state.advance(
                pruned_df.drop("kept").where(size("codes") > 1)
            )
        candidates = pruned_df.select(
            "*", posexplode("codes").alias("place", "code")
        ).select(
            array_append("prefix", col("code")).alias("prefix"),
            F.slice("codes", col("place") + 2, size("codes")).alias("codes"),
        )


def _build_item_codes(lines: DataFrame, min_lines: int) -> DataFrame:
    """Assign a `code` to each `item` on at least `min_lines` lines. Codes are materialized so that they stay stable."""
    frequent_items = lines.groupBy("item").count().where(col("count") >= min_lines)
    return materialize(
        frequent_items.select("item", monotonically_increasing_id().alias("code"))
    )


def _encode_baskets(lines: DataFrame, item_codes: DataFrame, shelves: int) -> DataFrame:
    """Collect distinct, ascending item `codes` per `basket` and shard (`shelf`). `shelves` is the number of shards."""
    return materialize(
        lookup_join(lines, item_codes, ["item"], "inner")
        .groupBy("basket", pmod(F.hash("code"), shelves).alias("shelf"))
        .agg(sort_array(collect_set("code")).alias("codes"))
    )


def _generate_item_pairs(baskets: DataFrame, shelves: int) -> DataFrame:
    """Generate every pair of item codes (`one`, `other`) in each basket, ordered consistently across baskets."""
    same_shard_pairs = baskets.select(
        posexplode("codes").alias("place", "one"), "codes"
    ).select(
        "one", explode(F.slice("codes", col("place") + 2, size("codes"))).alias("other")
    )
    if shelves == 1:
        return same_shard_pairs
    later_shards = baskets.toDF("basket", "later_shelf", "later_codes")
    cross_shard_df = baskets.join(later_shards, "basket").where(
        col("shelf") < col("later_shelf")
    )
    return same_shard_pairs.unionByName(
        repartition_by_keys(cross_shard_df, "basket", "shelf", "later_shelf")
        .select(explode("codes").alias("one"), "later_codes")
        .select("one", explode("later_codes").alias("other"))
    )


def _decode_itemsets(frequent_df: DataFrame, item_codes: DataFrame) -> DataFrame:
    itemsets = frequent_df.select(
        array_append("prefix", col("code")).alias("codes"),
        col("count").alias("baskets"),
    )
    return (
        lookup_join(itemsets.withColumn("code", explode("codes")), item_codes, ["code"])
        .groupBy("codes", "baskets")
        .agg(sort_array(collect_list("item")).alias("items"))
        .select("items", "baskets")
    )
