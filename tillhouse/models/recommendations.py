"""Item-based collaborative filtering: recommend items a customer hasn't bought, based on co-purchases.

Each item's nearest neighbours are computed from all purchases. A customer's candidates are the neighbours of their
purchased items, backfilled with popular items. Joining purchases to neighbours produces too many rows to shuffle, so
customers are scored in blocks. Each block receives only its items' neighbours and returns the top items per customer.
"""

import math
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sqrt,
    struct,
    xxhash64,
)

from tillhouse.functions.times import at
from tillhouse.models.common import ModelResult
from tillhouse.operators.joins import drop_null_rows
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.partitioning import detect_hot_keys, repartition_by_size
from tillhouse.session import register_pickle_by_value
from tillhouse.sources.scratch import materialize

register_pickle_by_value(__name__)

# Each purchase is paired, in both directions, with this many of the customer's subsequent purchases.
_CO_PURCHASE_WINDOW = 12
_MAX_NEIGHBOURS = 30
# Approximate number of purchases scored in memory at a time. Affects only how work is split, never the result.
_BLOCK_PURCHASES = 25_000


def recommend(facts: DataFrame, cutoff: datetime, count: int) -> ModelResult:
    """Return each customer's top `count` unpurchased items, ranked by `place`, using purchases before the cutoff.

    The report counts hits (recommendations that were bought later) for the model and for a popularity baseline.
    """
    purchases = drop_null_rows(facts, ["customer_id", "item_name", "order_date"]).where(
        col("qty") > 0
    )
    first_purchases = materialize(
        purchases.groupBy("customer_id", "item_name").agg(
            F.min("order_date").alias("first_date")
        )
    )
    is_before_cutoff = col("first_date") < at(cutoff)
    # An item's id is its rank by popularity.
    popularity = first_purchases.where(is_before_cutoff).groupBy("item_name").count()
    catalogue = materialize(
        number_rows(popularity, [desc("count"), "item_name"], "item").drop("count")
    )
    encoded_purchases = materialize(
        first_purchases.join(catalogue, "item_name").drop("item_name")
    )

    customer_window = Window.partitionBy("customer_id")
    ranked_candidates = _candidates(
        encoded_purchases.where(is_before_cutoff), count
    ).select(
        "customer_id",
        "item",
        row_number()
        .over(customer_window.orderBy(desc("score"), "item"))
        .alias("place"),
        row_number().over(customer_window.orderBy("item")).alias("place_by_popularity"),
    )
    is_top_scored = col("place") <= count
    is_top_popular = col("place_by_popularity") <= count
    top_items = materialize(ranked_candidates.where(is_top_scored | is_top_popular))
    hits = top_items.join(
        encoded_purchases.where(~is_before_cutoff), ["customer_id", "item"]
    ).agg(
        count_if(is_top_scored).alias("hits"),
        count_if(is_top_popular).alias("hits_of_popularity"),
    )
    recommendations = (
        top_items.where(is_top_scored)
        .join(catalogue, "item")
        .select("customer_id", "place", "item_name")
    )
    return ModelResult(recommendations, hits.first().asDict())


def _find_item_neighbours(purchases: DataFrame) -> DataFrame:
    """Return the nearest `neighbour` items of each `item` with their `closeness`, down-weighting heavy buyers."""
    # Items are unique per customer, so no window partition is larger than the catalogue.
    history_window = Window.partitionBy("customer_id").orderBy("first_date", "item")
    item_count = F.count("*").over(
        history_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    next_items = array(
        *(
            lead("item", offset).over(history_window)
            for offset in range(1, _CO_PURCHASE_WINDOW + 1)
        )
    )
    symmetric_pairs = expr(
        "inline(array((item, neighbour), (neighbour AS item, item AS neighbour)))"
    )
    # Integer sums don't depend on summation order, which keeps ties, and therefore the result, deterministic.
    weight = ceil(1e6 / sqrt(item_count)).alias("evidence")
    rank_window = Window.partitionBy("item").orderBy(desc("evidence"), "neighbour")
    normalized_weight = col("evidence") / F.sum("evidence").over(
        Window.partitionBy("item")
    )
    return (
        purchases.select("item", weight, next_items.alias("companions"))
        .select("item", "evidence", explode("companions").alias("companion"))
        .where(col("companion").isNotNull())
        .groupBy(
            least("item", "companion").alias("item"),
            greatest("item", "companion").alias("neighbour"),
        )
        .agg(F.sum("evidence").alias("evidence"))
        .select("evidence", symmetric_pairs)
        .withColumn("rank", row_number().over(rank_window))
        .where(col("rank") <= _MAX_NEIGHBOURS)
        .select("item", "neighbour", ceil(1e6 * normalized_weight).alias("closeness"))
    )


def _candidates(purchases: DataFrame, count: int) -> DataFrame:
    """Return unpurchased candidate items per customer, including the top `count` by popularity and by `score`."""
    customers = materialize(
        purchases.groupBy("customer_id").agg(F.count("*").alias("owned"))
    )
    purchase_count = purchases.count()
    similar = _score_candidates(
        purchases, materialize(_find_item_neighbours(purchases)), purchase_count, count
    )
    # Generate enough popular items to leave `count` unowned. Ranks beyond the catalogue sort last and are dropped later.
    popular = customers.select(
        "customer_id", explode(sequence(lit(1), col("owned") + count)), lit(0)
    )
    owned = purchases.select(
        "customer_id", "item", lit(None).cast("long").alias("score")
    )
    return (
        repartition_by_size(
            owned.union(similar).union(popular),
            2 * (purchase_count + count * customers.count()),
            "customer_id",
        )
        .groupBy("customer_id", "item")
        .agg(
            F.sum("score").alias("score"),
            bool_or(col("score").isNull()).alias("is_owned"),
        )
        .where(~col("is_owned"))
        .drop("is_owned")
    )


def _score_candidates(
    purchases: DataFrame, neighbours: DataFrame, purchase_count: int, count: int
) -> DataFrame:
    """Score items by total similarity to each customer's purchases, returning at least the top `count` unpurchased."""
    is_hot = detect_hot_keys(purchases, ["customer_id"], _BLOCK_PURCHASES)
    if is_hot is None:
        return _score_candidates_in_blocks(purchases, neighbours, purchase_count, count)
    # Customers large enough to skew a block are scored with a distributed join and aggregation instead.
    hot_scores = (
        purchases.where(is_hot)
        .join(neighbours, "item")
        .groupBy("customer_id", "neighbour")
        .sum("closeness")
    )
    return _score_candidates_in_blocks(
        purchases.where(~is_hot), neighbours, purchase_count, count
    ).union(hot_scores)


def _score_candidates_in_blocks(
    purchases: DataFrame, neighbours: DataFrame, purchase_count: int, count: int
) -> DataFrame:
    """Hash-partition customers into blocks and score each block. An item's neighbours are sent once per block."""
    block = pmod(
        xxhash64("customer_id"),
        lit(max(1, math.ceil(purchase_count / _BLOCK_PURCHASES))),
    )
    block_purchases = purchases.select(block, "customer_id", "item").toDF(
        "block", "customer_id", "owned"
    )
    neighbour_lists = neighbours.groupBy("item").agg(
        collect_list(struct("neighbour", "closeness")).alias("neighbours")
    )
    block_neighbours = (
        purchases.select(block.alias("block"), "item")
        .distinct()
        .join(neighbour_lists, "item")
    )
    left, right = (
        repartition_by_size(df, purchase_count, "block").groupBy("block")
        for df in (block_purchases, block_neighbours)
    )
    return left.cogroup(right).applyInArrow(
        lambda left_table, right_table: _top_items_in_block(
            left_table, right_table, count
        ),
        "customer_id long, item long, score long",
    )


def _top_items_in_block(
    purchases: pa.Table, neighbour_lists: pa.Table, count: int
) -> pa.Table:
    """Return each customer's top `count` unpurchased items by total similarity, breaking ties by popularity."""
    customer_ids, customer_idx = np.unique(
        purchases["customer_id"].to_numpy(), return_inverse=True
    )
    owned_items, neighbour_lists = purchases[
        "owned"
    ].to_numpy(), neighbour_lists.sort_by("item")
    source_items = np.repeat(
        neighbour_lists["item"].to_numpy(),
        pc.list_value_length(neighbour_lists["neighbours"]).to_numpy(),
    )
    neighbours, similarities = (
        field.to_numpy()
        for field in pc.list_flatten(neighbour_lists["neighbours"]).flatten()
    )

    end_offsets = np.searchsorted(source_items, owned_items, "right")
    list_sizes = end_offsets - np.searchsorted(source_items, owned_items)
    edge_idx = np.arange(list_sizes.sum()) + np.repeat(
        end_offsets - list_sizes.cumsum(), list_sizes
    )
    # Encode each (customer, item) pair as a single integer key that preserves sort order.
    stride = max(owned_items.max(initial=0), neighbours.max(initial=0)) + 1
    pair_keys, pair_idx = np.unique(
        np.repeat(customer_idx * stride, list_sizes) + neighbours[edge_idx],
        return_inverse=True,
    )
    is_new = ~np.isin(
        pair_keys, customer_idx * stride + owned_items, assume_unique=True
    )
    scores = np.bincount(pair_idx, similarities[edge_idx]).astype(np.int64)[is_new]
    customers, items = np.divmod(pair_keys[is_new], stride)

    sort_idx = np.argsort(
        customers * (scores.max(initial=0) + 1) - scores, kind="stable"
    )
    top_idx = sort_idx[
        np.arange(len(customers))
        - np.searchsorted(customers, np.arange(len(customer_ids)))[customers]
        < count
    ]
    return pa.table(
        {
            "customer_id": customer_ids[customers[top_idx]],
            "item": items[top_idx],
            "score": scores[top_idx],
        }
    )
