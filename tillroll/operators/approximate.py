"""Item statistics for catalogs and customer bases too large for the plain pair and buyer counts.

* Buyers per item are counted in bitmaps of 32,768 customers each, merged map-side. A bitmap is 4 KB
  however many invoice lines fall into it, so a best seller's lines shrink to the customer base
  divided by that number.
* Similar pairs above a threshold t use an exact bound to skip work: for binary vectors
  sim(i, j) <= sqrt(min(n_i, n_j) / max(n_i, n_j)), so a pair whose buyer counts differ by more
  than a factor 1 / t^2 cannot reach t and is never generated. This prunes the pairs of a best
  seller with rarely bought items, which dominate the pair count; the pairs kept are counted
  exactly, so no qualifying pair is lost and estimates carry no error.
* Recommendations use the same bound. Items that have enough partners above the threshold need no
  other pairs; only the rest have all of theirs counted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.recommend import recommend_all_customers
from tillroll.operators.similarity import (
    BASKET_CHUNK,
    cosine,
    item_buyers,
    rank_neighbours,
    similar_pairs,
)
from tillroll.operators.skew import hot_keys, salted_join
from tillroll.session import materialize


def approx_item_buyers(linked: DataFrame) -> DataFrame:
    """(stock_code, n_buyers_est) from invoice lines joined to their customer (customer_id,
    stock_code, repeats allowed). Lines without a customer or a code don't count. The bitmaps leave no
    error."""
    seen = linked.where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull())
    bitmaps = seen.groupBy("stock_code", F.bitmap_bucket_number("customer_id").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("customer_id")).alias("_buyers")
    )
    buyers = F.sum(F.bitmap_count("_buyers")).cast("double")
    return bitmaps.groupBy("stock_code").agg(buyers.alias("n_buyers_est"))


def approx_top_items(linked: DataFrame, k: int = 100) -> DataFrame:
    """(top_rank, stock_code, buyers_est) for the k items with the most buyers, ties by code."""
    order = [F.col("buyers_est").desc(), F.col("stock_code")]
    buyers = approx_item_buyers(linked).withColumnRenamed("n_buyers_est", "buyers_est")
    # The ranking window runs over the k rows left after the limit.
    top = buyers.orderBy(*order).limit(max(k, 0))
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("top_rank"), "stock_code", "buyers_est")


def pruned_pairs(
    purchased: DataFrame, threshold: float, basket_chunk: int = BASKET_CHUNK
) -> DataFrame:
    """(seed, cand, co, n_seed, n_cand, sim) for co-bought pairs whose buyer counts are within a
    factor 1 / threshold^2 of each other, counted exactly.

    Items fall into buckets by the logarithm of their buyer count, two to that factor. The join is
    keyed by customer and bucket, so items more than two buckets apart never meet."""
    buyers = item_buyers(purchased)
    hot_items = hot_keys(buyers, "stock_code", "n", basket_chunk * 100)
    with_n = salted_join(purchased, buyers, ["stock_code"], hot_items, spread_by="customer_id")
    ratio = float(threshold) ** 2
    # A little wider than half the factor, so that rounding cannot put a pair three buckets apart.
    width = max(-1.001 * math.log(threshold), 0.001)
    bucket = F.floor(F.log("n") / F.lit(width))
    left = with_n.select(
        "customer_id",
        F.col("stock_code").alias("seed"),
        F.col("n").alias("n_seed"),
        bucket.alias("bucket"),
    )
    right = with_n.select(
        "customer_id",
        F.col("stock_code").alias("cand"),
        F.col("n").alias("n_cand"),
        F.explode(F.sequence(bucket - 2, bucket + 2)).alias("bucket"),
    )
    basket_sizes = purchased.groupBy("customer_id").agg(F.count(F.lit(1)).alias("basket"))
    hot = hot_keys(basket_sizes, "customer_id", "basket", basket_chunk)
    pairs = salted_join(left, right, ["customer_id", "bucket"], hot, spread_by="seed").where(
        (F.col("seed") != F.col("cand"))
        & (F.col("n_cand") >= F.col("n_seed") * F.lit(ratio))
        & (F.col("n_seed") >= F.col("n_cand") * F.lit(ratio))
    )
    co = pairs.groupBy("seed", "cand").agg(F.count(F.lit(1)).alias("co"))
    return cosine(co, buyers)


def approx_item_similarity(purchased: DataFrame, threshold: float = 0.3) -> DataFrame:
    """(seed, cand, sim_est) for ordered item pairs with cosine similarity of at least
    ``threshold``."""
    scored = pruned_pairs(purchased, threshold)
    return scored.where(F.col("sim") >= F.lit(threshold)).select(
        "seed", "cand", F.col("sim").alias("sim_est")
    )


def approx_recommendations(
    purchased: DataFrame, top_n: int = 5, threshold: float = 0.1
) -> DataFrame:
    """Top-N suggestions for every customer, equal to those of ``recommend_all_customers``.

    A pair that the bound leaves out has a similarity below ``threshold``, so it can't enter the list of
    an item with top_n partners at or above it. The other items have all their pairs counted."""
    buyers = item_buyers(purchased)
    near = materialize(pruned_pairs(purchased, threshold).where(F.col("sim") >= F.lit(threshold)))
    settled = near.groupBy("seed").agg(F.count(F.lit(1)).alias("_near")).where(F.col("_near") >= top_n)
    others = buyers.join(settled, F.col("stock_code") == F.col("seed"), "left_anti")
    scored = near.join(settled, "seed", "left_semi").unionByName(similar_pairs(purchased, buyers, others))
    return recommend_all_customers(purchased, top_n, rank_neighbours(scored, buyers, top_n))
