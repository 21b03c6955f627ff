"""What a change of the purchases does to customers' recommendations.

A customer's list depends on what the customer bought and on the neighbour lists of those items, and
on nothing else. Customers for whom neither changed keep their list, so they are not scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.recommend import recommend_targets
from tillroll.operators.similarity import item_neighbours
from tillroll.session import materialize


def _rows_in_one(a: DataFrame, b: DataFrame, columns: list[str]) -> DataFrame:
    """The rows that only one of two tables without repeats holds."""
    sides = a.select(*columns, F.lit(1).alias("_side")).unionByName(b.select(*columns, F.lit(-1).alias("_side")))
    return sides.groupBy(*columns).agg(F.sum("_side").alias("_side")).where("_side <> 0").drop("_side")


def affected_customers(
    before: DataFrame, after: DataFrame, lists_before: DataFrame, lists_after: DataFrame
) -> DataFrame:
    """The customers (customer_id) whose recommendations can differ: those whose purchases changed, and
    those who bought an item whose neighbour list changed."""
    changed_baskets = _rows_in_one(before, after, ["customer_id", "stock_code"]).select("customer_id")
    changed_lists = _rows_in_one(lists_before, lists_after, ["seed", "nb_rank", "cand", "units"])
    seeds = changed_lists.select(F.col("seed").alias("stock_code")).distinct()
    buyers = after.join(seeds, "stock_code", "left_semi").select("customer_id")
    return changed_baskets.unionByName(buyers).distinct()


def recommendation_changes(before: DataFrame, after: DataFrame, top_n: int) -> DataFrame:
    """The differences between the recommendations made from the purchases ``before`` and ``after``, both
    distinct (customer_id, stock_code): one row per customer and item whose rank changed.

    ``change`` is added, dropped or moved; ``old_rank`` and ``new_rank`` are null where the item isn't
    in the list; ``bought`` tells whether the customer has bought the item by now."""
    lists_before = materialize(item_neighbours(before, top_n))
    lists_after = materialize(item_neighbours(after, top_n))
    affected = affected_customers(before, after, lists_before, lists_after)
    targets = materialize(affected.withColumn("top_n", F.lit(top_n)))

    def ranks(purchased: DataFrame, lists: DataFrame, name: str) -> DataFrame:
        found = recommend_targets(purchased, targets, top_n, lists)
        return found.select("customer_id", "stock_code", F.col("rec_rank").alias(name))

    both = ranks(before, lists_before, "old_rank").join(
        ranks(after, lists_after, "new_rank"), ["customer_id", "stock_code"], "full"
    )
    change = F.when(F.col("old_rank").isNull(), "added").when(F.col("new_rank").isNull(), "dropped")
    owned = after.select("customer_id", "stock_code", F.lit(True).alias("_owned"))
    return (
        both.where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
        .join(owned, ["customer_id", "stock_code"], "left")
        .select(
            "customer_id",
            "stock_code",
            change.otherwise("moved").alias("change"),
            "old_rank",
            "new_rank",
            F.coalesce("_owned", F.lit(False)).alias("bought"),
        )
    )
