"""The recommender's stored model, and serving from it without computing similarities again.

A model is three tables published together: ``purchases``, ``neighbours`` (each item's most similar
items) and ``size`` (how many neighbours each item has). The first two are stored in folders by a
hash of their key, the customer and the item. One customer's request opens a single folder of
purchases and those folders of neighbours that hold the customer's items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators import recommend
from tillroll.operators.similarity import item_neighbours
from tillroll.sources.versioned import VersionedTables

# Folders per table. A larger customer base wants more of them.
FOLDERS = 16


def _folder(key: Column, folders: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(folders)).cast("int")


def store_model(purchased: DataFrame, top_n: int, store: VersionedTables, folders: int = FOLDERS) -> None:
    """Publish a model of the distinct purchases (customer_id, stock_code) with ``top_n`` neighbours for
    each item, in place of any earlier one."""
    if top_n < 0:
        raise ValueError(f"top_n must be 0 or more, got {top_n}")
    size = purchased.sparkSession.createDataFrame([(top_n, folders)], "top_n int, folders int")
    tables = {
        "purchases": purchased.withColumn("folder", _folder(F.col("customer_id"), folders)),
        "neighbours": item_neighbours(purchased, top_n).withColumn("folder", _folder(F.col("seed"), folders)),
    }
    # Rows of one folder are written together, so that it holds one file.
    tables = {name: table.repartition("folder") for name, table in tables.items()}
    store.publish({**tables, "size": size}, mode="replace", split_by="folder")


class StoredModel:
    """The newest model in a store."""

    def __init__(self, store: VersionedTables):
        self.store = store
        self.top_n, self.folders = store.read("size").first()

    def _holding(self, table: str, column: str, keys: DataFrame) -> DataFrame:
        """The rows of a table in the folders that hold ``keys``, one column of that name. At most one
        number for each folder reaches the driver."""
        wanted = keys.select(_folder(F.col(column), self.folders).alias("folder")).distinct().collect()
        found = self.store.read(table).where(F.col("folder").isin([row.folder for row in wanted]))
        return found.drop("folder")

    def recommend_all_customers(self, top_n: int) -> DataFrame:
        """(customer_id, rec_rank, stock_code, score) for every customer with a purchase. A ``top_n`` above
        the model's fails, as its lists would be too short."""
        self._check(top_n)
        purchased, neighbours = (self.store.read(t).drop("folder") for t in ("purchases", "neighbours"))
        return recommend.recommend_all_customers(purchased, top_n, neighbours)

    def answer_requests(self, requests: DataFrame) -> DataFrame:
        """Answer a table of requests (request_id, customer_id, top_n), as ``recommend_requests`` does. A
        top_n above the model's gets the error model_too_small."""
        asked = requests.select("customer_id").where("customer_id is not null").distinct()
        purchased = self._holding("purchases", "customer_id", asked).join(asked, "customer_id", "left_semi")
        seeds = purchased.select(F.col("stock_code").alias("seed"))
        neighbours = self._holding("neighbours", "seed", seeds)
        return recommend.recommend_requests(requests, purchased, neighbours, self.top_n)

    def recommend_customer(self, customer_id: int | None, top_n: int) -> DataFrame:
        """(customer_id, rec_rank, stock_code, score) for one customer. What is an error in a table of
        requests fails here."""
        if customer_id is None:
            raise ValueError("null_customer: no customer was given")
        spark = self.store.spark
        request = spark.createDataFrame([(0, customer_id, top_n)], "request_id long, customer_id long, top_n int")
        if self._holding("purchases", "customer_id", request).where(F.col("customer_id") == customer_id).isEmpty():
            raise LookupError(f"unknown_customer: customer {customer_id} has no stored purchases")
        self._check(top_n)
        return self.answer_requests(request).select("customer_id", "rec_rank", "stock_code", "score")

    def _check(self, top_n: int) -> None:
        if top_n < 0:
            raise ValueError(f"bad_top_n: top_n must be 0 or more, got {top_n}")
        if top_n > self.top_n:
            raise ValueError(f"model_too_small: the model holds {self.top_n} neighbours per item, not {top_n}")
