"""Recommendation jobs over the loaded shop tables.

Each job takes a session and the folder holding the input tables, and returns a DataFrame.
Purchases are the distinct (customer, item) pairs of shop_invoice joined to shop_invoice_line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import approximate as approx
from tillroll.operators import recommend as rec
from tillroll.operators import similarity as sim
from tillroll.operators.stored_model import StoredModel, store_model
from tillroll.sources.tables import read_raw_lines, read_table
from tillroll.sources.versioned import VersionedTables
from tillroll.session import materialize, new_work_dir

DEFAULT_TOP_N = 5


def shop_purchases(spark: SparkSession, tables_dir: str, keep: bool = False) -> DataFrame:
    """Distinct (customer_id, stock_code) purchases of the shop tables. With ``keep`` they are
    computed once and checkpointed, for jobs that read them in many branches (pair counting,
    buyer counts, seeds, owned items)."""
    purchased = sim.purchases(
        read_table(spark, tables_dir, "shop_invoice"), read_table(spark, tables_dir, "shop_invoice_line")
    )
    return materialize(purchased) if keep else purchased


def interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoice lines with their invoice's customer and a purchase flag."""
    return sim.interactions(
        read_table(spark, tables_dir, "shop_invoice"), read_table(spark, tables_dir, "shop_invoice_line")
    )


def user_item_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The binary customers-by-items matrix in long form."""
    return shop_purchases(spark, tables_dir)


def user_item_wide(spark: SparkSession, tables_dir: str, items: list[str] | None = None) -> DataFrame:
    """The binary matrix pivoted wide over chosen items (default: the 20 most-bought items)."""
    purchased = shop_purchases(spark, tables_dir)
    return sim.user_item_wide(purchased, items or sim.top_items(purchased, 20))


def item_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each item's sorted buyer list and its length."""
    return sim.item_vectors(shop_purchases(spark, tables_dir))


def duplicate_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose exact set of bought items another customer also has."""
    return sim.duplicate_baskets(shop_purchases(spark, tables_dir))


def item_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-buyer counts of every co-bought ordered item pair."""
    return sim.item_cooccurrence(shop_purchases(spark, tables_dir, keep=True))


def item_similarity(spark: SparkSession, tables_dir: str, with_diagonal: bool = False) -> DataFrame:
    """Cosine similarity of every co-bought ordered item pair."""
    return sim.item_similarity(shop_purchases(spark, tables_dir, keep=True), with_diagonal)


def item_neighbours(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each item's top_n most similar other items, padded with zero-similarity items."""
    return sim.item_neighbours(shop_purchases(spark, tables_dir, keep=True), top_n).select(
        "seed", "nb_rank", "cand", "sim"
    )


def candidate_scores(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Every customer's unowned neighbour items with summed similarity."""
    purchased = shop_purchases(spark, tables_dir, keep=True)
    neighbours = sim.item_neighbours(purchased, top_n)
    scores = rec.candidate_scores(purchased, neighbours, top_n)
    return scores.select("customer_id", "cand", "score", "first_seed", "first_rank", "n_seeds")


def recommend_all_customers(
    spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Top-N suggestions for every customer with a purchase."""
    return rec.recommend_all_customers(shop_purchases(spark, tables_dir, keep=True), top_n)


def recommend_customer(
    spark: SparkSession, tables_dir: str, customer_id: int | None = None, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Top-N suggestions for one customer (default: the customer with the smallest id)."""
    purchased = shop_purchases(spark, tables_dir, keep=True)
    if customer_id is None:
        customer_id = first_customer(purchased)
    return rec.recommend_customer(purchased, customer_id, top_n)


def first_customer(purchased: DataFrame) -> int:
    row = purchased.agg(F.min("customer_id").alias("c")).collect()[0]
    if row["c"] is None:
        raise LookupError("no customer has a purchase")
    return int(row["c"])


def customer_basket(spark: SparkSession, tables_dir: str, customer_id: int | None = None) -> DataFrame:
    """One customer's distinct items in code order (default: the smallest customer id)."""
    purchased = shop_purchases(spark, tables_dir)
    if customer_id is None:
        customer_id = first_customer(purchased)
    return rec.customer_basket(purchased, customer_id)


def recommendation_report(
    spark: SparkSession, tables_dir: str, customer_id: int | None = None, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """One customer's bought items, then recommended items, with stored descriptions."""
    purchased = shop_purchases(spark, tables_dir, keep=True)
    if customer_id is None:
        customer_id = first_customer(purchased)
    return rec.recommendation_report(
        purchased, read_table(spark, tables_dir, "shop_product"), customer_id, top_n
    )


def describe_items(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """All customers' recommendations with the stored description of each item."""
    recs = recommend_all_customers(spark, tables_dir, top_n)
    return rec.describe_items(recs, read_table(spark, tables_dir, "shop_product"))


def explain_recommendations(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """All customers' recommendations with the bought items that led to each."""
    purchased = shop_purchases(spark, tables_dir, keep=True)
    return rec.explain_recommendations(purchased, read_table(spark, tables_dir, "shop_product"), top_n)


def recommend_walk_ins(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Suggestions for the sales of the raw feed that name no customer, from the items sold together."""
    purchased = shop_purchases(spark, tables_dir, keep=True)
    return rec.recommend_walk_ins(read_raw_lines(spark, tables_dir), purchased, top_n)


def unknown_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested customers that cannot be served, and whether they are listed."""
    return rec.unknown_customers(
        read_table(spark, tables_dir, "rec_requests"),
        read_table(spark, tables_dir, "shop_customer"),
        shop_purchases(spark, tables_dir),
    )


def recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recommendation request answered in one run, bad requests marked."""
    return rec.recommend_requests(
        read_table(spark, tables_dir, "rec_requests"), shop_purchases(spark, tables_dir, keep=True)
    )


def similar_items(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """Each item's nearest items with shared-buyer counts and descriptions."""
    return rec.similar_items(
        shop_purchases(spark, tables_dir, keep=True), read_table(spark, tables_dir, "shop_product"), top_n
    )


def holdout_hit_rate(
    spark: SparkSession,
    tables_dir: str,
    cutoff: str = "2025-02-01 00:00:00",
    top_n: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Hit rate of recommendations built before a cutoff against later new purchases."""
    return rec.holdout_hit_rate(
        read_table(spark, tables_dir, "shop_invoice"),
        read_table(spark, tables_dir, "shop_invoice_line"),
        cutoff,
        top_n,
    )


def build_recommender_model(
    spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N, model_dir: str | None = None
) -> DataFrame:
    """Store the distinct purchases, each item's top_n neighbours and that size as one published
    version, so later runs recommend without redoing the similarity work. Returns the neighbour
    table as stored."""
    model_dir = model_dir or new_work_dir(spark, "recommender-model")
    store_model(shop_purchases(spark, tables_dir, keep=True), top_n, VersionedTables(spark, model_dir))
    return VersionedTables(spark, model_dir).read("neighbours").select("seed", "nb_rank", "cand", "sim")


def recommend_from_model_job(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Build and store the model tables from the shop tables, then recommend for every customer
    from the stored tables alone, as a scheduled refresh followed by serving would."""
    model_dir = new_work_dir(spark, "recommender-model")
    build_recommender_model(spark, tables_dir, top_n, model_dir)
    return recommend_from_model(spark, model_dir, top_n)


def recommend_from_model(spark: SparkSession, model_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Recommendations for every customer read from a stored model of at least top_n
    neighbours per item; equal to recommend_all_customers at the same top_n."""
    return StoredModel(VersionedTables(spark, model_dir)).recommend_all_customers(top_n)


def serve_requests_from_model(spark: SparkSession, tables_dir: str, model_top_n: int = 20) -> DataFrame:
    """Store a model of the shop's purchases, then answer the request table from it alone."""
    model_dir = new_work_dir(spark, "recommender-model")
    build_recommender_model(spark, tables_dir, model_top_n, model_dir)
    model = StoredModel(VersionedTables(spark, model_dir))
    return model.answer_requests(read_table(spark, tables_dir, "rec_requests"))


def linked_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(customer_id, stock_code) per invoice line, repeats kept, as buyers are counted from."""
    lines = read_table(spark, tables_dir, "shop_invoice_line").select("invoice_no", "stock_code")
    invoices = read_table(spark, tables_dir, "shop_invoice").select("invoice_no", "customer_id")
    return lines.join(invoices, "invoice_no").select("customer_id", "stock_code")


def approx_item_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct buyers per item, from mergeable bitmaps."""
    return approx.approx_item_buyers(linked_lines(spark, tables_dir))


def approx_top_items(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k items with the most buyers."""
    return approx.approx_top_items(linked_lines(spark, tables_dir), k)


def approx_item_similarity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """Item pairs with cosine similarity of at least the threshold, skipping pairs that cannot
    reach it."""
    return approx.approx_item_similarity(shop_purchases(spark, tables_dir, keep=True), threshold)


def approx_recommendations(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top-N suggestions for every customer from neighbour lists over pruned pairs."""
    return approx.approx_recommendations(shop_purchases(spark, tables_dir, keep=True), top_n)
