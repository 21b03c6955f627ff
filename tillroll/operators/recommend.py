"""Top-N product suggestions by item-to-item cosine similarity.

For a customer every bought item is a seed. A seed's top_n neighbours that the customer has not
bought are candidates; a candidate's score is the sum of its similarity (in units of 1e-12, so
sums are exact) over the seeds listing it. Candidates are ranked by score descending, then by
the smallest proposing seed, then by their neighbour rank under that seed, and ranks 1..top_n
are kept. top_n serves both as neighbours per seed and as result length, and neighbours are cut
before owned items are removed, so a result can be short or empty.

Everything is one plan over a table of targets (customer_id, top_n): one customer, a batch of
requests with their own sizes, or every customer. An item's neighbour list is computed once, at the
largest size that its buyers ask for; a smaller size uses a prefix of the same list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.operators.cleaning import drop_corrupt
from tillroll.operators.similarity import item_neighbours, purchases
from tillroll.operators.skew import hot_keys, salted_join
from tillroll.session import materialize

# A seed bought by more customers than this has its rows spread over several join tasks.
SEED_CHUNK = 200_000


def candidate_scores(
    purchased: DataFrame,
    neighbours: DataFrame,
    targets: DataFrame | int,
    seed_chunk: int = SEED_CHUNK,
) -> DataFrame:
    """(customer_id, top_n, cand, units, score, first_seed, first_rank, n_seeds) for each target
    customer's unowned neighbour items. ``targets`` is a frame of (customer_id, top_n), or one
    top_n for every customer with a purchase.

    The join of the targets' purchases to the neighbour lists is keyed by the seed; a best-selling
    seed is spread over several tasks by the customer's hash. Owned items are removed with an
    anti-join keyed by (customer, item), which spreads even the largest basket."""
    if isinstance(targets, int):
        seeds = purchased.select(
            "customer_id", F.lit(targets).alias("top_n"), F.col("stock_code").alias("seed")
        )
    else:
        seeds = purchased.join(targets, "customer_id").select(
            "customer_id", "top_n", F.col("stock_code").alias("seed")
        )
    seed_counts = seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("rows"))
    hot = hot_keys(seed_counts, "seed", "rows", seed_chunk)
    nb = neighbours.select("seed", "nb_rank", "cand", "sim", "units")
    proposed = salted_join(seeds, nb, ["seed"], hot, spread_by="customer_id").where(
        F.col("nb_rank") <= F.col("top_n")
    )
    owned = purchased.select("customer_id", F.col("stock_code").alias("cand"))
    unowned = proposed.join(owned, ["customer_id", "cand"], "left_anti")
    scored = unowned.groupBy("customer_id", "top_n", "cand").agg(
        F.sum("units").alias("units"),
        F.min(F.struct("seed", "nb_rank")).alias("_first"),
        F.count(F.lit(1)).alias("n_seeds"),
    )
    return scored.select(
        "customer_id",
        "top_n",
        "cand",
        F.col("units").cast("long").alias("units"),
        (F.col("units") / F.lit(1e12)).alias("score"),
        F.col("_first.seed").alias("first_seed"),
        F.col("_first.nb_rank").cast("int").alias("first_rank"),
        F.col("n_seeds").cast("long").alias("n_seeds"),
    )


def rank_candidates(scores: DataFrame) -> DataFrame:
    """Keep ranks 1..top_n per (customer, top_n): (customer_id, top_n, rec_rank, stock_code,
    score). Each customer has at most one row per catalog item here, so the ranking window is
    bounded however many lines the customer has."""
    order = Window.partitionBy("customer_id", "top_n").orderBy(
        F.col("units").desc(), F.col("first_seed"), F.col("first_rank")
    )
    ranked = scores.withColumn("rec_rank", F.row_number().over(order))
    return ranked.where(F.col("rec_rank") <= F.col("top_n")).select(
        "customer_id",
        "top_n",
        F.col("rec_rank").cast("int").alias("rec_rank"),
        F.col("cand").alias("stock_code"),
        "score",
    )


def recommend_targets(
    purchased: DataFrame,
    targets: DataFrame | int,
    max_top_n: int,
    neighbours: DataFrame | None = None,
) -> DataFrame:
    """Recommendations for a table of (customer_id, top_n) targets with top_n >= 0 (or one top_n
    for every customer); targets without purchases give no rows. ``max_top_n`` bounds the
    neighbour lists; pass precomputed ``neighbours`` of at least that size to skip the
    similarity work."""
    if neighbours is None and isinstance(targets, int):
        neighbours = item_neighbours(purchased, max_top_n)
    if neighbours is None:
        # Each seed's list is as long as the largest request of its buyers.
        seeds = purchased.join(targets, "customer_id").groupBy("stock_code").agg(F.max("top_n").alias("top_n"))
        neighbours = item_neighbours(purchased, max_top_n, seeds=seeds)
    return rank_candidates(candidate_scores(purchased, neighbours, targets))


def recommend_all_customers(
    purchased: DataFrame, top_n: int = 5, neighbours: DataFrame | None = None
) -> DataFrame:
    """(customer_id, rec_rank, stock_code, score) for every customer with a purchase."""
    if top_n < 0:
        raise ValueError(f"top_n must be 0 or more, got {top_n}")
    if neighbours is None:
        neighbours = item_neighbours(purchased, top_n)
    recs = recommend_targets(purchased, top_n, top_n, neighbours)
    return recs.select("customer_id", "rec_rank", "stock_code", "score")


def explain_recommendations(purchased: DataFrame, product: DataFrame, top_n: int = 5) -> DataFrame:
    """Why each customer gets each recommendation: one row per bought item (because_of) that has it among
    its top_n neighbours, strongest first. The sims of a recommendation add up to its score.

    A recommendation meets at most the items of its customer, so the joins grow with the purchases."""
    neighbours = materialize(item_neighbours(purchased, top_n))
    recs = recommend_all_customers(purchased, top_n, neighbours).drop("score")
    bought = purchased.select("customer_id", F.col("stock_code").alias("because_of"))
    links = neighbours.select(F.col("seed").alias("because_of"), F.col("cand").alias("stock_code"), "units")
    reasons = recs.join(bought, "customer_id").join(links, ["because_of", "stock_code"])
    strongest = Window.partitionBy("customer_id", "rec_rank").orderBy(F.col("units").desc(), "because_of")
    names = product.select("stock_code", "description")
    because = product.select(
        F.col("stock_code").alias("because_of"), F.col("description").alias("because_description")
    )
    ranked = reasons.withColumn("reason_rank", F.row_number().over(strongest))
    return ranked.join(names, "stock_code", "left").join(because, "because_of", "left").select(
        "customer_id",
        "rec_rank",
        "stock_code",
        "description",
        F.col("reason_rank").cast("int").alias("reason_rank"),
        "because_of",
        "because_description",
        (F.col("units") / F.lit(1e12)).alias("sim"),
    )


def recommend_walk_ins(raw: DataFrame, purchased: DataFrame, top_n: int = 5) -> DataFrame:
    """(invoice_no, rec_rank, stock_code, score) for invoices of the raw feed without any customer, each
    treated as the purchases of one. The neighbours come from ``purchased`` alone, so an item that
    nobody bought there leads to nothing."""
    walk_ins = raw.groupBy("invoice_no").agg(F.count("customer_id").alias("_named")).where("_named = 0")
    baskets = drop_corrupt(raw).join(walk_ins, "invoice_no", "left_semi")
    baskets = materialize(baskets.select(F.col("invoice_no").alias("customer_id"), "stock_code").distinct())
    neighbours = item_neighbours(purchased, top_n, seeds=baskets.select("stock_code"))
    return recommend_all_customers(baskets, top_n, neighbours).withColumnRenamed("customer_id", "invoice_no")


def customer_basket(purchased: DataFrame, customer_id: int) -> DataFrame:
    """(item_pos, stock_code): the customer's distinct items in code order. Raises when the
    customer has no purchase. The basket holds at most one row per catalog item."""
    basket = purchased.where(F.col("customer_id") == F.lit(customer_id))
    if basket.isEmpty():
        raise LookupError(f"customer {customer_id} has no purchases")
    order = Window.partitionBy("customer_id").orderBy("stock_code")
    return basket.select(
        F.row_number().over(order).cast("int").alias("item_pos"), "stock_code"
    )


def recommend_customer(purchased: DataFrame, customer_id: int, top_n: int = 5) -> DataFrame:
    """The top_n suggestions for one customer: (customer_id, rec_rank, stock_code, score).

    Raises for a negative top_n or a customer without purchases (even one listed as a customer).
    Only the customer's own items are used as seeds, so the pair work is restricted to them
    while buyer counts stay global."""
    if top_n < 0:
        raise ValueError(f"top_n must be 0 or more, got {top_n}")
    if purchased.where(F.col("customer_id") == F.lit(customer_id)).isEmpty():
        raise LookupError(f"customer {customer_id} has no purchases")
    spark = purchased.sparkSession
    targets = spark.createDataFrame([(customer_id, top_n)], "customer_id bigint, top_n int")
    if top_n == 0:
        return spark.createDataFrame(
            [], "customer_id bigint, rec_rank int, stock_code string, score double"
        )
    recs = recommend_targets(purchased, targets, top_n)
    return recs.select("customer_id", "rec_rank", "stock_code", "score")


def describe_items(recs: DataFrame, product: DataFrame) -> DataFrame:
    """Attach the stored description to recommendation rows; the rank travels with the row.
    A code missing from the product table gets a null description."""
    names = product.select("stock_code", "description")
    return recs.join(names, "stock_code", "left").select(
        "customer_id", "rec_rank", "stock_code", "description"
    )


def recommendation_report(
    purchased: DataFrame, product: DataFrame, customer_id: int, top_n: int = 5
) -> DataFrame:
    """For one customer: the items bought (kind purchased, in code order) and then the items
    recommended (kind recommended, in rank order), each with its stored description."""
    bought = customer_basket(purchased, customer_id).select(
        F.lit(customer_id).cast("long").alias("customer_id"),
        F.lit("purchased").alias("kind"),
        "item_pos",
        "stock_code",
    )
    recommended = recommend_customer(purchased, customer_id, top_n).select(
        "customer_id",
        F.lit("recommended").alias("kind"),
        F.col("rec_rank").alias("item_pos"),
        "stock_code",
    )
    names = product.select("stock_code", "description")
    return (
        bought.unionByName(recommended)
        .join(names, "stock_code", "left")
        .select("customer_id", "kind", "item_pos", "stock_code", "description")
    )


def unknown_customers(requests: DataFrame, customers: DataFrame, purchased: DataFrame) -> DataFrame:
    """(customer_id, requests, listed) for each distinct requested customer without a purchase;
    listed tells whether the customer table has it."""
    asked = (
        requests.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    buyers = purchased.select("customer_id").distinct()
    unknown = asked.join(buyers, "customer_id", "left_anti")
    listed = customers.select("customer_id").distinct().withColumn("listed", F.lit(True))
    return unknown.join(listed, "customer_id", "left").select(
        "customer_id",
        F.col("requests").cast("long").alias("requests"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
    )


def recommend_requests(
    requests: DataFrame, purchased: DataFrame, neighbours: DataFrame | None = None, largest: int | None = None
) -> DataFrame:
    """Answer a table of requests (request_id, customer_id, top_n) in one plan.

    A valid request gets the rows its customer would get at its own top_n, with error null.
    Others get one row with error null_customer, unknown_customer or bad_top_n (tested in that
    order) and null result columns. Requests sharing (customer, top_n) share one computation.

    With stored ``neighbours`` of up to ``largest`` per item no similarity is computed, ``purchased``
    needs only the requested customers, and a larger top_n is the error model_too_small."""
    buyers = purchased.select("customer_id").distinct().withColumn("_buys", F.lit(True))
    checked = requests.join(buyers, "customer_id", "left").withColumn(
        "error",
        F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
        .when(F.col("_buys").isNull(), F.lit("unknown_customer"))
        .when(F.col("top_n") < 0, F.lit("bad_top_n"))
        .when(F.col("top_n") > F.lit(largest).cast("int"), F.lit("model_too_small")),
    )
    valid = checked.where(F.col("error").isNull() & (F.col("top_n") > 0))
    targets = valid.select("customer_id", "top_n").distinct()
    max_row = targets.agg(F.max("top_n").alias("m")).collect()[0]
    max_top_n = int(max_row["m"] or 0)
    answered_cols = ["request_id", "customer_id", "rec_rank", "stock_code", "score", "error"]
    if max_top_n > 0:
        recs = recommend_targets(purchased, targets, max_top_n, neighbours)
        answered = valid.select("request_id", "customer_id", "top_n").join(
            recs, ["customer_id", "top_n"]
        ).select(*answered_cols[:-1], F.lit(None).cast("string").alias("error"))
    else:
        answered = purchased.sparkSession.createDataFrame(
            [],
            "request_id bigint, customer_id bigint, rec_rank int, stock_code string, "
            "score double, error string",
        )
    failed = checked.where(F.col("error").isNotNull()).select(
        "request_id",
        "customer_id",
        F.lit(None).cast("int").alias("rec_rank"),
        F.lit(None).cast("string").alias("stock_code"),
        F.lit(None).cast("double").alias("score"),
        "error",
    )
    return answered.unionByName(failed)


def similar_items(purchased: DataFrame, product: DataFrame, top_n: int = 10) -> DataFrame:
    """Customers who bought this also bought: (seed, nb_rank, cand, sim, co, cand_description)."""
    nb = item_neighbours(purchased, top_n)
    names = product.select(F.col("stock_code").alias("cand"), F.col("description").alias("cand_description"))
    return nb.join(names, "cand", "left").select(
        "seed", "nb_rank", "cand", "sim", "co", "cand_description"
    )


def holdout_hit_rate(
    invoice: DataFrame, lines: DataFrame, cutoff: str = "2025-02-01 00:00:00", top_n: int = 5
) -> DataFrame:
    """Offline quality check: recommend from purchases on invoices dated before ``cutoff`` and
    count customers whose later purchases of items new to them include a recommended item.

    One row: evaluated, hits, hit_rate (null when none is evaluated), recommended (rows of
    evaluated customers) and relevant (those rows naming one of the customer's new items)."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    time_col = "invoice_date" if "invoice_date" in invoice.columns else "invoice_ts"
    # Training purchases feed the pair counts, the seeds, the owned items and the evaluation,
    # so they are computed once.
    train = materialize(purchases(invoice.where(F.col(time_col) < cut), lines))
    test = purchases(invoice.where(~(F.col(time_col) < cut)), lines)
    new_items = test.join(train, ["customer_id", "stock_code"], "left_anti").join(
        train.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    evaluated = new_items.select("customer_id").distinct()
    recs = recommend_all_customers(train, top_n).join(evaluated, "customer_id", "left_semi")
    relevant = recs.join(new_items, ["customer_id", "stock_code"], "left_semi")
    per_customer = relevant.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rel"))
    counts = {
        "evaluated": evaluated.agg(F.count(F.lit(1)).alias("evaluated")),
        "hits": per_customer.agg(F.count(F.lit(1)).alias("hits")),
        "recommended": recs.agg(F.count(F.lit(1)).alias("recommended")),
        "relevant": relevant.agg(F.count(F.lit(1)).alias("relevant")),
    }
    stacked = counts["evaluated"]
    for name in ("hits", "recommended", "relevant"):
        stacked = stacked.unionByName(counts[name], allowMissingColumns=True)
    out = stacked.agg(*[F.max(c).cast("long").alias(c) for c in counts])
    return out.select(
        "evaluated",
        "hits",
        F.when(F.col("evaluated") > 0, F.col("hits") / F.col("evaluated")).alias("hit_rate"),
        "recommended",
        "relevant",
    )
