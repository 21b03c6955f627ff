"""Item-to-item cosine similarity over binary purchases, kept sparse.

A customer either bought an item or not: quantities are ignored and returns count as purchases.
With n(i) the distinct buyers of item i and co(i, j) the buyers of both,

    sim(i, j) = sqrt(co * co / (n(i) * n(j)))

which is the cosine of the two binary buyer vectors, written so that equal ratios give equal
doubles. Only pairs with a shared buyer are materialised; a missing pair means 0.

The cost centre is the pair count: every customer contributes basket_size^2 / 2 pairs. Pairs are
generated by a self-join of purchases on the customer and counted with a map-side partial
aggregation, so the shuffle carries one row per pair per task rather than per customer. Each pair is
counted in one order and mirrored afterwards; the items' buyer counts travel with it.
Customers with very large baskets are split over several tasks (see ``skew``).

Neighbour lists need only each item's best pairs, so ``item_neighbours`` never shuffles pairs. Items are dealt
into a few blocks; for every two blocks one task gets the baskets' parts in them, as lists of small numbers, and
counts and ranks the partners in place (see ``partner_counts``). The few widest baskets, such as a wholesale account's, would still add the square of the catalog; what they share
is read off the items instead (see ``_shared_by_widest``).
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.functions import score_units
from tillroll.operators.partner_counts import partner_counter
from tillroll.operators.skew import hot_keys, salted_join
from tillroll.session import materialize

# A customer whose basket holds more items than this has its pair generation split so that one
# task builds at most about BASKET_CHUNK * basket_size pairs.
BASKET_CHUNK = 2000

# So many of the customers above BASKET_CHUNK, those with the widest baskets, are kept out of the pair counting
# for neighbour lists. Each is one bit of an item's ``widest``.
WIDEST = 6

# Partners that one task counts for neighbour lists, in some 15 seconds.
PARTNERS_PER_TASK = 1_000_000_000


def interactions(invoice: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per invoice line whose invoice exists: (invoice_no, customer_id, stock_code,
    quantity, purchased = 1). An inner equi-join on invoice_no; invoices hold at most a few
    hundred lines, so no key is hot."""
    return lines.select("invoice_no", "stock_code", "quantity").join(
        invoice.select("invoice_no", "customer_id"), "invoice_no"
    ).select(
        "invoice_no",
        "customer_id",
        "stock_code",
        "quantity",
        F.lit(1).alias("purchased"),
    )


def purchases(invoice: DataFrame, lines: DataFrame) -> DataFrame:
    """The binary customers-by-items matrix in long form: distinct (customer_id, stock_code) pairs
    linked by an invoice line. Lines without a customer or a code cannot be linked and are
    skipped. The distinct is combined map-side before its shuffle."""
    linked = lines.select("invoice_no", "stock_code").join(
        invoice.select("invoice_no", "customer_id"), "invoice_no"
    )
    return (
        linked.where(F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull())
        .select("customer_id", "stock_code")
        .distinct()
    )


def item_buyers(purchased: DataFrame) -> DataFrame:
    """(stock_code, n): distinct buyers per item. ``purchased`` is already distinct."""
    return purchased.groupBy("stock_code").agg(F.count(F.lit(1)).alias("n"))


def item_vectors(purchased: DataFrame) -> DataFrame:
    """One buyer vector per item: the ascending list of its distinct customers and its length.

    The list of a best seller grows with the customer base; the similarity jobs never build
    these lists and use only the counts."""
    return purchased.groupBy("stock_code").agg(
        F.sort_array(F.collect_list("customer_id")).alias("buyers"),
        F.count(F.lit(1)).alias("n_buyers"),
    )


def basket_prints(purchased: DataFrame) -> DataFrame:
    """Each customer's basket as three numbers that don't depend on the order of its items: their count
    and two sums of hashes, one of them bit by bit."""
    low_bits = F.xxhash64("stock_code", F.lit(1)).bitwiseAND(F.lit(2**32 - 1))
    return purchased.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64("stock_code")).alias("_xor"),
        F.sum(low_bits).alias("_sum"),
    )


def duplicate_baskets(purchased: DataFrame) -> DataFrame:
    """One row: customers with a basket, distinct_baskets, and duplicate_baskets (customers whose
    exact set of codes another customer also has; three equal baskets count 2).

    Baskets are compared by their prints, and equal prints are confirmed item by item: every item of
    such a group must be in all of its baskets. Only groups that fail this are compared as lists."""
    of = ["_n", "_xor", "_sum"]
    prints = basket_prints(purchased)
    groups = prints.groupBy(*of).agg(F.count(F.lit(1)).alias("holders"))
    members = prints.join(groups.where("holders > 1"), of)
    held = purchased.join(members, "customer_id").groupBy(*of, "holders", "stock_code").agg(F.count(F.lit(1)).alias("held"))
    mixed = held.where("held < holders").select(*of).distinct()
    unequal = purchased.join(members.join(mixed, of, "left_semi"), "customer_id", "left_semi")
    lists = unequal.groupBy("customer_id").agg(F.sort_array(F.collect_list("stock_code")).alias("basket"))
    per_basket = groups.join(mixed, of, "left_anti").select("holders").unionByName(
        lists.groupBy("basket").agg(F.count(F.lit(1)).alias("holders")).select("holders")
    )
    return per_basket.agg(
        F.coalesce(F.sum("holders"), F.lit(0)).cast("long").alias("customers"),
        F.count(F.lit(1)).alias("distinct_baskets"),
    ).select(
        "customers",
        "distinct_baskets",
        (F.col("customers") - F.col("distinct_baskets")).alias("duplicate_baskets"),
    )


def item_cooccurrence(
    purchased: DataFrame,
    seeds: DataFrame | None = None,
    basket_chunk: int = BASKET_CHUNK,
) -> DataFrame:
    """(seed, cand, co) for every ordered pair of different items with a shared buyer. A column ``n`` of
    the purchases comes along as n_seed and n_cand.

    ``seeds`` (a frame with a stock_code column) restricts the left side, for example to the
    items of the customers being served; co is still counted over all buyers. Without it, each pair
    is counted once, with the smaller code as its seed, and returned in both orders."""
    carried = ["n"] if "n" in purchased.columns else []

    def side(name: str) -> DataFrame:
        return purchased.select(
            "customer_id", F.col("stock_code").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in carried]
        )

    left = side("seed")
    if seeds is not None:
        left = left.join(seeds.select(F.col("stock_code").alias("seed")).distinct(), "seed", "left_semi")
    basket_sizes = purchased.groupBy("customer_id").agg(F.count(F.lit(1)).alias("basket"))
    hot = hot_keys(basket_sizes, "customer_id", "basket", basket_chunk)
    pairs = salted_join(left, side("cand"), ["customer_id"], hot, spread_by="seed")
    wanted = F.col("seed") < F.col("cand") if seeds is None else F.col("seed") != F.col("cand")
    keys = ["seed", "cand", *[f"{c}_{name}" for c in carried for name in ("seed", "cand")]]
    counted = pairs.where(wanted).groupBy(*keys).agg(F.count(F.lit(1)).alias("co"))
    if seeds is not None:
        return counted

    def order(seed: str, cand: str) -> Column:
        ends = [F.col(seed).alias("seed"), F.col(cand).alias("cand")]
        counts = [F.col(f"{c}_{of}").alias(f"{c}_{name}") for c in carried for of, name in ((seed, "seed"), (cand, "cand"))]
        return F.struct(*ends, *counts, "co")

    return counted.select(F.inline(F.array(order("seed", "cand"), order("cand", "seed"))))


def with_cosine(pairs: DataFrame) -> DataFrame:
    """Add sim to pairs with co, n_seed and n_cand."""
    sim = F.sqrt(
        (F.col("co") * F.col("co")).cast("double")
        / (F.col("n_seed") * F.col("n_cand")).cast("double")
    )
    return pairs.withColumn("sim", sim)


def cosine(co_pairs: DataFrame, buyers: DataFrame) -> DataFrame:
    """Attach n(seed), n(cand) and sim to (seed, cand, co) pairs that were counted without them. Each
    seed has at most one row per catalog item, so these joins carry no hot key."""
    n_seed = buyers.select(F.col("stock_code").alias("seed"), F.col("n").alias("n_seed"))
    n_cand = buyers.select(F.col("stock_code").alias("cand"), F.col("n").alias("n_cand"))
    return with_cosine(co_pairs.join(n_seed, "seed").join(n_cand, "cand"))


def similar_pairs(
    purchased: DataFrame, buyers: DataFrame, seeds: DataFrame | None = None, basket_chunk: int = BASKET_CHUNK
) -> DataFrame:
    """(seed, cand, n_seed, n_cand, co, sim) for every ordered pair with a shared buyer. The buyer counts
    join the purchases, which are far fewer than the pairs."""
    return with_cosine(item_cooccurrence(purchased.join(buyers, "stock_code"), seeds, basket_chunk))


def item_similarity(
    purchased: DataFrame, with_diagonal: bool = False, basket_chunk: int = BASKET_CHUNK
) -> DataFrame:
    """(seed, cand, sim) for every ordered pair of different items with co > 0. With
    ``with_diagonal`` each bought item also gets (i, i, 1.0)."""
    buyers = item_buyers(purchased)
    sims = similar_pairs(purchased, buyers, basket_chunk=basket_chunk).select("seed", "cand", "sim")
    if with_diagonal:
        diagonal = buyers.select(
            F.col("stock_code").alias("seed"), F.col("stock_code").alias("cand"), F.lit(1.0).alias("sim")
        )
        sims = sims.unionByName(diagonal)
    return sims


def smallest_codes(buyers: DataFrame, count: int) -> list[str]:
    """The ``count`` smallest item codes in byte order. Bounded by ``count``; used to pad items
    that have fewer co-bought partners than neighbour slots."""
    if count <= 0:
        return []
    rows = buyers.select("stock_code").orderBy("stock_code").limit(count).collect()
    return [r["stock_code"] for r in rows]


def item_neighbours(
    purchased: DataFrame,
    top_n: int,
    seeds: DataFrame | None = None,
    basket_chunk: int = BASKET_CHUNK,
) -> DataFrame:
    """Each bought item's top_n other items: (seed, nb_rank, cand, sim, co, units).

    Other items are ranked by sim descending, then by code ascending in byte order, items without
    a shared buyer counting as sim 0. An item with fewer than top_n partners is therefore padded
    with zero-similarity items of smallest code: a seed with d partners rules out at most d + 1
    codes, so the top_n + 1 smallest codes always supply enough padding, and the padding needs no
    join against the whole catalog. The ranking of a seed's list does not depend on top_n, so
    the list for a smaller size is a prefix of this one. ``units`` is sim in units of 1e-12.

    ``seeds`` (stock_code) restricts the items that get a list; its column ``top_n``, if there is one,
    gives each its own size, up to ``top_n``.
    """
    sizes = purchased.groupBy("customer_id").agg(F.count(F.lit(1)).alias("basket")).where(F.col("basket") > basket_chunk)
    widest = [r["customer_id"] for r in sizes.orderBy(F.desc("basket"), "customer_id").limit(WIDEST).collect()]
    items = _numbered_items(purchased, widest, seeds)
    if top_n > 0:
        pairs = _best_partners(purchased.where(~F.col("customer_id").isin(widest)), items, top_n)
        if widest:
            # A pair found both ways has its full count from the first.
            pairs = pairs.unionByName(_shared_by_widest(items, top_n))
            pairs = pairs.groupBy("seed", "cand", "n_seed", "n_cand").agg(F.max("co").alias("co"))
        return rank_neighbours(with_cosine(pairs), items, top_n, seeds)
    return rank_neighbours(items, items, top_n, seeds)


def _numbered_items(purchased: DataFrame, widest: list, seeds: DataFrame | None) -> DataFrame:
    """(stock_code, n, widest, asked, item) for every bought item: its buyers, a bit for each of the ``widest``
    customers among them, whether it needs a list, and a number that rises with the code."""
    bits = [F.when(F.col("customer_id") == c, 2**i).otherwise(0) for i, c in enumerate(widest)]
    items = purchased.groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("n"), F.sum(sum(bits, F.lit(0))).cast("int").alias("widest")
    )
    if seeds is None:
        items = items.withColumn("asked", F.lit(True))
    else:
        asked = seeds.select("stock_code").distinct().withColumn("asked", F.lit(True))
        items = items.join(asked, "stock_code", "left").withColumn("asked", F.coalesce("asked", F.lit(False)))
    placed = materialize(items.orderBy("stock_code").withColumn("_at", F.monotonically_increasing_id()))
    # The id holds the sorted partition in its upper bits and the row's place there in the lower 33.
    partition, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit(2**33 - 1))
    longest = placed.agg(F.max(place)).first()[0] or 0
    return placed.withColumn("item", (partition * (longest + 1) + place).cast("int")).drop("_at")


def _best_partners(purchased: DataFrame, items: DataFrame, top_n: int) -> DataFrame:
    """(seed, cand, n_seed, n_cand, co) for each item asked for and its best partners among those with which it
    shares a buyer of ``purchased``: the top_n of every block of items. ``co`` counts the widest customers too.

    Items are dealt into blocks, and one task counts the pairs between two of them. A purchase is therefore sent
    twice for each block, however large its basket is."""
    bought = purchased.join(items.select("stock_code", "item", "asked"), "stock_code")
    baskets = materialize(
        bought.groupBy("customer_id").agg(
            F.sort_array(F.collect_list("item")).alias("basket"),
            F.collect_list(F.when(F.col("asked"), F.col("item"))).alias("seeds"),
        ).where(F.size("seeds") > 0)
    )
    work = baskets.agg(F.sum(F.size("seeds").cast("long") * F.size("basket"))).first()[0] or 0
    blocks = max(ceil(sqrt(work / PARTNERS_PER_TASK)), min(4, ceil(sqrt(work / PARTNERS_PER_TASK * 50))), 1)

    def in_block(name: str, block: int) -> Column:
        """The items of a list that are in a block, each by its place there."""
        mine = F.filter(name, lambda item: item % blocks == block)
        return F.transform(mine, lambda item: F.floor(item / blocks).cast("int"))

    def dealt(name: str) -> Column:
        return F.array(*[in_block(name, block) for block in range(blocks)]).alias(name)

    tile = (F.col("_i") * blocks + F.col("_j")).alias("tile")
    parts = baskets.select(dealt("seeds"), dealt("basket"))
    parts = parts.select(F.posexplode("seeds").alias("_i", "seeds"), "basket").where(F.size("seeds") > 0)
    parts = parts.select("_i", "seeds", F.posexplode("basket").alias("_j", "basket")).where(F.size("basket") > 0)
    of_item = F.col("item") % blocks
    tiles = F.array_distinct(F.flatten(F.array(*[F.array(of_item * blocks + i, of_item + i * blocks) for i in range(blocks)])))
    facts = items.select(F.explode(tiles).alias("tile"), "item", "n", "widest")
    best = (
        parts.select(tile, "seeds", "basket")
        .groupBy("tile")
        .cogroup(facts.groupBy("tile"))
        .applyInArrow(partner_counter(blocks, top_n), "_seed int, _cand int, n_seed long, n_cand long, co long")
    )
    for name in ("seed", "cand"):
        best = best.join(items.select(F.col("item").alias(f"_{name}"), F.col("stock_code").alias(name)), f"_{name}")
    return best.select("seed", "cand", "n_seed", "n_cand", "co")


def _shared_by_widest(items: DataFrame, top_n: int) -> DataFrame:
    """(seed, cand, n_seed, n_cand, co) for the partners that an item can owe to the widest customers alone,
    ``co`` counting only these.

    Items bought by the same of these customers differ only in their number of buyers, so the top_n + 1 with
    the fewest stand for all of them, one being the seed itself. The same holds for the best top_n + 1 over all
    such sets of customers: whatever follows them has top_n better partners."""
    held = items.where("widest > 0")
    bit = F.explode(F.filter(F.array(*[F.lit(2**i) for i in range(WIDEST)]), lambda b: F.col("widest").bitwiseAND(b) > 0))
    fewest = Window.partitionBy("widest").orderBy("n", "stock_code")
    cands = held.withColumn("_r", F.row_number().over(fewest)).where(F.col("_r") <= top_n + 1)
    cands = cands.select(F.col("stock_code").alias("cand"), F.col("n").alias("n_cand"), bit.alias("_bit"))
    sets = held.select("widest").distinct().select("widest", bit.alias("_bit"))
    shared = sets.join(cands, "_bit").groupBy("widest", "cand", "n_cand").agg(F.count(F.lit(1)).alias("co"))
    closest = Window.partitionBy("widest").orderBy((F.col("co") * F.col("co") / F.col("n_cand")).desc(), "cand")
    best = materialize(shared.withColumn("_r", F.row_number().over(closest)).where(F.col("_r") <= top_n + 1))
    seeds = held.where("asked").select(F.col("stock_code").alias("seed"), F.col("n").alias("n_seed"), "widest")
    return seeds.join(best, "widest").where("seed <> cand").select("seed", "cand", "n_seed", "n_cand", "co")


def rank_neighbours(
    scored: DataFrame, buyers: DataFrame, top_n: int, seeds: DataFrame | None = None
) -> DataFrame:
    """Rank scored pairs (seed, cand, co, sim) into top_n neighbour lists with zero-similarity
    padding, as item_neighbours describes. ``buyers`` lists every bought item (stock_code)."""
    if top_n <= 0:
        schema = "seed string, nb_rank int, cand string, sim double, co bigint, units bigint"
        return buyers.sparkSession.createDataFrame([], schema)
    by_seed = Window.partitionBy("seed").orderBy(F.col("sim").desc(), F.col("cand"))
    best = scored.withColumn("_r", F.row_number().over(by_seed)).where(F.col("_r") <= top_n)
    entry = F.struct("_r", "cand", "sim", F.col("co").cast("long").alias("co"))
    found = best.groupBy("seed").agg(F.sort_array(F.collect_list(entry)).alias("_found"))

    items = buyers.select(F.col("stock_code").alias("seed"))
    if seeds is None:
        sizes = items.withColumn("_size", F.lit(top_n))
    else:
        size = F.col("top_n") if "top_n" in seeds.columns else F.lit(top_n)
        wanted = seeds.groupBy(F.col("stock_code").alias("seed")).agg(F.max(size).alias("_size"))
        sizes = items.join(wanted, "seed")
    lists = sizes.join(found, "seed", "left").select(
        "seed", "_size", F.slice(F.coalesce("_found", F.array()), 1, F.col("_size")).alias("_found")
    )
    # Only lists that are too short are padded, each up to its own size.
    missing = F.col("_size") - F.size("_found")
    smallest = F.array(*[F.lit(c) for c in smallest_codes(buyers, top_n + 1)]).cast("array<string>")
    free = F.array_except(smallest, F.concat(F.array("seed"), F.col("_found.cand")))
    padding = F.transform(
        F.slice(free, 1, missing),
        lambda code: F.struct(F.lit(0).alias("_r"), code.alias("cand"), F.lit(0.0).alias("sim"), F.lit(0).cast("long").alias("co")),
    )
    full = F.when(missing > 0, F.concat("_found", padding)).otherwise(F.col("_found"))
    return lists.select("seed", F.posexplode(full).alias("_at", "_item")).select(
        "seed",
        (F.col("_at") + 1).cast("int").alias("nb_rank"),
        "_item.cand",
        "_item.sim",
        "_item.co",
        score_units(F.col("_item.sim")).alias("units"),
    )


def user_item_wide(purchased: DataFrame, items: list[str]) -> DataFrame:
    """The binary matrix pivoted wide for a chosen list of items: one row per customer with a
    purchase, one 0/1 column per listed item (named by its code). Listing the items up front keeps
    the pivot from scanning for distinct values and bounds the width."""
    chosen = purchased.where(F.col("stock_code").isin(items))
    wide = (
        purchased.select("customer_id")
        .distinct()
        .join(
            chosen.groupBy("customer_id").pivot("stock_code", items).agg(F.max(F.lit(1))),
            "customer_id",
            "left",
        )
    )
    return wide.select(
        "customer_id", *[F.coalesce(F.col(f"`{c}`"), F.lit(0)).cast("int").alias(c) for c in items]
    )


def top_items(purchased: DataFrame, k: int) -> list[str]:
    """Codes of the k items with the most buyers (ties by code), collected: bounded by k."""
    rows = (
        item_buyers(purchased)
        .orderBy(F.col("n").desc(), F.col("stock_code"))
        .limit(k)
        .collect()
    )
    return [r["stock_code"] for r in rows]
