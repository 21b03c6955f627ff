"""Jobs that bring the stored tables and what depends on them up to date: the nightly run over all waiting
sources, recommendations after a merged feed or erasure requests, and the trace of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import checks, cleaning
from tillroll.operators import normalize as norm
from tillroll.operators import recommendation_changes as changes
from tillroll.operators.recommend import recommend_requests
from tillroll.operators.similarity import purchases
from tillroll.operators.stored_model import StoredModel, store_model
from tillroll.operators.tracing import trace_rows
from tillroll.plans.loading import (
    KEYS,
    SHOP_NAMES,
    LoadRejected,
    batch_tables,
    cascade_delete,
    csv_batch,
    merge_into_shop_job,
    seed_from_shop,
    unstored,
)
from tillroll.plans.recommending import DEFAULT_TOP_N, shop_purchases
from tillroll.session import materialize, new_work_dir
from tillroll.sources.csv_text import join_broken_records, parse_csv_lines
from tillroll.sources.tables import read_raw_lines, read_shop_tables, read_table
from tillroll.sources.versioned import VersionedTables


def stored_purchases(store: VersionedTables) -> DataFrame:
    """Distinct (customer_id, stock_code) of the stored invoices and lines, computed once."""
    return materialize(purchases(store.read("invoice"), store.read("invoice_details")))


def recommendation_changes(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Merge the feed into targets holding the shop tables, then list which recommendations each customer
    gained, lost or saw move, so that only the differences need publishing."""
    store_dir = new_work_dir(spark, "recommendation-changes")
    before = shop_purchases(spark, tables_dir, keep=True)
    merge_into_shop_job(spark, tables_dir, store_dir)
    after = stored_purchases(VersionedTables(spark, store_dir))
    return changes.recommendation_changes(before, after, top_n)


def erase_and_rebuild(
    requests: DataFrame, store: VersionedTables, model: VersionedTables, top_n: int = DEFAULT_TOP_N
) -> list[str]:
    """Apply erasure requests to the four stored tables, build the model anew from what is left, and
    delete the versions that still hold erased rows.

    Only folders written by this process are deleted. The others that hold earlier versions are
    returned, for whoever keeps the store to delete."""
    store.publish(cascade_delete(requests, {name: store.read(name) for name in SHOP_NAMES}), mode="replace")
    store_model(stored_purchases(store), top_n, model)
    return store.remove_old_versions() + model.remove_old_versions()


def erase_then_recommend(spark: SparkSession, tables_dir: str, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """Apply the erasure requests to a copy of the shop tables, rebuild the model, and recommend for every
    customer from it, so that nothing erased influences a list or appears in one."""
    root = new_work_dir(spark, "erase-then-recommend")
    store, model = VersionedTables(spark, f"{root}/tables"), VersionedTables(spark, f"{root}/model")
    seed_from_shop(spark, tables_dir, store)
    erase_and_rebuild(read_table(spark, tables_dir, "delete_requests"), store, model, top_n)
    return StoredModel(model).recommend_all_customers(top_n)


def feed_batch(raw: DataFrame) -> dict[str, DataFrame]:
    """The four tables and the quarantine table of the raw feed."""
    kept, held = norm.split_quarantine(raw)
    return {**batch_tables(materialize(cleaning.clean_transactions(kept))), "quarantine": held}


def refresh(batches: list[dict[str, DataFrame]], requests: DataFrame, store: VersionedTables) -> None:
    """Merge ``batches`` one after the other into the four stored tables, apply the erasure requests, and
    publish the result and the rows set aside together.

    Stored rows win over later ones. Nothing is published before the end: readers see the tables from
    before the run or those after the erasures. The final tables must keep every rule of the stored
    tables; a violation raises LoadRejected, and it and any other failure leave the store as it was."""
    tables = {name: store.read(name) for name in SHOP_NAMES}
    aside = []
    for batch in batches:
        for name in SHOP_NAMES:
            new = materialize(unstored(batch[name], tables[name], KEYS[name]))
            tables[name] = tables[name].unionByName(new)
        aside.append(batch["quarantine"])
    final = cascade_delete(requests, tables)
    if "quarantine" in store.tables():
        aside.insert(0, store.read("quarantine"))
    final["quarantine"] = aside[0]
    for held in aside[1:]:
        final["quarantine"] = final["quarantine"].unionByName(held, allowMissingColumns=True)
    staged = store.stage(final)
    report = checks.validate_batch({name: staged.read(name) for name in SHOP_NAMES}, None).collect()
    if not all(row.ok for row in report):
        staged.discard()
        raise LoadRejected(report)
    store.commit(staged, "replace")


def refresh_shop(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """The whole nightly run: load the raw feed and both kinds of uploads into targets holding the shop
    tables, apply the erasure requests, then answer the recommendation requests from the result."""
    store = VersionedTables(spark, store_dir or new_work_dir(spark, "refresh-shop"))
    seed_from_shop(spark, tables_dir, store)
    uploads = read_table(spark, tables_dir, "retail_csv_text")
    broken = join_broken_records(read_table(spark, tables_dir, "retail_csv_multiline"))
    batches = [feed_batch(read_raw_lines(spark, tables_dir)), *[csv_batch(parse_csv_lines(x)) for x in (uploads, broken)]]
    refresh(batches, read_table(spark, tables_dir, "delete_requests"), store)
    return recommend_requests(read_table(spark, tables_dir, "rec_requests"), stored_purchases(store))


def trace_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What merging the raw feed into the shop tables does with each of its rows."""
    return trace_rows(read_raw_lines(spark, tables_dir), read_shop_tables(spark, tables_dir))
