"""The text operators applied to a folder of tables (``documents``, ``pages``, ``labels``). Each job
takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    compression_classifier,
    exact_dedup,
    language_id,
    near_dedup,
    ppm_score,
    quality_rules,
    repeated_runs,
    repeated_sentences,
    source_mixing,
    target_resampling,
    url_filter,
)

RANK_FILE = "byte_bpe_50k.tiktoken"
GOOD_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document is in a fold, by the CRC-32 of its id as text. One without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def rank_file() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages"))
    return judged.select("page.page_id", "host", "path", "rule", "verdict", "matched")


def mark_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays; the largest id does."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = exact_dedup.mark_copies(docs, keep="largest", carry=["doc_id"])
    return marked.select("doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of near copies it belongs to."""
    return near_dedup.group_near_copies(_table(spark, tables_dir, "documents"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its counts and whether the quality rules keep it."""
    judged = quality_rules.judge_quality(_table(spark, tables_dir, "documents"), carry=["doc_id"])
    return judged.select("doc.doc_id", *[c for c in judged.columns if c != "doc"])


def classify_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the probability that it is good, learnt from three quarters of the
    labels; the documents of the fold that is held out measure it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _in_fold("doc_id", 4, 2)
    labels = _table(spark, tables_dir, "labels").where(~held_out)
    model = compression_classifier.train_quality_model(docs, labels)
    return compression_classifier.score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def round_trip_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode the ids again, and return digests of both."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_texts(docs, rank_file()).drop("text")
    decoded = byte_bpe.decode_ids(encoded, rank_file())
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words the mix of sources takes, repeats counted."""
    queue = source_mixing.schedule(_table(spark, tables_dir, "documents"), carry=["doc_id"])
    taken = (F.col("size") * F.size("finishes")).alias("taken")
    return queue.select("doc.doc_id", "source", "size", "source_size", "target", taken)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of line runs."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = repeated_runs.drop_repeated_lines(docs)
    return cleaned.select("doc.doc_id", "text", F.col("n_units").alias("n_lines"), "n_removed")


def drop_repeated_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of sentence runs."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = repeated_sentences.drop_repeated_sentences(docs)
    return cleaned.select("doc.doc_id", "text", F.col("n_units").alias("n_sentences"), "n_removed")


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = ppm_score.train(docs.where(~_in_fold("doc_id", 5, 1)))
    scored = ppm_score.score(docs, model)
    return scored.select(
        "doc.doc_id", _in_fold("doc.doc_id", 5, 1).alias("held_out"), *[c for c in scored.columns if c != "doc"]
    )


def predict_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them; the documents of the fold that is
    held out measure it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _in_fold("doc_id", 3, 1)
    network = language_id.train(docs.where(~held_out))
    found = language_id.predict_languages(docs, network, carry=["doc_id"]).select("doc.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much it resembles the texts of ``benchmark``, and its rank if it is drawn."""
    docs, target = (_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    ranked = target_resampling.rank_documents(docs, target, carry=["doc_id"])
    return ranked.select("doc.doc_id", "n_features", "weight", "score", "rank")
