"""Turn a table of documents into a cleaned, mixed and tokenised corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes every stage's
result as Parquet in the shared folder and gives it to the next, so a lost executor costs one
stage's work at most. When a stage starts, the intermediate tables of the one before are deleted,
unless its documents still read them, so the disk holds those of one stage at a time."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, exact_dedup, near_dedup, quality_rules, source_mixing
from tillroll.llm.jobs import rank_file
from tillroll.llm.text import whole
from tillroll.session import materialize, remove_work_tables, work_tables

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Intermediate tables of the stage that ran last in this process.
_left_behind: list[str] = []


def _tidy(stage: Stage) -> Stage:
    """``stage``, deleting first what the one before has left behind."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        read = docs.inputFiles() if _left_behind else []
        remove_work_tables(spark, [t for t in _left_behind if not any(t in path for path in read)])
        before = work_tables()
        result = stage(spark, docs, tables_dir)
        _left_behind[:] = [t for t in work_tables() if t not in before]
        return result

    return run_stage


@_tidy
def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Texts that are null or empty go."""
    return quality_rules.judge_quality(docs).where("kept").select("doc.*")


@_tidy
def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id."""
    return exact_dedup.mark_copies(docs, only_kept=True).select("doc.*")


@_tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id. Documents
    without an id stay, unless an equal text has one."""
    groups = near_dedup.group_near_copies(docs)
    dropped = groups.where("not kept").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


@_tidy
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights: documents of sources above it are left out, those
    of sources below it repeated. Null and empty texts have no size and go with their source."""
    return source_mixing.mix(docs)


@_tidy
def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add each text's ``token_ids``, their number ``n_tokens`` and whether they decode to the text
    again (``decodes``). Null and empty texts have no tokens. Columns of these names are replaced."""
    # Encoding and decoding one after the other takes half the Python processes, each of which holds
    # the vocabulary.
    encoded = materialize(byte_bpe.encode_texts(docs.drop("n_tokens", "decodes"), rank_file()))
    decoded = byte_bpe.decode_ids(encoded, rank_file(), decoded="decodes")
    same = F.col("decodes") == whole("text").cast("binary")
    return decoded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "decodes": same})


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    results: list[str] = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
        remove_work_tables(spark, results)
        results = work_tables()[-1:]
    return docs
