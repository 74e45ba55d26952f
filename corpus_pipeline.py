"""From raw documents to packed training sequences, in five stages.

Each stage gets all documents that the one before it kept. Its result is
written as Parquet and read back, so a stage that fails can start again from
there and no plan grows over the whole pipeline.

Documents may repeat, share a ``doc_id`` or have none. So each row gets a
number of its own, ``corpus_row``, and stages judge and drop rows by that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airfield_analytics.llm.components import broadcast_if_small, checkpointed, stored
from airfield_analytics.llm.decontamination import find_benchmark_text
from airfield_analytics.llm.near_duplicates import near_duplicate_groups
from airfield_analytics.llm.packing import pack_documents
from airfield_analytics.llm.quality import score_quality
from airfield_analytics.llm.queries import tokenizer_file
from airfield_analytics.llm.repeated_spans import without_repeated_spans
from airfield_analytics.session import new_run_dir


ROW = "corpus_row"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that it stays the same."""
    return docs if ROW in docs.columns else stored(docs.withColumn(ROW, F.monotonically_increasing_id()))


def _by_row(docs: DataFrame, *more: Column) -> DataFrame:
    """The texts of ``docs`` with the row's number as their ``doc_id``."""
    return docs.select(F.col(ROW).alias("doc_id"), "text", *more)


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the rows whose numbers are the first column of ``rejected``."""
    rows = broadcast_if_small(checkpointed(rejected.select(F.col(rejected.columns[0]).alias(ROW))))
    return docs.join(rows, ROW, "left_anti").select(*docs.columns)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that resemble those labelled as poor."""
    docs = numbered(docs)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    labels = labels.select("doc_id", F.col("quality").cast("double").alias("label"))
    return _without(docs, score_quality(docs, labels, row_id=ROW).where("score < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    docs = numbered(docs)
    return _without(docs, near_duplicate_groups(_by_row(docs)).where("not kept"))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out passages of over 50 words, and strings of 400 bytes or more, that occur more than once."""
    docs = numbered(docs)
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    cut = without_repeated_spans(_by_row(docs, others), words=51)
    return cut.select("others.*", "text").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that share ten words in a row with a benchmark item."""
    docs = numbered(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, find_benchmark_text(_by_row(docs), benchmark).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenizes what is left and cuts it into sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that every stage kept."""
    folder = new_run_dir(spark, "corpus")
    docs = numbered(spark.read.parquet(f"{sf_dir}/documents.parquet").drop(ROW))
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
