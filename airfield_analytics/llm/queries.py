"""The operators applied to the tables of a data folder.

Each function takes the session and the folder that holds one Parquet table
per name, and returns one row per document, page, vector, conversation or
piece. Texts, spans and ids become counts and digests here.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airfield_analytics.llm.chat_snapshots import render_chats
from airfield_analytics.llm.collocations import find_collocations
from airfield_analytics.llm.decontamination import find_benchmark_text
from airfield_analytics.llm.filter_audit import FILTERS, audit_filters, failed_filters
from airfield_analytics.llm.language_id import identify_languages
from airfield_analytics.llm.license_scan import scan_licenses
from airfield_analytics.llm.mixing import mix_sources
from airfield_analytics.llm.near_duplicates import near_duplicate_groups
from airfield_analytics.llm.packing import pack_documents
from airfield_analytics.llm.quality import score_quality
from airfield_analytics.llm.repeated_spans import remove_repeated_spans
from airfield_analytics.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from airfield_analytics.llm.vector_duplicates import near_duplicate_vectors

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """A fixed fold from 0 to ``folds - 1`` for each id; null counts as empty."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's url."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum of each piece."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    exact = F.filter("spans", lambda s: s["exact"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    firsts = F.transform(exact, lambda s: s["first"])
    return scan_licenses(_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(firsts).alias("first_word"),
        F.array_max(firsts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covers"])), F.lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the labelled ones."""
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("double").alias("label"))
    scores = score_quality(_table(spark, data_dir, "documents"), labels.where(_fold("doc_id", 3) != 1))
    return scores.select(
        "doc_id",
        (_fold("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation that is no beginning of another, rendered as text."""
    return render_chats(_table(spark, data_dir, "conversations"))


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes."""
    cleaned = remove_repeated_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("removed_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cleaned.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share most of their four-word shingles."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold("doc_id", 5) == 0
    found = identify_languages(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in benchmark items."""
    found = find_benchmark_text(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, data_dir, "embeddings"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of sources weighted 1, 2, 3 and so on."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, by language."""
    failed = failed_filters(_table(spark, data_dir, "documents"))
    return audit_filters(failed, _table(spark, data_dir, "labels"), dict(zip(FILTERS, "ABCDE")))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language that hold together best."""
    return find_collocations(_table(spark, data_dir, "documents"))
