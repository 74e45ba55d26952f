"""Streaming jobs over the airport edit feed.

``edit_dedup_stream`` drops re-delivered copies (same ``edit_id``) and
appends every edit to the output table exactly once, however late it
arrives: the state store remembers every ``edit_id`` seen (one small
entry each), since a watermark would let very late copies through or drop
very late edits. The Parquet file sink and the checkpoint together make
each micro-batch's output appear exactly once, across restarts.

``hourly_edit_count_stream`` counts distinct edits per hour in which they
were made. Each hour is final once the stream has seen edits made
``lateness`` after its end: the following micro-batch writes its count,
and edits for that hour arriving in any later batch are dropped.
Re-delivered copies that arrive within the allowance are counted once.

``latest_edit_stream`` keeps the winning edit of every airport current as
edits arrive (one state row per airport) and publishes the airports whose
winning edit changed after each batch; ``run_airports_after_edits`` merges
the published edits onto a base airports table, which after the whole feed
equals the batch ``operators.edits.apply_edits``.

``received_edit_stream`` brings edits and their receipts together, whichever
comes first: the state store keeps one small row per edit, with its first time
of receipt. ``run_edit_conflicts`` publishes the edits that changed after each
batch and finds the conflicts among all published so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfield_analytics.operators.edits import (
    AIRPORTS_AFTER_EDITS_SQL,
    latest_edits,
    merge_latest_edits,
)
from airfield_analytics.operators.history import EDIT_CONFLICTS_SQL, edit_conflicts
from airfield_analytics.streaming import changelog
from airfield_analytics.streaming.sources import file_stream

# Reference SQL (DuckDB dialect): the deduplicated feed is one row per edit_id.
STREAM_EDIT_DEDUP_SQL = "SELECT DISTINCT ON (edit_id) * FROM airport_edits"
# Reference SQL: after the whole feed, the streamed table equals the batch one.
STREAM_AIRPORTS_AFTER_EDITS_SQL = AIRPORTS_AFTER_EDITS_SQL
STREAM_EDIT_CONFLICTS_SQL = EDIT_CONFLICTS_SQL


def edit_dedup_stream(edits: DataFrame) -> DataFrame:
    """The edit stream with re-delivered copies dropped (first copy kept)."""
    return edits.dropDuplicates(["edit_id"])


def hourly_edit_count_stream(edits: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Finalized counts ``hour_start, hour_end, edits`` per hour of ``edited_at``."""
    hour = F.window("edited_at", "1 hour")
    return (
        edits.withWatermark("edited_at", lateness)
        .dropDuplicates(["edit_id", "edited_at"])
        .groupBy(hour.alias("hour"))
        .agg(F.count(F.lit(1)).alias("edits"))
        .select(
            F.col("hour.start").alias("hour_start"),
            F.col("hour.end").alias("hour_end"),
            "edits",
        )
    )


def append_to_table(stream: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append what ``stream`` makes of all input now present to the Parquet table ``out_dir``."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    query.awaitTermination()


def run_edit_dedup(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every edit file now in ``source_dir``; return the output table."""
    edits = file_stream(spark, source_dir, glob, max_files_per_trigger)
    deduped = edit_dedup_stream(edits)
    append_to_table(deduped, out_dir, checkpoint_dir)
    return spark.read.schema(deduped.schema).parquet(out_dir)


def run_hourly_edit_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    lateness: str = "2 hours",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every edit file now in ``source_dir``; return the final hours."""
    edits = file_stream(spark, source_dir, glob, max_files_per_trigger)
    hourly = hourly_edit_count_stream(edits, lateness)
    append_to_table(hourly, out_dir, checkpoint_dir)
    return spark.read.schema(hourly.schema).parquet(out_dir)


def latest_edit_stream(edits: DataFrame) -> DataFrame:
    """Streaming ``id, e``: the winning edit per airport (see ``latest_edits``)."""
    return latest_edits(edits)


def run_airports_after_edits(
    spark: SparkSession,
    airports: DataFrame,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every edit file now in ``source_dir``; return ``airports`` as edited.

    The winning edits are published to ``out_dir`` after each batch; a rerun
    with the same folders processes only newly arrived files.
    """
    edits = file_stream(spark, source_dir, glob, max_files_per_trigger)
    winners = latest_edit_stream(edits)
    query = (
        winners.writeStream.outputMode("update")
        .foreachBatch(changelog.publisher(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = changelog.latest_changes(spark, out_dir, winners.schema, ["id"])
    return merge_latest_edits(airports, latest)


def received_edit_stream(edits: DataFrame, receipts: DataFrame) -> DataFrame:
    """Streaming ``edit_id, id, edited_at, received_at``: each edit with its first time of receipt.

    Copies change nothing, and neither does the order in which rows arrive. An
    edit of which only receipts arrived so far has no ``id``.
    """
    missing = lambda kind: F.lit(None).cast(kind)
    made = edits.select("edit_id", "id", "edited_at", missing("timestamp").alias("received_at"))
    received = receipts.select("edit_id", missing("long").alias("id"), missing("timestamp").alias("edited_at"), "received_at")
    return (
        made.union(received).groupBy("edit_id")
        .agg(F.max("id").alias("id"), F.max("edited_at").alias("edited_at"), F.min("received_at").alias("received_at"))
    )


def run_edit_conflicts(
    spark: SparkSession,
    edit_source: tuple[str, str],
    receipt_source: tuple[str, str],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every edit and receipt file now present; return all conflicts so far.

    A source is a folder and a pattern of file names. A rerun with the same
    folders processes only newly arrived files. See ``edit_conflicts``.
    """
    edits, receipts = (file_stream(spark, *source, max_files_per_trigger) for source in (edit_source, receipt_source))
    received = received_edit_stream(edits, receipts)
    query = (
        received.writeStream.outputMode("update")
        .foreachBatch(changelog.publisher(out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    latest = changelog.latest_changes(spark, out_dir, received.schema, ["edit_id"])
    return edit_conflicts(latest.where("id is not null"))
