"""Runway counts per low-end identifier, kept current as runway rows stream in.

Rows are checked and typed exactly as the batch loader does; rejected rows
are left out. The running counts live in Spark's state store (one small
entry per identifier) and every micro-batch publishes the identifiers
whose count changed (``update`` output mode).

Changes are published to a change table (``streaming.changelog``): each
batch attempt in its own folder, recorded in a commit log, so publishing is
idempotent without deleting anything. The query's checkpoint records which
input files were consumed, so a restart neither loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from airfield_analytics.operators.aggregates import RUNWAY_IDENT_COUNTS_SQL, runway_ident_counts
from airfield_analytics.operators.validate import valid_rows
from airfield_analytics.schemas import RUNWAYS
from airfield_analytics.streaming import changelog
from airfield_analytics.streaming.sources import file_stream

# Reference SQL: once all rows have arrived the counts equal the batch counts.
STREAM_RUNWAY_IDENT_COUNTS_SQL = RUNWAY_IDENT_COUNTS_SQL


def runway_ident_count_stream(raw_runways: DataFrame) -> DataFrame:
    """Streaming counts ``runwayId, count`` over a stream of raw runway rows."""
    return runway_ident_counts(valid_rows(raw_runways, RUNWAYS))


def publish_counts(
    counts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Start publishing a streaming count table to ``out_dir``."""
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changelog.publisher(out_dir))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


COUNT_SCHEMA = T.StructType(
    [T.StructField("runwayId", T.StringType()), T.StructField("count", T.LongType())]
)


def read_current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published count of every identifier: ``runwayId, count``."""
    return changelog.latest_changes(spark, out_dir, COUNT_SCHEMA, ["runwayId"])


def compact_counts(spark: SparkSession, out_dir: str) -> int | None:
    """Snapshot the published counts so readers skip the batches before it."""
    return changelog.compact(spark, out_dir, COUNT_SCHEMA, ["runwayId"])


def run_runway_ident_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every runway file now in ``source_dir``, then return the counts.

    Rerunning with the same ``out_dir`` and ``checkpoint_dir`` picks up only
    files that arrived since the last run.
    """
    raw = file_stream(spark, source_dir, glob, max_files_per_trigger)
    query = publish_counts(runway_ident_count_stream(raw), out_dir, checkpoint_dir)
    query.awaitTermination()
    return read_current_counts(spark, out_dir)
