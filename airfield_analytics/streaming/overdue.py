"""A watch for edits that were made but have not arrived.

Editors' clients log edits as they are made, and the feed logs a receipt when
one arrives. ``overdue_edit_stream`` joins the two streams and reports an edit
once no receipt of its first hour can come any more. Spark's watermarks decide
when that is, and let it forget edits and receipts that are settled, so the
state holds a few days of both and does not grow with the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airfield_analytics.streaming.edit_feed import append_to_table
from airfield_analytics.streaming.sources import file_stream

# Reference SQL (DuckDB dialect): what is reported when both tables have been streamed in one batch.
STREAM_OVERDUE_EDITS_SQL = """
WITH settled AS (
  SELECT least((SELECT max(edited_at) FROM airport_edits), (SELECT max(received_at) FROM edit_receipts))
    - INTERVAL 4 DAY AS until
)
SELECT DISTINCT e.edit_id, e.id, e.edited_at
FROM airport_edits e, settled
WHERE e.edited_at + INTERVAL 1 HOUR < until AND NOT EXISTS (
  SELECT 1 FROM edit_receipts r
  WHERE r.edit_id = e.edit_id
    AND r.received_at BETWEEN e.edited_at - INTERVAL 1 HOUR AND e.edited_at + INTERVAL 1 HOUR
)
"""


def overdue_edit_stream(
    edits: DataFrame, receipts: DataFrame, allowance: str = "1 hour", lateness: str = "4 days"
) -> DataFrame:
    """Streaming ``edit_id, id, edited_at``: edits without a receipt within ``allowance`` of being made.

    Each is reported once, when both streams have reached ``lateness`` beyond
    its allowance; later ones are still pending. Rows that arrive in a stream
    more than ``lateness`` behind its newest are dropped. Receipts may also be
    dated up to ``allowance`` before the edit, as clocks differ. Copies of
    edits and receipts change nothing; edits without a time are left out.
    """
    made = (
        edits.where("edited_at is not null").select("edit_id", "id", "edited_at")
        .withWatermark("edited_at", lateness)
        .dropDuplicates(["edit_id", "edited_at"])
    )
    received = receipts.select(F.col("edit_id").alias("received_id"), "received_at").withWatermark("received_at", lateness)
    in_time = F.expr(
        f"edit_id = received_id and received_at >= edited_at - interval {allowance}"
        f" and received_at <= edited_at + interval {allowance}"
    )
    return made.join(received, in_time, "left_outer").where("received_id is null").select("edit_id", "id", "edited_at")


def run_overdue_edits(
    spark: SparkSession,
    edit_source: tuple[str, str],
    receipt_source: tuple[str, str],
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every edit and receipt file now present; return all edits reported so far.

    A source is a folder and a pattern of file names. A rerun with the same
    folders processes only newly arrived files.
    """
    edits, receipts = (file_stream(spark, *source, max_files_per_trigger) for source in (edit_source, receipt_source))
    overdue = overdue_edit_stream(edits, receipts)
    append_to_table(overdue, out_dir, checkpoint_dir)
    return spark.read.schema(overdue.schema).parquet(out_dir)
