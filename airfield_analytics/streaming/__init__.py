"""Structured Streaming jobs: live runway counts and the airport edit feed."""

from airfield_analytics.streaming.edit_feed import (
    edit_dedup_stream,
    hourly_edit_count_stream,
    latest_edit_stream,
    run_airports_after_edits,
    received_edit_stream,
    run_edit_conflicts,
    run_edit_dedup,
    run_hourly_edit_counts,
)
from airfield_analytics.streaming.overdue import overdue_edit_stream, run_overdue_edits
from airfield_analytics.streaming.runway_counts import (
    compact_counts,
    publish_counts,
    read_current_counts,
    run_runway_ident_counts,
    runway_ident_count_stream,
)
from airfield_analytics.streaming.sources import file_stream, table_stream_source

__all__ = [
    "compact_counts",
    "edit_dedup_stream",
    "file_stream",
    "hourly_edit_count_stream",
    "latest_edit_stream",
    "overdue_edit_stream",
    "run_airports_after_edits",
    "publish_counts",
    "read_current_counts",
    "received_edit_stream",
    "run_edit_conflicts",
    "run_edit_dedup",
    "run_hourly_edit_counts",
    "run_overdue_edits",
    "run_runway_ident_counts",
    "runway_ident_count_stream",
    "table_stream_source",
]
