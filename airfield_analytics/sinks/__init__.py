"""Sinks: JSON exports and versioned materialized results."""

from airfield_analytics.sinks.json_export import export_query_json, export_report_json
from airfield_analytics.sinks.materialize import (
    country_results_table,
    latest_run,
    materialize,
    materialize_country_results,
    materialize_report,
    read_country_results,
    read_latest,
    read_report,
)

__all__ = [
    "country_results_table",
    "export_query_json",
    "export_report_json",
    "latest_run",
    "materialize",
    "materialize_country_results",
    "materialize_report",
    "read_country_results",
    "read_latest",
    "read_report",
]
