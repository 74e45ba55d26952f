"""JSON exports of the country query and the report.

Spark's JSON writer leaves out null fields (an absent optional value has no
key) and keeps empty arrays (``"runways":[]``). Files are written in
parallel, one per task; the target folder must not exist yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_query_json(rows: DataFrame, path: str) -> None:
    """Write country-query rows as JSON lines: ``{country, airport, runways}``.

    One line per airport, so a country of any size is written by many
    tasks in parallel rather than assembled into one document.
    """
    rows.select("country", "airport", "runways").write.mode("errorifexists").json(path)


def export_report_json(report: DataFrame, path: str) -> None:
    """Write the report as JSON lines, one for each entry of a section."""
    report.write.mode("errorifexists").json(path)
