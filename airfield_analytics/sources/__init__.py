"""Sources: raw tables by header name, CSV scans, typed and validated loading."""

from airfield_analytics.sources.loaders import (
    RejectedRowsError,
    UnfinishedLoadError,
    airport_edits,
    airports,
    countries,
    load_airports,
    load_countries,
    load_runways,
    load_table,
    read_loaded,
    read_quarantine,
    runways,
)
from airfield_analytics.sources.raw import (
    MissingHeaderError,
    read_table,
    require_headers,
    scan_csv,
    table_path,
    write_csv,
)

__all__ = [
    "MissingHeaderError",
    "RejectedRowsError",
    "UnfinishedLoadError",
    "airport_edits",
    "airports",
    "countries",
    "load_airports",
    "load_countries",
    "load_runways",
    "load_table",
    "read_loaded",
    "read_quarantine",
    "read_table",
    "require_headers",
    "runways",
    "scan_csv",
    "table_path",
    "write_csv",
]
