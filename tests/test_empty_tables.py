"""Every job runs on tables without rows."""

from __future__ import annotations

import os

import pytest

from airfield_analytics.__main__ import _jobs

TABLES = ("countries", "airports", "runways", "airport_edits", "edit_receipts")


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001):
    import tempfile

    folder = tempfile.mkdtemp(prefix="airfield-empty-")
    for t in TABLES:
        spark.read.parquet(os.path.join(sf0001, f"{t}.parquet")).limit(0).write.parquet(
            os.path.join(folder, f"{t}.parquet")
        )
    return folder


@pytest.mark.parametrize("name", sorted(_jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = _jobs()[name](spark, empty_dir)
    rows = df.collect()
    assert rows == []
