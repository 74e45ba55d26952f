"""Each job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from airfield_analytics import jobs
from airfield_analytics.operators import edits, search


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_country_query_ids_match_reference_sql(spark, request, folder):
    from collections import Counter

    from table_rows import duck_rows

    data_dir = request.getfixturevalue(folder)
    got = Counter(
        (r.airport.id, tuple(x.id for x in r.runways))
        for r in jobs.country_query(spark, data_dir).collect()
    )
    _, rows = duck_rows(data_dir, jobs.COUNTRY_QUERY_IDS_SQL)
    want = Counter((airport_id, tuple(ids)) for airport_id, ids in rows)
    assert got == want and sum(got.values()) > 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_rejected_rows_match_reference_sql(spark, request, folder):
    from table_rows import duck_rows

    data_dir = request.getfixturevalue(folder)
    got = {(r.table, r.id) for r in jobs.validate_tables(spark, data_dir).collect()}
    _, rows = duck_rows(data_dir, jobs.REJECTED_ROWS_SQL)
    assert got == set(rows)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_airports_with_runways_ids_match_reference_sql(spark, request, folder):
    from collections import Counter

    from table_rows import duck_rows

    data_dir = request.getfixturevalue(folder)
    got = Counter(
        (r.id, tuple(x.id for x in r.runways))
        for r in jobs.airports_with_runways(spark, data_dir).collect()
    )
    _, rows = duck_rows(data_dir, jobs.AIRPORTS_WITH_RUNWAYS_IDS_SQL)
    assert got == Counter((airport_id, tuple(ids)) for airport_id, ids in rows)
