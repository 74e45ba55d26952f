"""Results do not depend on how the input is split, and exports round-trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airfield_analytics import sinks
from airfield_analytics.operators import edits, quality
from airfield_analytics.plans import country_query, report
from airfield_analytics.sources import airport_edits, airports, countries, runways


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_repartitioned_inputs_give_the_same_results(spark, odd, parts):
    c, a, r = countries(spark, odd), airports(spark, odd), runways(spark, odd)
    e = airport_edits(spark, odd)
    split = [t.repartition(parts) for t in (c, a, r, e)]
    assert _rows(report(c, a, r)) == _rows(report(*split[:3]))
    assert _rows(country_query(spark, c, a, r, "us")) == _rows(
        country_query(spark, *split[:3], "us"))
    assert _rows(edits.late_edits(e)) == _rows(edits.late_edits(split[3]))
    assert _rows(quality.stale_airport_refs(a, r)) == _rows(
        quality.stale_airport_refs(split[1], split[2]))


def test_report_json_round_trip(spark, sf0001, tmp_dir):
    doc = report(countries(spark, sf0001), airports(spark, sf0001), runways(spark, sf0001))
    out = os.path.join(tmp_dir, "report-json")
    sinks.export_report_json(doc, out)
    back = spark.read.schema(doc.schema).json(out)
    # JSON leaves out null fields; read back with the schema they return as null.
    assert _rows(back) == _rows(doc)


def test_query_json_round_trip(spark, sf0001, tmp_dir):
    rows = country_query(spark, countries(spark, sf0001), airports(spark, sf0001),
                         runways(spark, sf0001), "us")
    out = os.path.join(tmp_dir, "query-json")
    sinks.export_query_json(rows, out)
    back = spark.read.schema(rows.schema).json(out)
    assert _rows(back) == _rows(rows)
    assert back.where(F.size("runways") == 0).count() == rows.where(F.size("runways") == 0).count()


def test_runway_lists_equal_a_brute_force_grouping(spark, odd):
    from collections import Counter

    from airfield_analytics.operators import aggregates, joins

    rws, aps = runways(spark, odd), airports(spark, odd)
    by_ident = {}
    for r in rws.collect():
        by_ident.setdefault(r.airportIdentifier, Counter())[repr(r)] += 1

    lists = aggregates.runways_per_airport(rws).collect()
    assert {r.airportIdentifier for r in lists} == set(by_ident)
    for row in lists:
        assert Counter(repr(x) for x in row.runways) == by_ident[row.airportIdentifier]
        ids = [x.id for x in row.runways]
        assert ids == sorted(ids)

    # Every airport row, repeats included, gets the whole list of its ident.
    want = Counter()
    for a in aps.collect():
        runs = by_ident.get(a.identifier, Counter())
        want[(repr(a), tuple(sorted(runs.elements())))] += 1
    got = Counter(
        (repr(r.airport), tuple(sorted(repr(x) for x in r.runways)))
        for r in joins.airports_with_runways(aps, rws).collect()
    )
    assert got == want
