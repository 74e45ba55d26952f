"""Streaming jobs fed file by file, and the materialized and exported results."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airfield_analytics import sinks, streaming
from airfield_analytics.operators.aggregates import runway_ident_counts
from airfield_analytics.plans import country_query, report
from airfield_analytics.schemas import EDIT_HEADERS, RUNWAYS
from airfield_analytics.sources import airports, countries, runways
from airfield_analytics.sources import read_table

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _write_file(folder, name, table):
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))
    time.sleep(0.05)  # distinct modification times keep arrival order


def _runway_table(rows):
    cols = {h: [r.get(h) for r in rows] for h in RUNWAYS.headers}
    arrays = [pa.array(cols[h], pa.int64() if h in ("id", "airport_ref") else pa.string())
              for h in RUNWAYS.headers]
    return pa.Table.from_arrays(arrays, names=RUNWAYS.headers)


def _edit_table(rows):
    arrays = []
    for h in EDIT_HEADERS:
        vals = [r.get(h) for r in rows]
        if h in ("edit_id", "id"):
            arrays.append(pa.array(vals, pa.int64()))
        elif h == "edited_at":
            arrays.append(pa.array(vals, pa.timestamp("us", tz="UTC")))
        else:
            arrays.append(pa.array(vals, pa.string()))
    return pa.Table.from_arrays(arrays, names=EDIT_HEADERS)


def _rw(i, le_ident, length="100"):
    return {"id": i, "airport_ref": 1, "airport_ident": "A", "lighted": "0", "closed": "0",
            "le_ident": le_ident, "length_ft": length}


def test_runway_counts_stream_restarts_without_losing_or_repeating(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, p) for p in ("src", "out", "ck"))
    first = [_rw(1, "09"), _rw(2, "09"), _rw(3, "H1"), _rw(4, None), _rw(5, "09", "abc")]
    second = [_rw(6, "H1"), _rw(7, "09 "), _rw(2, "09")]  # a repeated row counts again
    _write_file(src, "part-1.parquet", _runway_table(first))
    _write_file(src, "part-2.parquet", _runway_table(second))
    got = streaming.run_runway_ident_counts(spark, src, out, ck, max_files_per_trigger=1)
    assert {r.runwayId: r["count"] for r in got.collect()} == {"09": 3, "H1": 2, "09 ": 1}

    third = [_rw(8, "H1"), _rw(9, "27")]
    _write_file(src, "part-3.parquet", _runway_table(third))
    got = streaming.run_runway_ident_counts(spark, src, out, ck)
    assert {r.runwayId: r["count"] for r in got.collect()} == {
        "09": 3, "H1": 3, "09 ": 1, "27": 1}


def test_runway_counts_stream_equals_batch_counts(spark, sf0001, tmp_dir):
    got = streaming.run_runway_ident_counts(
        spark, sf0001, os.path.join(tmp_dir, "o"), os.path.join(tmp_dir, "c"),
        glob="runways.parquet")
    want = runway_ident_counts(runways(spark, sf0001))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def _edit(eid, minutes, **kw):
    return {"edit_id": eid, "edited_at": T0 + dt.timedelta(minutes=minutes), "change": "upsert",
            "id": eid % 5, "ident": f"X{eid % 5}", **kw}


def test_edit_dedup_keeps_one_row_per_edit_however_late(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, p) for p in ("src", "out", "ck"))
    _write_file(src, "a.parquet", _edit_table([_edit(1, 0), _edit(2, 5), _edit(2, 5)]))
    _write_file(src, "b.parquet", _edit_table([_edit(3, 600), _edit(1, 0)]))
    _write_file(src, "c.parquet", _edit_table([_edit(4, -6000), _edit(3, 600)]))  # very late
    got = streaming.run_edit_dedup(spark, src, out, ck, max_files_per_trigger=1)
    assert sorted(r.edit_id for r in got.collect()) == [1, 2, 3, 4]
    _write_file(src, "d.parquet", _edit_table([_edit(2, 5), _edit(5, 700)]))
    got = streaming.run_edit_dedup(spark, src, out, ck, max_files_per_trigger=1)
    assert sorted(r.edit_id for r in got.collect()) == [1, 2, 3, 4, 5]


def test_hourly_counts_finalize_hours_and_drop_later_edits(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, p) for p in ("src", "out", "ck"))
    # Hour 10:00 gets three edits (one re-delivered copy), hour 11:00 one.
    _write_file(src, "a.parquet", _edit_table([_edit(1, 5), _edit(2, 30), _edit(2, 30),
                                                _edit(3, 55), _edit(4, 70)]))
    # Made at 15:10: the watermark moves to 13:10, so 10:00 and 11:00 are final.
    _write_file(src, "b.parquet", _edit_table([_edit(5, 310)]))
    # The next batch runs with that watermark and writes the final hours.
    _write_file(src, "c.parquet", _edit_table([_edit(7, 320)]))
    # Made at 10:40 but arriving after its hour was final: dropped.
    _write_file(src, "d.parquet", _edit_table([_edit(6, 40)]))
    got = streaming.run_hourly_edit_counts(spark, src, out, ck, lateness="2 hours",
                                           max_files_per_trigger=1)
    rows = {r.hour_start.hour: r.edits for r in got.collect()}
    assert rows == {10: 3, 11: 1}


def test_materialized_report_is_replaced_by_a_rerun(spark, sf0001, tmp_dir):
    c, a, r = countries(spark, sf0001), airports(spark, sf0001), runways(spark, sf0001)
    root = os.path.join(tmp_dir, "report")
    doc = report(c, a, r)
    sinks.materialize_report(doc, root)
    first = sorted(map(str, sinks.read_report(spark, root, doc.schema).collect()))
    assert first == sorted(map(str, doc.collect()))
    smaller = report(c, a.where(F.col("isoCountry") != "US"), r)
    sinks.materialize_report(smaller, root)
    again = sorted(map(str, sinks.read_report(spark, root, doc.schema).collect()))
    assert again == sorted(map(str, smaller.collect())) and again != first


def test_materialized_country_results_equal_fresh_queries(spark, sf0001, tmp_dir):
    c, a, r = countries(spark, sf0001), airports(spark, sf0001), runways(spark, sf0001)
    root = os.path.join(tmp_dir, "by_country")
    sinks.materialize_country_results(spark, c, a, r, root)
    schema = sinks.country_results_table(spark, c, a, r).schema
    for ref, is_code in (("us", True), ("HM", True), ("union of meridian states", False)):
        stored = sinks.read_country_results(spark, c, root, schema, ref, is_code)
        fresh = country_query(spark, c, a, r, ref, is_code)
        assert sorted(map(str, stored.collect())) == sorted(map(str, fresh.collect()))
    assert sinks.read_country_results(spark, c, root, schema, "NOPE").count() == 0


def test_stored_country_results_for_unusual_codes(spark, tmp_dir):
    from airfield_analytics.schemas import AIRPORTS, COUNTRIES
    from airfield_analytics.sources import load_table
    from table_rows import airport, country, raw_airports, raw_countries, raw_runways, runway

    c = load_table(raw_countries(spark, [
        country(1, "ÜX", "Umlaut Land"),  # folded key has a non-ASCII letter
        country(2, "ZZ", "Empty Land"),  # known, but no airports
        country(3, "AA", "Plain Land"),
    ]), COUNTRIES)
    a = load_table(raw_airports(spark, [
        airport(10, "U1", "üx"), airport(11, "U2", "ÜX"), airport(12, "A1", "AA"),
    ]), AIRPORTS)
    r = load_table(raw_runways(spark, [runway(100, "U1", surface="ASP")]), RUNWAYS)
    root = os.path.join(tmp_dir, "by_country")
    sinks.materialize_country_results(spark, c, a, r, root)
    schema = sinks.country_results_table(spark, c, a, r).schema
    for ref in ("üx", "ZZ", "aa"):
        stored = sinks.read_country_results(spark, c, root, schema, ref)
        fresh = country_query(spark, c, a, r, ref)
        assert sorted(map(str, stored.collect())) == sorted(map(str, fresh.collect())), ref
    assert sinks.read_country_results(spark, c, root, schema, "üx").count() == 2
    empty = sinks.read_country_results(spark, c, root, schema, "ZZ").collect()
    assert [(r.country.code, r.airport, r.runways) for r in empty] == [("ZZ", None, [])]
    assert sinks.read_country_results(spark, c, root, schema, "NOPE").count() == 0


def test_query_json_omits_missing_fields_and_keeps_empty_lists(spark, sf0001, tmp_dir):
    c, a, r = countries(spark, sf0001), airports(spark, sf0001), runways(spark, sf0001)
    out = os.path.join(tmp_dir, "json")
    sinks.export_query_json(country_query(spark, c, a, r, "us"), out)
    docs = [json.loads(x.value) for x in spark.read.text(out).collect()]
    assert docs and all(set(d) == {"country", "airport", "runways"} for d in docs)
    assert any(d["runways"] == [] for d in docs)
    assert all(v is not None for d in docs for v in d["airport"].values())


def test_report_json_has_a_line_for_each_entry(spark, sf0001, tmp_dir):
    c, a, r = countries(spark, sf0001), airports(spark, sf0001), runways(spark, sf0001)
    out = os.path.join(tmp_dir, "rjson")
    sinks.export_report_json(report(c, a, r), out)
    rows = [json.loads(x.value) for x in spark.read.text(out).collect()]
    assert sum(r["section"] == "countriesWithHighestNumberOfAirports" for r in rows) == 10
    top = [r for r in rows if r["section"] == "mostCommonRunwayIdentifications" and r["rank"] == 1]
    assert top[0]["runwayId"] == "H1"


def test_raw_table_reads_whole_file(spark, sf0001):
    assert read_table(spark, sf0001, "runways").count() == 803


def test_uncommitted_batch_attempts_are_not_read(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, p) for p in ("src", "out", "ck"))
    _write_file(src, "part-1.parquet", _runway_table([_rw(1, "09"), _rw(2, "H1")]))
    streaming.run_runway_ident_counts(spark, src, out, ck)
    # An attempt that wrote its rows but never recorded itself, as a batch
    # that failed half way would leave behind.
    spark.createDataFrame([("09", 999), ("ZZ", 5)], "runwayId string, count bigint") \
        .write.parquet(os.path.join(out, "batch=7", "attempt=unrecorded"))
    got = {r.runwayId: r["count"] for r in streaming.read_current_counts(spark, out).collect()}
    assert got == {"09": 1, "H1": 1}


def test_airports_after_edits_stream_equals_batch_after_each_restart(spark, tmp_dir):
    from airfield_analytics.operators.edits import apply_edits
    from table_rows import airport, raw_airports

    base = raw_airports(spark, [airport(1, "A1", "AA"), airport(2, "A2", "BB"),
                                airport(3, "A3", "CC")])
    src, out, ck = (os.path.join(tmp_dir, p) for p in ("src", "out", "ck"))
    first = [_edit(10, 0, id=1, ident="A1", name="one"),
             _edit(11, 5, id=2, ident="A2", change="delete")]
    second = [_edit(12, -30, id=1, ident="A1", name="older"),  # made earlier: loses
              _edit(13, 20, id=4, ident="N4", name="new"),
              _edit(11, 5, id=2, ident="A2", change="delete")]  # re-delivered
    third = [_edit(14, 40, id=2, ident="A2", name="back", change="UPSERT")]
    seen = []
    for name, rows in (("a", first), ("b", second), ("c", third)):
        _write_file(src, f"{name}.parquet", _edit_table(rows))
        seen += rows
        got = streaming.run_airports_after_edits(spark, base, src, out, ck)
        want = apply_edits(base, spark.read.parquet(src))
        assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    final = {r.id: r.name for r in got.collect()}
    assert final == {1: "one", 2: "back", 3: "Field A3", 4: "new"}


def test_compaction_keeps_the_counts_and_later_batches(spark, tmp_dir):
    src, out, ck = (os.path.join(tmp_dir, p) for p in ("src", "out", "ck"))
    _write_file(src, "1.parquet", _runway_table([_rw(1, "09"), _rw(2, "H1")]))
    _write_file(src, "2.parquet", _runway_table([_rw(3, "09"), _rw(4, "18")]))
    streaming.run_runway_ident_counts(spark, src, out, ck, max_files_per_trigger=1)
    before = sorted(map(tuple, streaming.read_current_counts(spark, out).collect()))
    assert streaming.compact_counts(spark, out) == 1
    after = sorted(map(tuple, streaming.read_current_counts(spark, out).collect()))
    assert before == after == [("09", 2), ("18", 1), ("H1", 1)]
    _write_file(src, "3.parquet", _runway_table([_rw(5, "H1"), _rw(6, "27")]))
    got = streaming.run_runway_ident_counts(spark, src, out, ck)
    assert sorted(map(tuple, got.collect())) == [("09", 2), ("18", 1), ("27", 1), ("H1", 2)]
    assert streaming.compact_counts(spark, out) == 2
    assert sorted(map(tuple, streaming.read_current_counts(spark, out).collect())) == [
        ("09", 2), ("18", 1), ("27", 1), ("H1", 2)]
