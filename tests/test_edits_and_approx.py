"""The late-edit scan and the approximate frequent identifiers."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from airfield_analytics.operators import aggregates, edits
from airfield_analytics.sources import airport_edits, runways
from table_rows import raw_edits

T0 = dt.datetime(2026, 1, 1, 0, 0, 0)


def _feed(n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + dt.timedelta(seconds=60 * i + rng.randint(-30, 30))
        if rng.random() < 0.1:
            t -= dt.timedelta(hours=rng.randint(1, 5))  # arrives late
        rows.append({"edit_id": 1000 + i, "edited_at": t, "change": "upsert", "id": i % 37,
                     "ident": f"X{i % 37}"})
        if rng.random() < 0.05:
            rows.append(dict(rows[-1]))  # re-delivered copy
        if rng.random() < 0.05 and i:
            rows.append({**rows[-1], "edit_id": 1000 + i + 100000})
    # An edit sharing its time with the edit received just before it.
    rows.append({"edit_id": 5000, "edited_at": rows[-1]["edited_at"], "change": "upsert",
                 "id": 1, "ident": "X1"})
    return rows


def _late_brute_force(rows):
    seen = {}
    for r in rows:
        seen[r["edit_id"]] = r
    out = {}
    best = None
    for eid in sorted(seen):
        r = seen[eid]
        if best is not None and r["edited_at"] < best:
            out[eid] = (r["id"], r["edited_at"], (best - r["edited_at"]) // dt.timedelta(microseconds=1))
        best = r["edited_at"] if best is None else max(best, r["edited_at"])
    return out


@pytest.mark.parametrize("ranges", [1, 3, 8, 50])
def test_late_edits_equal_a_sequential_scan(spark, ranges):
    rows = _feed()
    df = raw_edits(spark, rows)
    got = {r.edit_id: (r.id, r.edited_at, r.lateness_us)
           for r in edits.late_edits(df, ranges=ranges).collect()}
    assert got == _late_brute_force(rows)
    assert got  # the feed does have late edits


def test_late_edits_on_real_feed_are_late(spark, odd):
    df = edits.late_edits(airport_edits(spark, odd))
    assert df.where(F.col("lateness_us") <= 0).count() == 0
    assert df.select("edit_id").distinct().count() == df.count()


def _check_heavy_hitters(got, exact, support=0.01, error=0.001):
    n = sum(exact.values())
    for ident, c in exact.items():
        if c >= support * n:
            assert ident in got, ident
    for ident, c in got.items():
        assert exact.get(ident, 0) >= support * n / 2, ident
        assert abs(c - exact[ident]) <= error * n, ident


def test_approx_top_idents_guarantees_on_skewed_rows(spark):
    rng = random.Random(3)
    idents = ["H1"] * 3000 + ["09"] * 500 + ["9"] * 120 + ["09 "] * 90
    idents += [f"R{rng.randint(0, 5000)}" for _ in range(6000)]
    idents += [None] * 200
    df = spark.createDataFrame([(i,) for i in idents], "leIdent string").repartition(7)
    got = {r.runwayId: r["count"] for r in aggregates.approx_top_runway_idents(df).collect()}
    exact = {}
    for i in idents:
        if i is not None:
            exact[i] = exact.get(i, 0) + 1
    _check_heavy_hitters(got, exact)
    assert "H1" in got and "09" in got and "9" in got and "09 " in got


def test_approx_top_idents_on_runways(spark, sf001):
    rw = runways(spark, sf001)
    got = {r.runwayId: r["count"] for r in aggregates.approx_top_runway_idents(rw).collect()}
    exact = {r.runwayId: r["count"] for r in aggregates.runway_ident_counts(rw).collect()}
    _check_heavy_hitters(got, exact)


def test_approx_top_idents_rejects_too_small_sketch(spark):
    df = spark.createDataFrame([("a",)], "leIdent string")
    with pytest.raises(ValueError):
        aggregates.approx_top_runway_idents(df, support=1e-6)


@pytest.mark.parametrize("support", [0.0005, 0.001, 0.0015, 0.01])
def test_approx_top_idents_keep_their_promises_for_any_support(spark, support):
    rng = random.Random(5)
    idents = [f"R{int(rng.paretovariate(0.6)) % 20_000}" for _ in range(60_000)]
    df = spark.createDataFrame([(i,) for i in idents], "leIdent string").repartition(5)
    got = {r.runwayId: r["count"] for r in aggregates.approx_top_runway_idents(df, support).collect()}
    exact = {}
    for i in idents:
        exact[i] = exact.get(i, 0) + 1
    n = len(idents)
    assert all(i in got for i, c in exact.items() if c >= support * n)
    assert all(exact[i] >= support * n / 2 and abs(c - exact[i]) <= 0.001 * n for i, c in got.items())


def test_ranges_stay_even_when_one_edit_is_delivered_thousands_of_times(spark):
    feed = raw_edits(spark, _feed(1000))
    again = spark.createDataFrame([(1500,)] * 9000, "edit_id long")
    bounds = edits.receipt_ranges(feed.select("edit_id").union(again), 8)
    sizes = [b - a for a, b in zip([1000, *bounds], [*bounds, 2000])]
    assert len(bounds) == 7 and max(sizes) < 2 * min(sizes)


def _apply_brute_force(airport_rows, edit_rows):
    current = {}
    for r in airport_rows:
        current.setdefault(r["id"], dict(r, edit_id=None, edited_at=None))
    by_id = {}
    for e in {e["edit_id"]: e for e in edit_rows}.values():
        if (e.get("change") or "").lower() not in ("upsert", "delete"):
            continue
        best = by_id.get(e["id"])
        if best is None or (e["edited_at"], e["edit_id"]) > (best["edited_at"], best["edit_id"]):
            by_id[e["id"]] = e
    for aid, e in by_id.items():
        if e["change"].lower() == "delete":
            current.pop(aid, None)
        else:
            current[aid] = {k: v for k, v in e.items() if k != "change"}
    return current


def test_apply_edits_equals_a_sequential_replay(spark):
    from table_rows import airport, raw_airports

    airport_rows = [airport(1, "A1", "AA"), airport(1, "A1", "AA"), airport(2, "A2", "BB"),
                    airport(3, "A3", "CC"), airport(4, "A4", "DD"), airport(5, "A5", "EE")]
    t = T0
    edit_rows = [
        # Same instant: the edit received later wins.
        {"edit_id": 10, "edited_at": t, "change": "upsert", "id": 1, "ident": "A1", "name": "x"},
        {"edit_id": 11, "edited_at": t, "change": "UPSERT", "id": 1, "ident": "A1", "name": "y"},
        # Deleted, then re-added later (received first).
        {"edit_id": 13, "edited_at": t + dt.timedelta(hours=2), "change": "upsert", "id": 2,
         "ident": "A2", "name": "back"},
        {"edit_id": 14, "edited_at": t + dt.timedelta(hours=1), "change": "Delete", "id": 2,
         "ident": "A2"},
        # Deleted for good; its re-delivered copy changes nothing.
        {"edit_id": 15, "edited_at": t, "change": "delete", "id": 3, "ident": "A3"},
        {"edit_id": 15, "edited_at": t, "change": "delete", "id": 3, "ident": "A3"},
        # Unknown change: ignored.
        {"edit_id": 16, "edited_at": t, "change": None, "id": 4, "ident": "A4", "name": "?"},
        # A new airport.
        {"edit_id": 17, "edited_at": t, "change": "upsert", "id": 9, "ident": "N9", "name": "new"},
    ]
    got = {r["id"]: r.asDict() for r in
           edits.apply_edits(raw_airports(spark, airport_rows), raw_edits(spark, edit_rows)).collect()}
    want = _apply_brute_force(airport_rows, edit_rows)
    assert sorted(got) == sorted(want) == [1, 2, 4, 5, 9]
    for aid in want:
        for k in ("ident", "name", "edit_id"):
            assert got[aid][k] == want[aid].get(k), (aid, k)


def test_late_edits_with_a_hot_group_of_copies(spark):
    rows = _feed(n=300, seed=11)
    hot = dict(rows[5])
    rows += [dict(hot) for _ in range(3000)]  # one edit delivered 3,000 more times
    df = raw_edits(spark, rows)
    result = edits.late_edits(df, ranges=8)
    got = {r.edit_id: (r.id, r.edited_at, r.lateness_us) for r in result.collect()}
    assert got == _late_brute_force(rows)
    plan = result._jdf.queryExecution().executedPlan().toString()
    # Copies are combined in each task before the first shuffle.
    first_exchange = plan.rfind("Exchange hashpartitioning(edit_id")
    assert first_exchange != -1
    assert "partial_first" in plan[first_exchange:]
