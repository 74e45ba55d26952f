"""Randomized checks against brute-force Python versions of the same rules."""

from __future__ import annotations

import collections
import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from airfield_analytics.operators import aggregates, edits, topk
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS
from airfield_analytics.sources import load_table
from table_rows import (
    airport,
    country,
    raw_airports,
    raw_countries,
    raw_edits,
    raw_runways,
    runway,
)

T0 = dt.datetime(2026, 1, 1)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

edit_rows = st.lists(
    st.tuples(
        st.integers(1, 60),  # edit id
        st.integers(0, 500),  # minutes after the start
        st.sampled_from(["upsert", "delete", "UPSERT", "Delete", None]),
        st.integers(1, 8),  # airport id
    ),
    min_size=1,
    max_size=40,
)


def _edits(rows):
    # Copies share their edit id and carry the same values.
    by_id = {}
    for eid, minutes, change, aid in rows:
        by_id.setdefault(eid, {"edit_id": eid, "edited_at": T0 + dt.timedelta(minutes=minutes),
                               "change": change, "id": aid, "ident": f"A{aid}"})
    return [by_id[eid] for eid, *_ in rows]


@SETTINGS
@given(rows=edit_rows, ranges=st.integers(1, 9))
def test_late_edits_property(spark, rows, ranges):
    feed = _edits(rows)
    got = {r.edit_id: r.lateness_us for r in
           edits.late_edits(raw_edits(spark, feed), ranges=ranges).collect()}
    want, best = {}, None
    for e in sorted({e["edit_id"]: e for e in feed}.values(), key=lambda e: e["edit_id"]):
        if best is not None and e["edited_at"] < best:
            want[e["edit_id"]] = (best - e["edited_at"]) // dt.timedelta(microseconds=1)
        best = e["edited_at"] if best is None else max(best, e["edited_at"])
    assert got == want


idents = st.sampled_from(["09", "9", "09 ", "H1", "h1", "18", "", None, "27L"])
surfaces = st.sampled_from(["ASP", "asp", " ASP", "ASP ", "Turf", "TURF", "", None, "GRVL", "ß"])


@SETTINGS
@given(rows=st.lists(st.tuples(idents, surfaces, st.sampled_from(["100", "abc", "", None])),
                     max_size=50),
       k=st.integers(1, 5))
def test_runway_counts_property(spark, rows, k):
    raw = raw_runways(spark, [runway(i, "A", le_ident=le, surface=s, length_ft=ln)
                              for i, (le, s, ln) in enumerate(rows)])
    typed = load_table(raw, RUNWAYS)
    kept = [(le, s) for le, s, ln in rows if ln in ("100", "", None)]
    counts = collections.Counter(le for le, _ in kept if le not in ("", None))
    got = {r.runwayId: r["count"] for r in aggregates.runway_ident_counts(typed).collect()}
    assert got == dict(counts)

    top = [(r["rank"], r.runwayId, r["count"]) for r in
           topk.common_runway_idents(aggregates.runway_ident_counts(typed), k).collect()]
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
    assert top == [(i + 1, ident, c) for i, (ident, c) in enumerate(ranked)]

    groups = collections.defaultdict(list)
    for _, s in kept:
        if s not in ("", None):
            groups[s.strip().upper()].append(s)
    want = {n: (sorted(set(v)), len(v)) for n, v in groups.items() if len(set(v)) >= 2}
    got_v = {r.norm: (r.variants, r.runways) for r in
             aggregates.surface_spelling_variants(typed).collect()}
    assert got_v == want


TRICKY = "aAiIİıkKKsSſßẞσςΣµμÅåǅǄǆéÉёЁ ."


@SETTINGS
@given(pairs=st.lists(st.tuples(st.text(TRICKY, max_size=4), st.text(TRICKY, max_size=4)),
                      min_size=1, max_size=40))
def test_fold_matches_jvm_equals_ignore_case(spark, pairs):
    from airfield_analytics.functions import case_fold, fold_text

    # StringUtils.equalsIgnoreCase delegates to String.regionMatches(true, ...).
    string_utils = spark.sparkContext._jvm.org.apache.commons.lang3.StringUtils
    for a, b in pairs:
        assert (fold_text(spark, a) == fold_text(spark, b)) == string_utils.equalsIgnoreCase(a, b)
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(case_fold(spark, "a") == case_fold(spark, "b")).collect()]
    assert got == [fold_text(spark, a) == fold_text(spark, b) for a, b in pairs]


codes = st.sampled_from(["AA", "aa", "BB", "CC"])
airport_idents = st.sampled_from(["X1", "X2", "x1", "Y3"])


@SETTINGS
@given(
    country_rows=st.lists(st.tuples(st.integers(1, 4), codes), min_size=1, max_size=6),
    airport_rows=st.lists(st.tuples(st.integers(1, 6), airport_idents, codes), max_size=8),
    runway_rows=st.lists(st.tuples(st.integers(1, 30), airport_idents, surfaces), max_size=25),
)
def test_surfaces_per_country_property(spark, country_rows, airport_rows, runway_rows):
    # Repeated rows, idents under several countries and codes differing only
    # in case all occur; countries with the same id are exact copies.
    c_by_id = {cid: code for cid, code in country_rows}
    countries = load_table(
        raw_countries(spark, [country(cid, c_by_id[cid], f"Land {cid}") for cid, _ in country_rows]),
        COUNTRIES,
    )
    airports = load_table(
        raw_airports(spark, [airport(aid, ident, code) for aid, ident, code in airport_rows]),
        AIRPORTS,
    )
    runways = load_table(
        raw_runways(spark, [runway(rid, ident, surface=s) for rid, ident, s in runway_rows]),
        RUNWAYS,
    )
    got = {}
    for r in aggregates.surfaces_per_country(countries, airports, runways).collect():
        of = got.setdefault((r.country.id, r.country.code), [])
        if r.surface is not None:
            of.append(r.surface)
    got = {k: sorted(v) for k, v in got.items()}
    want = {}
    for cid, code in c_by_id.items():
        idents = {ident for _, ident, acode in airport_rows if acode == code}
        found = [s for _, ident, s in runway_rows if ident in idents]
        if found:
            want[(cid, code)] = sorted({s for s in found if s not in (None, "")})
    assert got == want
