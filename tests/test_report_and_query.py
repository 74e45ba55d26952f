"""The report, its sections and the country query on small hand-built tables."""

from __future__ import annotations

import pytest

from airfield_analytics.operators import aggregates, joins, topk
from airfield_analytics.plans import country_query, report, report_sections
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS
from airfield_analytics.sources import load_table
from table_rows import airport, country, raw_airports, raw_countries, raw_runways, runway


@pytest.fixture(scope="module")
def tables(spark):
    countries = load_table(
        raw_countries(
            spark,
            [
                country(1, "VE", "Venezuela"),
                country(2, "AA", "Alpha"),
                country(3, "ZZ", "Nowhere"),  # no airports
                country(4, "BB", "Bravo"),  # airports but no runways
                country(5, "CC", "Charlie"),  # runways without surface
                country(6, "DD", "Delta"),
                country(6, "DD", "Delta"),  # identical repeated row
            ],
        ),
        COUNTRIES,
    )
    airports = load_table(
        raw_airports(
            spark,
            [
                airport(10, "V1", "VE"),
                airport(11, "V2", "VE", type="closed"),
                airport(12, "V3", "ve"),  # lower-case code: query yes, report no
                airport(13, "V4", "VE"),
                airport(13, "V4", "VE"),  # repeated airport row
                airport(20, "A1", "AA"),
                airport(30, "B1", "BB"),
                airport(40, "C1", "CC"),
                airport(50, "D1", "DD"),
                airport(60, "Q1", "QQ"),  # unknown country
            ],
        ),
        AIRPORTS,
    )
    runways = load_table(
        raw_runways(
            spark,
            [
                runway(100, "V1", surface="ASP", le_ident="09"),
                runway(101, "V1", surface="asp", le_ident="9"),
                runway(102, "V2", surface="ASP ", le_ident="09", closed="1"),
                runway(103, "V3", surface="GRASS", le_ident="H1"),
                runway(104, "V4", surface="ASP", le_ident="H1"),
                runway(105, "A1", surface="TURF", le_ident="H1"),
                runway(106, "C1", surface="", le_ident="18"),
                runway(107, "C1", le_ident=""),
                runway(108, "ORPHAN", surface="ICE", le_ident="H1"),  # unknown airport
                runway(109, "D1", surface="DIRT", le_ident="08 "),
                runway(110, "Q1", surface="SAND", le_ident="08"),
            ],
        ),
        RUNWAYS,
    )
    return countries, airports, runways


def test_country_counts_match_codes_exactly_and_keep_zeros(tables):
    countries, airports, _ = tables
    got = {(r.country.code, r.country.id): r["count"] for r in
           joins.country_airport_counts(countries, airports).collect()}
    # VE: 10, 11, 13, 13 (repeat counts twice); "ve" is not VE; ZZ has none.
    assert got == {("VE", 1): 4, ("AA", 2): 1, ("ZZ", 3): 0, ("BB", 4): 1, ("CC", 5): 1,
                   ("DD", 6): 1}
    rows = joins.country_airport_counts(countries, airports).collect()
    assert len(rows) == 7  # one row per country row, repeats kept


def test_top_and_bottom_lists_rank_with_ties_by_code(tables):
    countries, airports, _ = tables
    counts = joins.country_airport_counts(countries, airports)
    top = [(r["rank"], r.country.code, r["count"]) for r in topk.most_airports(counts, 3).collect()]
    assert top == [(1, "VE", 4), (2, "AA", 1), (3, "BB", 1)]
    bottom = [(r["rank"], r.country.code) for r in topk.fewest_airports(counts, 2).collect()]
    assert bottom == [(1, "ZZ"), (2, "AA")]
    # Fewer rows than k gives them all.
    assert topk.most_airports(counts, 50).count() == 7


def _surfaces(rows):
    """``{code: surfaces}`` from one row per country and surface."""
    found = {}
    for r in rows:
        found.setdefault(r.country.code, []).append(r.surface)
    return {code: sorted(s for s in v if s is not None) for code, v in found.items()}


def test_surfaces_per_country(tables):
    rows = aggregates.surfaces_per_country(*tables).collect()
    got = _surfaces(rows)
    # Case and trailing spaces make different types; V3 ("ve") is left out;
    # BB has no runways (absent); CC has runways without surface ([]);
    # the repeated DD row merges; unknown airports and countries drop out.
    assert got == {"VE": ["ASP", "ASP ", "asp"], "AA": ["TURF"], "CC": [], "DD": ["DIRT"]}
    assert len(rows) == 6  # a country without stated surfaces has one row


def test_surfaces_per_country_with_a_hot_ident(spark):
    countries = load_table(
        raw_countries(
            spark,
            [country(1, "AA", "Alpha"), country(2, "BB", "Bravo"),
             country(3, "CC", "Charlie"), country(4, "DD", "Delta")],
        ),
        COUNTRIES,
    )
    airports = load_table(
        raw_airports(
            spark,
            [
                airport(1, "HOT", "AA"),
                airport(1, "HOT", "AA"),  # repeated airport row
                airport(2, "TWO", "BB"),
                airport(3, "TWO", "CC"),  # the same ident filed under a second country
                airport(4, "NUL", "DD"),
            ],
        ),
        AIRPORTS,
    )
    spellings = ["ASP", "asp", None, "GRS", "ASP "]
    rows = [runway(i, "HOT", surface=spellings[i % 5]) for i in range(500)]
    rows += [runway(7, "HOT", surface="ASP")] * 3  # repeated runway rows
    rows += [runway(900, "TWO", surface="DIRT"), runway(901, "NUL"), runway(902, "NUL", surface="")]
    runways = load_table(raw_runways(spark, rows), RUNWAYS)

    got = _surfaces(aggregates.surfaces_per_country(countries, airports, runways).collect())

    # Brute force over the same rows: every surface of every runway whose
    # ident names an airport of the country.
    idents = {}
    for a in airports.collect():
        idents.setdefault(a.isoCountry, set()).add(a.identifier)
    want = {}
    for r in runways.collect():
        for code, names in idents.items():
            if r.airportIdentifier in names:
                want.setdefault(code, set())
                if r.surface is not None:
                    want[code].add(r.surface)
    assert got == {code: sorted(s) for code, s in want.items()}
    assert got["AA"] == ["ASP", "ASP ", "GRS", "asp"]
    assert got["BB"] == got["CC"] == ["DIRT"]
    assert got["DD"] == []


def test_runway_ident_counts_are_exact_text(tables):
    _, _, runways = tables
    got = {r.runwayId: r["count"] for r in aggregates.runway_ident_counts(runways).collect()}
    assert got == {"09": 2, "9": 1, "H1": 4, "18": 1, "08 ": 1, "08": 1}
    top = [tuple(r) for r in topk.common_runway_idents(aggregates.runway_ident_counts(runways), 3)
           .collect()]
    assert top == [(1, "H1", 4), (2, "09", 2), (3, "08", 1)]


def test_report_rows(tables):
    rows = report(*tables, k=2).collect()

    def ranked(section, name):
        return [(r["rank"], name(r), r["count"]) for r in rows if r.section == section]

    assert sorted(ranked("countriesWithHighestNumberOfAirports", lambda r: r.country.code)) == [
        (1, "VE", 4), (2, "AA", 1)]
    assert sorted(ranked("countriesWithLowestNumberOfAirports", lambda r: r.country.code)) == [
        (1, "ZZ", 0), (2, "AA", 1)]
    assert sorted(ranked("mostCommonRunwayIdentifications", lambda r: r.runwayId)) == [
        (1, "H1", 4), (2, "09", 2)]
    assert _surfaces(r for r in rows if r.section == "runwaysPerCountry") == {
        "VE": ["ASP", "ASP ", "asp"], "AA": ["TURF"], "CC": [], "DD": ["DIRT"]}


def test_report_sections_equal_the_report(tables):
    sections = report_sections(*tables, k=2)
    assert sum(df.count() for df in sections.values()) == report(*tables, k=2).count()


def test_report_on_empty_tables_has_no_rows(tables):
    assert report(*(t.limit(0) for t in tables)).collect() == []


def test_runways_with_their_airport_and_country(tables):
    countries, airports, runways = tables
    pairs = joins.airport_runways(airports, runways)
    got = sorted((r.airport.id, r.runway.id) for r in pairs.collect())
    assert got == [(10, 100), (10, 101), (11, 102), (12, 103), (13, 104), (13, 104), (20, 105),
                   (40, 106), (40, 107), (50, 109), (60, 110)]
    with_country = sorted((r.country.code, r.runway.id)
                          for r in joins.country_runways(countries.dropDuplicates(), pairs).collect())
    assert with_country == [("AA", 105), ("CC", 106), ("CC", 107), ("DD", 109), ("VE", 100),
                            ("VE", 101), ("VE", 102), ("VE", 104), ("VE", 104)]


def test_country_query_rows(spark, tables):
    countries, airports, runways = tables
    rows = country_query(spark, countries, airports, runways, "ve").collect()
    got = sorted((r.airport.id, [rw.id for rw in r.runways]) for r in rows)
    # Lower-case "ve" airport included; the repeated airport row repeats with
    # its full runway list; runways ordered by id.
    assert got == [(10, [100, 101]), (11, [102]), (12, [103]), (13, [104]), (13, [104])]
    assert {r.country.code for r in rows} == {"VE"}


def test_country_query_by_name_equals_by_code(spark, tables):
    by_code = country_query(spark, *tables, "VE").collect()
    by_name = country_query(spark, *tables, "venezuela", is_code=False).collect()
    assert sorted(map(str, by_code)) == sorted(map(str, by_name))


def test_country_query_airport_without_runways_and_unknown_country(spark, tables):
    rows = country_query(spark, *tables, "BB").collect()
    assert [(r.airport.id, r.runways) for r in rows] == [(30, [])]
    assert country_query(spark, *tables, "NOPE").count() == 0
    # A known country without airports is told from an unknown one.
    for ref, is_code in (("zz", True), ("nowhere", False)):
        rows = country_query(spark, *tables, ref, is_code).collect()
        assert [(r.country.code, r.airport, r.runways) for r in rows] == [("ZZ", None, [])]


def test_unknown_country_airports(spark, tables):
    from airfield_analytics.operators import quality

    countries, airports, _ = tables
    got = sorted(tuple(r) for r in quality.unknown_country_airports(spark, countries, airports)
                 .collect())
    # "ve" is found by the case-insensitive query; "QQ" by nothing.
    assert got == [(12, "V3", "ve", True), (60, "Q1", "QQ", False)]


def test_unknown_country_airports_brute_force(spark, odd):
    from airfield_analytics.functions import fold_text
    from airfield_analytics.operators import quality
    from airfield_analytics.sources import airports, countries

    c, a = countries(spark, odd), airports(spark, odd)
    codes = {r.code for r in c.collect()}
    folded = {fold_text(spark, x) for x in codes}
    want = sorted((r.id, r.identifier, r.isoCountry, fold_text(spark, r.isoCountry) in folded)
                  for r in a.collect() if r.isoCountry not in codes)
    got = sorted(tuple(r) for r in quality.unknown_country_airports(spark, c, a).collect())
    assert got == want and any(x[3] for x in want) and not all(x[3] for x in want)


def test_orphan_and_stale_runways(spark, tables):
    from airfield_analytics.operators import quality

    _, airports, runways = tables
    orphans = sorted(r.id for r in quality.orphan_runways(airports, runways).collect())
    assert orphans == [108]
    # Every test runway refers to airport 1, so all runways of known airports
    # other than airport 1 are stale.
    stale = sorted(r.id for r in quality.stale_airport_refs(airports, runways).collect())
    assert stale == [100, 101, 102, 103, 104, 105, 106, 107, 109, 110]


def test_continent_mismatches_on_known_rows(spark):
    from airfield_analytics.operators import quality

    countries = load_table(raw_countries(spark, [country(1, "AA", "Alpha"), country(2, "BB", "Bravo")]), COUNTRIES)
    own = {r.code: r.continent for r in countries.collect()}
    airports = load_table(raw_airports(spark, [
        airport(1, "A1", "AA", continent=own["AA"]), airport(2, "A2", "AA", continent="XX"),
        airport(3, "B1", "BB", continent="XX"), airport(4, "Q1", "QQ", continent="XX"),
    ]), AIRPORTS)
    assert sorted(r.id for r in quality.continent_mismatches(countries, airports).collect()) == [2, 3]
