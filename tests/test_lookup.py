"""Case-insensitive matching and country lookups."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from airfield_analytics.functions import case_fold, case_variants, fold_table, fold_text
from airfield_analytics.operators import lookup
from airfield_analytics.schemas import COUNTRIES
from airfield_analytics.sources import load_table
from table_rows import country, raw_countries

SAMPLES = ["İ", "I", "ı", "i", "ς", "σ", "Σ", "ß", "ẞ", "ſ", "s", "S", "K", "k", "K",
           "Å", "å", "Å", "µ", "μ", "Ǆ", "ǅ", "ǆ", "é", "É", "ё", "Ё", "a", "Ω", "ω", "Ω"]


def test_fold_table_agrees_with_the_jvm_per_character(spark):
    jchar = spark.sparkContext._jvm.java.lang.Character
    table = fold_table(spark)
    for cp in itertools.chain(range(0, 0x2200), range(0xFB00, 0xFB10), range(0x10400, 0x10450)):
        expected = jchar.toLowerCase(jchar.toUpperCase(cp))
        assert table.get(cp, cp) == expected, hex(cp)


def test_fold_equality_is_java_equals_ignore_case(spark):
    # StringUtils.equalsIgnoreCase delegates to String.regionMatches(true, ...),
    # the JVM's own character-wise case-insensitive comparison.
    string_utils = spark.sparkContext._jvm.org.apache.commons.lang3.StringUtils
    for a, b in itertools.product(SAMPLES, repeat=2):
        expected = string_utils.equalsIgnoreCase(a, b)
        assert (fold_text(spark, a) == fold_text(spark, b)) == expected, (a, b)


def test_case_fold_column_matches_driver_fold(spark):
    words = ["İskarya", "ISKARYA", "ıskarya", "Νήσοι Σελήνης", "νήσοι σελήνησ", "Straße", "PERÚ"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(case_fold(spark, "w")).collect()]
    assert got == [fold_text(spark, w) for w in words]
    assert len(set(got[:3])) == 1 and got[3] == got[4]


def test_case_variants_cover_every_match(spark):
    variants = case_variants(spark, "us")
    assert set(variants) == {"us", "uS", "Us", "US", "uſ", "Uſ"}
    assert case_variants(spark, "a" * 40) is None


def _countries(spark):
    raw = raw_countries(
        spark,
        [
            country(10, "US", "Union of Meridian States"),
            country(11, "PE", "Perú"),
            country(12, "TK", "İskarya", keywords="Iskaria"),
            country(12, "TK", "İskarya", keywords="Iskaria"),
            country(13, "GM", "Nerlinselro"),
            country(14, "SH", "NERLINSELRO"),
            country(15, "NA", "Namibia"),
            country(16, "na", "North Atlantis"),
            country(17, "GK", "Νήσοι Σελήνης"),
        ],
    )
    return load_table(raw, COUNTRIES)


def _ids(df):
    return [r.id for r in df.collect()]


def test_lookup_by_code_ignores_case(spark):
    c = _countries(spark)
    assert _ids(lookup.country_by_code(spark, c, "us")) == [10]
    assert _ids(lookup.country_by_code(spark, c, "uS")) == [10]
    assert _ids(lookup.country_by_code(spark, c, "NOPE")) == []
    # Two countries whose codes only differ in case: lowest code wins.
    assert _ids(lookup.country_by_code(spark, c, "Na")) == [15]


def test_lookup_by_name_rules(spark):
    c = _countries(spark)
    assert _ids(lookup.country_by_name(spark, c, "PERÚ")) == [11]
    assert _ids(lookup.country_by_name(spark, c, "Peru")) == []  # accents count
    assert _ids(lookup.country_by_name(spark, c, "Per")) == []  # no prefix match
    assert _ids(lookup.country_by_name(spark, c, " Perú")) == []  # no trimming
    assert _ids(lookup.country_by_name(spark, c, "Iskaria")) == []  # keywords unused
    assert _ids(lookup.country_by_name(spark, c, "PE")) == []  # a code is not a name
    assert _ids(lookup.country_by_name(spark, c, "iskarya")) == [12]  # İ matches i; one row
    assert _ids(lookup.country_by_name(spark, c, "ıSKARYA")) == [12]
    assert _ids(lookup.country_by_name(spark, c, "νήσοι σελήνησ")) == [17]  # final sigma
    assert _ids(lookup.country_by_name(spark, c, "nerlinselro")) == [13]  # lowest code GM


def test_find_country_defaults_to_code(spark):
    c = _countries(spark)
    assert _ids(lookup.find_country(spark, c, "pe")) == [11]
    assert _ids(lookup.find_country(spark, c, "pe", is_code=False)) == []


def test_country_name_collisions(spark):
    got = sorted(tuple(r) for r in lookup.country_name_collisions(spark, _countries(spark)).collect())
    assert got == [("code", 15, 16, 15), ("name", 13, 14, 13)]


def test_collisions_brute_force_on_odd_countries(spark, odd):
    from airfield_analytics.sources import countries

    c = countries(spark, odd)
    rows = {r.id: r for r in c.collect()}
    expected = set()
    for kind in ("name", "code"):
        for a, b in itertools.combinations(sorted(rows), 2):
            fa, fb = fold_text(spark, rows[a][kind]), fold_text(spark, rows[b][kind])
            if fa == fb:
                group = [r for r in rows.values() if fold_text(spark, r[kind]) == fa]
                winner = min(group, key=lambda r: (r.code, r.id)).id
                expected.add((kind, a, b, winner))
    got = {tuple(r) for r in lookup.country_name_collisions(spark, c).collect()}
    assert got == expected


def test_airports_of_a_country_match_code_ignoring_case(spark):
    from table_rows import airport, raw_airports
    from airfield_analytics.schemas import AIRPORTS

    a = load_table(
        raw_airports(spark, [airport(1, "A", "PE"), airport(2, "B", "pe"), airport(3, "C", "PEX"),
                             airport(4, "D", "US")]),
        AIRPORTS,
    )
    got = lookup.airports_of_country(spark, _countries(spark), a, "PE").collect()
    assert sorted(r.id for r in got) == [1, 2]
    assert {r.country.code for r in got} == {"PE"}
