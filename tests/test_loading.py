"""Typing, validation, quarantine and CSV reading of the raw tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from airfield_analytics import functions as fn
from airfield_analytics.operators import validate
from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS
from airfield_analytics.sources import (
    MissingHeaderError,
    RejectedRowsError,
    UnfinishedLoadError,
    load_table,
    read_quarantine,
    scan_csv,
    write_csv,
)
from table_rows import airport, country, raw_airports, raw_countries, raw_runways, runway


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_parse_double_follows_java_number_syntax(spark):
    values = [" 45.25", "1.5e3", "3,200", "abc", " ", "", None, "-", "N/A", "12 ft",
              "1d", "inf", "nan", "NaN", "-Infinity", ".5"]
    got = dict(_one_col(spark, values).select("v", fn.parse_double("v").alias("d")).collect())
    assert got[" 45.25"] == 45.25
    assert got["1.5e3"] == 1500.0
    assert got["1d"] == 1.0
    assert got[".5"] == 0.5
    assert got["-Infinity"] == float("-inf")
    assert got["NaN"] != got["NaN"]  # NaN parses
    for bad in ("3,200", "abc", " ", "", None, "-", "N/A", "12 ft", "inf", "nan"):
        assert got[bad] is None, bad


def test_parse_long_rejects_fractions_and_padding(spark):
    values = ["12", "-3", "+4", "1.0", " 1", "x", "", "99999999999999999999"]
    got = dict(_one_col(spark, values).select("v", fn.parse_long("v").alias("n")).collect())
    assert got == {"12": 12, "-3": -3, "+4": 4, "1.0": None, " 1": None, "x": None, "": None,
                   "99999999999999999999": None}


def test_flags_and_keywords(spark):
    df = spark.createDataFrame(
        [("yes", "1", "Brasil, Brasilian"), ("YES", "true", ",a,,a,"), ("yes ", "", None),
         (None, None, ""), ("Yes", "TRUE", "x")],
        "s string, l string, k string",
    )
    got = df.select(fn.yes_flag("s"), fn.one_flag("l"), fn.keyword_list("k")).collect()
    assert [tuple(r) for r in got] == [
        (True, True, ["Brasil", " Brasilian"]),
        (True, False, ["a", "a"]),
        (False, False, []),
        (False, False, []),
        (True, False, ["x"]),
    ]


def test_blank_to_null_keeps_a_single_space(spark):
    got = _one_col(spark, ["", " ", None, "x"]).select(fn.blank_to_null("v")).collect()
    assert [r[0] for r in got] == [None, " ", None, "x"]


def test_violations_name_each_broken_rule(spark):
    raw = raw_airports(
        spark,
        [
            airport(1, "A1", "US"),
            airport(2, "", "US", type="", latitude_deg="N/A", elevation_ft="abc"),
            airport(3, "A3", "", longitude_deg=None, elevation_ft=" "),
            airport(4, "A4", "US", latitude_deg=" 45.25", elevation_ft=""),
        ],
    )
    rows = {r["id"]: sorted(r["violations"]) for r in
            validate.checked(raw, AIRPORTS).select("id", "violations").collect()}
    assert rows[1] == []
    assert rows[2] == ["airportType is empty", "elevation is not a number: abc",
                       "identifier is empty", "latitude is not a number: N/A"]
    assert rows[3] == ["elevation is not a number:  ", "isoCountry is empty", "longitude is empty"]
    assert rows[4] == []


def test_validate_tables_lists_every_violation_of_every_table(spark):
    raws = {
        "countries": raw_countries(spark, [country(1, "AA", "A"), country(2, "BB", "B", wiki="")]),
        "airports": raw_airports(spark, [airport(10, "X", "AA", name="")]),
        "runways": raw_runways(spark, [runway(20, "", length_ft="3,200"), runway(21, "X")]),
    }
    got = sorted((r.table, r.id, r.violation) for r in validate.validate_tables(raws).collect())
    assert got == [
        ("airports", 10, "name is empty"),
        ("countries", 2, "wikipediaLink is empty"),
        ("runways", 20, "airportIdentifier is empty"),
        ("runways", 20, "length is not a number: 3,200"),
    ]


def test_load_binds_columns_by_name_not_position(spark):
    raw = raw_countries(spark, [country(1, "AA", "Alpha", keywords="a,b")])
    shuffled = raw.select("keywords", "name", F.lit("x").alias("extra"), "id",
                          "wikipedia_link", "continent", "code")
    a = load_table(raw, COUNTRIES).collect()
    b = load_table(shuffled, COUNTRIES).collect()
    assert a == b
    assert a[0].code == "AA" and a[0].keywords == ["a", "b"]


def test_missing_header_is_named(spark):
    raw = raw_countries(spark, [country(1, "AA", "Alpha")]).drop("continent")
    with pytest.raises(MissingHeaderError, match="continent"):
        load_table(raw, COUNTRIES)


def test_load_writes_typed_table_and_quarantine_in_one_pass(spark, tmp_dir):
    raw = raw_countries(
        spark,
        [country(1, "AA", "Alpha"), country(2, "BB", "", keywords=",x,,x,"),
         country(1, "AA", "Alpha")],
    )
    out = os.path.join(tmp_dir, "countries")
    typed = load_table(raw, COUNTRIES, out_dir=out)
    assert sorted(r.id for r in typed.collect()) == [1, 1]  # repeats stay
    bad = read_quarantine(spark, out, COUNTRIES).collect()
    assert len(bad) == 1 and bad[0]["code"] == "BB" and bad[0]["violations"] == ["name is empty"]


def test_strict_load_fails_after_writing_the_quarantine(spark, tmp_dir):
    raw = raw_runways(spark, [runway(1, "A"), runway(2, "B", width_ft="wide")])
    out = os.path.join(tmp_dir, "runways")
    with pytest.raises(RejectedRowsError, match=r"width is not a number \(1\)"):
        load_table(raw, RUNWAYS, out_dir=out, strict=True)
    assert [r["id"] for r in read_quarantine(spark, out, RUNWAYS).collect()] == ["2"]
    with pytest.raises(ValueError, match="out_dir"):
        load_table(raw, RUNWAYS, strict=True)


def test_strict_load_keeps_every_bad_row(spark, tmp_dir):
    raw = raw_runways(spark, [runway(i, "A", width_ft=f"bad{i}") for i in range(20)])
    out = os.path.join(tmp_dir, "many")
    with pytest.raises(RejectedRowsError, match=r"width is not a number \(20\)"):
        load_table(raw, RUNWAYS, out_dir=out, strict=True)
    assert read_quarantine(spark, out, RUNWAYS).count() == 20


def test_jobs_can_load_strictly(spark, odd):
    from airfield_analytics import jobs

    with pytest.raises(RejectedRowsError):
        jobs.load_runways(spark, odd, strict=True)


def test_numbers_followed_by_a_line_break_are_rejected(spark):
    from airfield_analytics.functions.normalize import parse_long

    df = spark.createDataFrame([("12",), ("12\n",), ("+7",)], "x string")
    assert [r[0] for r in df.select(parse_long(F.col("x"))).collect()] == [12, None, 7]


def test_runway_typing(spark):
    raw = raw_runways(
        spark,
        [runway(1, "A", length_ft="1.5e3", surface="", lighted="1", closed="TRUE",
                le_ident="08 ", he_ident="", le_heading_degT=" 90")],
    )
    r = load_table(raw, RUNWAYS).collect()[0]
    assert (r.length, r.surface, r.lighted, r.closed, r.leIdent, r.heIdent, r.leHeading) == (
        1500.0, None, True, False, "08 ", None, 90.0)
    assert r.airportReference == 1


def test_csv_keeps_quotes_commas_newlines_and_spaces(spark, tmp_dir):
    src = os.path.join(tmp_dir, "in.csv")
    with open(src, "w", encoding="utf-8") as f:
        f.write("name,code,id,continent,wikipedia_link,keywords,extra\n")
        f.write('"Field ""North"", East",AA,1,EU,https://x,"a, b",z\n')
        f.write('"Two\nLines",BB,2,EU,https://y,,z\n')
        f.write('back\\slash ,CC,3,EU,https://z, ,z\n')
        f.write('Namibia,NA,4,AF,https://n,,z\n')
        f.write('"North Atlantis",na,5,NA,https://m,"",z\n')
    raw = scan_csv(spark, src)
    typed = {r.id: r for r in load_table(raw, COUNTRIES).collect()}
    # "NA" is a code and a continent, never a missing value.
    assert (typed[4].code, typed[5].code, typed[5].continent) == ("NA", "na", "NA")
    assert typed[1].name == 'Field "North", East' and typed[1].keywords == ["a", " b"]
    assert typed[2].name == "Two\nLines" and typed[2].keywords == []
    assert typed[3].name == "back\\slash " and typed[3].keywords == [" "]


def test_csv_round_trip_keeps_values(spark, tmp_dir):
    raw = raw_runways(spark, [runway(1, "A", surface="ASP ", le_ident=" 09"),
                              runway(2, "B", surface='say "hi", ok')])
    out = os.path.join(tmp_dir, "rw")
    write_csv(raw, out)
    back = {r["id"]: r for r in scan_csv(spark, out).collect()}
    assert back["1"]["surface"] == "ASP " and back["1"]["le_ident"] == " 09"
    assert back["2"]["surface"] == 'say "hi", ok'


def test_loading_an_empty_table_writes_and_reads_back(spark, tmp_dir):
    raw = raw_countries(spark, [])
    out = os.path.join(tmp_dir, "empty")
    assert load_table(raw, COUNTRIES, out_dir=out).collect() == []
    assert read_quarantine(spark, out, COUNTRIES).collect() == []


def test_rules_follow_the_source_types_when_reused(spark):
    # The same rows stored with numeric ids and with text ids, loaded one
    # after the other in one process, give the same typed table.
    rows = [country(1, "AA", "Alpha", keywords="a,,b"), country(2, "BB", "Bravo")]
    numeric = raw_countries(spark, rows)
    text = numeric.withColumn("id", F.col("id").cast("string"))
    bad = text.unionByName(
        spark.createDataFrame([("x9", "CC", "Charlie", "EU", "https://example.org/w", None)],
                              text.schema)
    )
    for _ in range(2):
        assert sorted(map(tuple, load_table(numeric, COUNTRIES).collect())) == sorted(
            map(tuple, load_table(text, COUNTRIES).collect())
        )
        assert sorted(r.id for r in load_table(bad, COUNTRIES).collect()) == [1, 2]
        msgs = bad.where(~validate.is_valid(bad, COUNTRIES)).select(
            validate.violation_messages(bad, COUNTRIES).alias("m")
        ).collect()
        assert [r.m for r in msgs] == [["id is not a number: x9"]]


def test_jobs_use_only_loads_that_finished_and_were_accepted(spark, tmp_path):
    from airfield_analytics import jobs
    from airfield_analytics.sources.loaders import runways

    good, bad = runway(1, "A1", le_ident="09"), runway(2, "A1", le_ident="27", lighted=None)
    counts = lambda folder: {tuple(r) for r in jobs.runway_ident_counts(spark, str(folder)).collect()}
    raw = raw_runways(spark, [good, bad, runway(3, None)])
    raw.write.parquet(f"{tmp_path}/runways.parquet")
    want = counts(tmp_path)
    assert want

    # A folder that a load only began: the raw table counts.
    begun, rejected, done = tmp_path / "begun", tmp_path / "rejected", tmp_path / "done"
    for folder in (begun, rejected, done):
        raw.write.parquet(f"{folder}/runways.parquet")
    os.makedirs(begun / "runways.loaded")
    assert counts(begun) == want

    # A strict load that failed leaves its rows and the quarantine, but jobs don't use them.
    with pytest.raises(RejectedRowsError):
        load_table(raw, RUNWAYS, out_dir=f"{rejected}/runways.loaded", strict=True)
    assert counts(rejected) == want
    assert runways(spark, str(rejected)).inputFiles() == spark.read.parquet(f"{rejected}/runways.parquet").inputFiles()

    # One that finished is used, in place of the raw table.
    load_table(raw, RUNWAYS, out_dir=f"{done}/runways.loaded")
    assert counts(done) == want
    assert all("runways.loaded" in f for f in runways(spark, str(done)).inputFiles())

    # Without the raw table, an unfinished load is an error, not an empty result.
    os.makedirs(tmp_path / "alone" / "runways.loaded")
    with pytest.raises(UnfinishedLoadError, match="runways.loaded"):
        runways(spark, f"{tmp_path}/alone")
