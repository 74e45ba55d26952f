"""Physical plans: built-in operators only, pushed filters, bounded top-k."""

from __future__ import annotations

import pytest

from airfield_analytics import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


BATCH_JOBS = [
    jobs.report, jobs.country_query, jobs.late_edits, jobs.approx_top_runway_idents,
    jobs.surface_spelling_variants, jobs.country_name_collisions, jobs.common_runway_idents,
    jobs.surfaces_per_country, jobs.airports_with_runways, jobs.validate_tables,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF", "CartesianProduct"):
        assert node not in plan, node


@pytest.mark.parametrize("job", [jobs.most_airports, jobs.fewest_airports,
                                 jobs.common_runway_idents], ids=lambda j: j.__name__)
def test_top_k_is_a_bounded_take(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan.split("TakeOrderedAndProject")[1]


def test_lookup_pushes_an_in_list_to_parquet(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.country_by_code(spark, sf0001, "us"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):].split("ReadSchema")[0]
    assert "In(code, [US,Us,Uſ,uS,us,uſ])" in pushed


def test_report_reads_only_needed_runway_columns(spark, sf0001):
    plan = _plan(jobs.runway_ident_counts(spark, sf0001))
    scan = [line for line in plan.splitlines() if "runways.parquet" in line][0]
    # Validation needs every checked column, but not the unchecked flags.
    assert "lighted" not in scan and "closed" not in scan and "surface" not in scan


def test_country_query_shuffles_each_big_input_once(spark, sf0001):
    plan = _plan(jobs.country_query(spark, sf0001, "us"))
    assert plan.count("runways.parquet") == 1


def test_country_query_pushes_the_code_to_the_airport_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(jobs.country_query(spark, sf0001, "us"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    airport_scan = [line for line in plan.splitlines()
                    if "airports.parquet" in line and "PushedFilters" in line]
    assert airport_scan and "In(iso_country, [US,Us,Uſ,uS,us,uſ])" in airport_scan[0]


def test_stored_country_results_read_one_partition(spark, sf0001, tmp_dir):
    from airfield_analytics import sinks
    from airfield_analytics.sources import airports, countries, runways

    c, a, r = countries(spark, sf0001), airports(spark, sf0001), runways(spark, sf0001)
    root = f"{tmp_dir}/by_country"
    sinks.materialize_country_results(spark, c, a, r, root)
    schema = sinks.country_results_table(spark, c, a, r).schema
    stored = sinks.read_country_results(spark, c, root, schema, "US")
    plan = _plan(stored)
    assert "PartitionFilters: [isnotnull(countryKey" in plan and "(countryKey" in plan
    # Only the country's own folder is listed and read.
    files = stored.inputFiles()
    assert files and all("/countryKey=us/" in f for f in files)


def test_country_query_by_name_equals_the_query_by_its_code(spark, sf0001):
    found = jobs.country_by_name(spark, sf0001).first()
    assert found is not None
    by_name = jobs.country_query_by_name(spark, sf0001)
    by_code = jobs.country_query(spark, sf0001, found["code"])
    assert by_name.count() > 0
    assert sorted(map(repr, by_name.collect())) == sorted(map(repr, by_code.collect()))
    assert jobs.country_query_by_name(spark, sf0001, "no such country").count() == 0


def test_report_equals_the_ranked_queries(spark, sf001):
    rows = jobs.report(spark, sf001).collect()

    def section(name, *fields):
        return sorted(tuple(r[f] for f in fields) for r in rows if r.section == name)

    def ranked(job, name):
        return sorted((r["rank"], r[name], r["count"]) for r in job(spark, sf001).collect())

    most = [(r, c.code, n) for r, c, n in section("countriesWithHighestNumberOfAirports", "rank", "country", "count")]
    fewest = [(r, c.code, n) for r, c, n in section("countriesWithLowestNumberOfAirports", "rank", "country", "count")]
    assert most == ranked(jobs.most_airports, "code")
    assert fewest == ranked(jobs.fewest_airports, "code")
    assert section("mostCommonRunwayIdentifications", "rank", "runwayId", "count") == ranked(
        jobs.common_runway_idents, "runwayId")
    surfaces = [(r.code, r.surface) for r in jobs.surfaces_per_country(spark, sf001).collect()]
    got = [(r.country.code, r.surface) for r in rows if r.section == "runwaysPerCountry"]
    assert sorted(got, key=str) == sorted(surfaces, key=str)


def test_surfaces_are_never_gathered(spark, sf0001):
    plan = _plan(jobs.report(spark, sf0001))
    assert "collect_set" not in plan and "collect_list" not in plan


def test_collisions_scan_the_countries_twice_at_most(spark, sf0001):
    assert _plan(jobs.country_name_collisions(spark, sf0001)).count("FileScan parquet") <= 2


def test_jobs_agree_on_raw_csv_and_loaded_tables(spark, sf0001, tmp_dir):
    import os

    from airfield_analytics.schemas import AIRPORTS, COUNTRIES, RUNWAYS
    from airfield_analytics.sources import load_table, read_table
    from airfield_analytics.sources.raw import write_csv

    csv, loaded = os.path.join(tmp_dir, "csv"), os.path.join(tmp_dir, "loaded")
    for spec in (COUNTRIES, AIRPORTS, RUNWAYS):
        raw = read_table(spark, sf0001, spec.name)
        write_csv(raw, os.path.join(csv, f"{spec.name}.csv"))
        load_table(raw, spec, out_dir=os.path.join(loaded, f"{spec.name}.loaded"))
    for job in (jobs.report, jobs.country_query):
        want = sorted(map(str, job(spark, sf0001).collect()))
        assert want and sorted(map(str, job(spark, loaded).collect())) == want
        assert sorted(map(str, job(spark, csv).collect())) == want
    scan = [x for x in _plan(jobs.runway_ident_counts(spark, loaded)).splitlines() if "FileScan" in x]
    assert "leIdent" in scan[0] and "surface" not in scan[0] and "width" not in scan[0]
