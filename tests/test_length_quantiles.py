"""Runway length quantiles against sorted lengths. All rows are made up."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from airfield_analytics.operators.quantiles import SHARES, add_runway_lengths, runway_length_quantiles


def test_quantiles_of_stored_parts_equal_sorted_lengths(spark, tmp_dir):
    rng = random.Random(6)
    airports = [("A", "US"), ("A", "US"), ("B", "US"), ("C", "DE"), ("D", "DE"), ("D", "FR"), ("E", "CH")]
    known = spark.createDataFrame([(*a, "x") for a in airports], "identifier string, isoCountry string, lengths string")
    lengths = defaultdict(list)
    for part in range(3):
        rows = []
        for i in range(20_000):
            ident = rng.choice("AAAAAABCDX")  # one ident has most runways, another no airport
            rows.append((part * 100_000 + i, ident, round(rng.lognormvariate(8, 1), 1)))
            for country in {c for a, c in airports if a == ident}:
                lengths[country].append(rows[-1][2])
        odd = [(900_001, "A", None), (900_002, "B", float("nan")), (900_003, None, 5.0)]
        df = spark.createDataFrame(rows + rows[:500] + odd, "id long, airportIdentifier string, length double")
        add_runway_lengths(df, known, f"{tmp_dir}/parts", f"load-{part}")
    with pytest.raises(Exception, match="already exists"):
        add_runway_lengths(df, known, f"{tmp_dir}/parts", "load-2")

    got = {r.iso_country: r for r in runway_length_quantiles(spark, f"{tmp_dir}/parts").collect()}
    assert set(got) == {"US", "DE", "FR"}
    for country, r in got.items():
        all_of = sorted(lengths[country])
        assert r.runways == len(all_of)
        for name, share in SHARES.items():
            low, high = (f(all_of, r[name]) / len(all_of) for f in (bisect_left, bisect_right))
            assert low - 0.01 <= share <= high + 0.01


def test_quantiles_of_few_lengths_are_exact(spark, tmp_dir):
    runways = spark.createDataFrame([(i, "A", float(i)) for i in range(1, 102)], "id long, airportIdentifier string, length double")
    airports = spark.createDataFrame([("A", "US")], "identifier string, isoCountry string")
    add_runway_lengths(runways.where("id <= 50"), airports, tmp_dir + "/parts", "a")
    add_runway_lengths(runways.where("id > 50"), airports, tmp_dir + "/parts", "b")
    add_runway_lengths(runways.limit(0), airports, tmp_dir + "/parts", "none")
    (r,) = runway_length_quantiles(spark, tmp_dir + "/parts").collect()
    assert (r.runways, r.p10, r.median, r.p90) == (101, 11, 51, 91)
