"""Airport search, counts kept by edits, and bursts of edits. All rows are made up."""

from __future__ import annotations

import datetime
import math
import random
from collections import defaultdict

import pytest

from airfield_analytics.operators import search
from airfield_analytics.operators.edits import apply_country_changes, apply_edits, country_changes
from airfield_analytics.operators.history import edit_bursts
from table_rows import airport, raw_airports, raw_edits

START = datetime.datetime(2026, 3, 1)


def _airports(spark, rows):
    return spark.createDataFrame(rows, "id long, name string, keywords array<string>, word string, size int")


def test_search_scores_equal_a_count_of_all_words(spark, tmp_dir):
    rng = random.Random(3)
    said = ["north", "South", "LAKE", "base", "Élan", "9", "old-town", "日本"]
    pick = lambda most: [rng.choice(said) for _ in range(rng.randint(0, most))]
    entries = {i: (" ".join(pick(4)), rng.choice([None, pick(3)])) for i in range(80)}
    entries |= {100: ("...", []), 101: ("lake " * 500, None), 102: ("", [None, "lake"])}
    rows = [(i, *e, "x", 1) for i, e in entries.items()]
    index = f"{tmp_dir}/index"
    search.write_search_index(_airports(spark, rows + rows[:20]), index)

    words = {i: (2 * name.lower().replace("-", " ").replace(".", " ").split() + " ".join(k or "" for k in keys or []).lower().replace("-", " ").split())
             for i, (name, keys) in entries.items()}
    words = {i: w for i, w in words.items() if w}
    average = sum(map(len, words.values())) / len(words)
    want = {}
    for i, w in words.items():
        hits = sorted({"lake", "old", "élan"} & set(w))
        score = 0
        for x in hits:
            holders = sum(x in v for v in words.values())
            n = w.count(x)
            score += math.log(1 + (len(words) - holders + 0.5) / (holders + 0.5)) * n * 2.2 / (n + 1.2 * (0.25 + 0.75 * len(w) / average))
        if hits:
            want[i] = (" ".join(hits), pytest.approx(score, abs=1e-6))
    got = search.search(spark, index, "Lake, OLD lake élan!", k=1000).collect()
    assert {r.id: (r.words, r.score) for r in got} == want and 100 not in want
    assert [(-r.score, r.id) for r in got] == sorted((-r.score, r.id) for r in got)
    assert search.search(spark, index, "Lake", k=3).count() == 3
    assert search.search(spark, index, "?!").collect() == [] == search.search(spark, index, "nowhere").collect()


def test_search_reads_only_its_own_words(spark, tmp_dir):
    index = f"{tmp_dir}/index"
    search.write_search_index(_airports(spark, [(1, "North Field", None, "x", 1), (2, "South Field", None, "x", 1)]), index)
    plan = search.search(spark, index, "north")._jdf.queryExecution().toString()
    assert plan.count("PushedFilters: [IsNotNull(word), EqualTo(word,north)]") >= 2 or plan.count("PushedFilters: [In(word, [north])") >= 2


def test_search_ranks_and_names_airports(spark, tmp_dir):
    rows = [(7, "Lake Field", None, "x", 1), (7, "Lake Field", None, "x", 1), (3, "Lake Field", None, "x", 1), (5, "Lake", ["lake"], "x", 1)]
    df = _airports(spark, rows)
    search.write_search_index(df, f"{tmp_dir}/index")
    got = search.airport_search(df, f"{tmp_dir}/index", "lake").collect()
    assert [(r["rank"], r.id, r.name) for r in got] == [(1, 5, "Lake"), (2, 3, "Lake Field"), (3, 7, "Lake Field")]


def _random_edits(rng, ids, first, n):
    kinds = ["upsert", "UPSERT", "delete", "merge", None]
    rows = []
    for edit_id in range(first, first + n):
        i = rng.choice(ids)
        made = START + datetime.timedelta(hours=edit_id + rng.randint(0, 3))
        rows.append({**airport(i, f"A{i}", rng.choice(["US", "DE", "FR", None])), "edit_id": edit_id, "edited_at": made, "change": rng.choice(kinds)})
    return rows


def test_counts_kept_over_two_loads_equal_a_new_count(spark):
    rng = random.Random(4)
    table = raw_airports(spark, [airport(i, f"A{i}", rng.choice(["US", "DE", "CH"])) for i in [*range(30), 1, 1, 2]])
    count = lambda df: {r.iso_country: r["count"] for r in df.dropDuplicates(["id"]).groupBy("iso_country").count().collect()}
    counts = table.dropDuplicates(["id"]).groupBy("iso_country").count().withColumnRenamed("count", "airports")
    for first in (0, 1000):
        rows = _random_edits(rng, [1] * 20 + list(range(50)), first, 60)
        edits = raw_edits(spark, rows + rows[:9])
        counts = apply_country_changes(counts, country_changes(table, edits)).select("iso_country", "airports")
        table = apply_edits(table, edits).select(*table.columns)
        kept = {r.iso_country: r.airports for r in counts.collect()}
        assert {c: n for c, n in kept.items() if n} == count(table)
        assert {"US", "DE", "CH"} <= set(kept)
    assert country_changes(table, edits.limit(0)).collect() == []


def test_bursts_equal_a_walk_through_each_airports_edits(spark):
    rng = random.Random(5)
    rows = [(n, rng.choice([1, 1, 1, 2, 3]), START + datetime.timedelta(minutes=30 * rng.randint(-2000, 2000))) for n in range(400)]
    rows += [(1000 + i, 9, START + datetime.timedelta(hours=h)) for i, h in enumerate((0, 5, 11, 100, 105.999, 200))]
    df = spark.createDataFrame([(*r, 1, 1) for r in rows + rows[:50]] + [(2000, 9, None, 1, 1)], "edit_id long, id long, edited_at timestamp, slot int, n int")
    times, want = defaultdict(list), set()
    for _, i, at in rows:
        times[i].append(at)
    for i, made in times.items():
        runs = []
        for at in sorted(made):
            if runs and at - runs[-1][-1] < datetime.timedelta(hours=6):
                runs[-1].append(at)
            else:
                runs.append([at])
        want |= {(i, run[0], run[-1], len(run)) for run in runs if len(run) >= 2}
    assert {tuple(r) for r in edit_bursts(df, pause_hours=6).collect()} == want and len(want) > 20
