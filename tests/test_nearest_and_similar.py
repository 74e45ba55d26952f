"""Nearest airports and similar names against comparisons of all pairs. All airports are made up."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from airfield_analytics.operators import similar
from airfield_analytics.operators.similar import similar_names


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(2)
    names = ["", "a", "ab", "cd", "Ébel", "aaaaaaaaaa", "aaaaaaaaaaaa", "日本語空港", "日本空港", "North Airport", "South Airport"]
    for _ in range(60):
        names.append("".join(rng.choice("abc") for _ in range(rng.randint(1, 13))) + rng.choice(["", " Airport", " Field"]))
    for name in list(names):
        for _ in range(2):
            changed = list(name)
            for _ in range(rng.randint(1, 3)):
                i = rng.randint(0, len(changed))
                changed[i : i + rng.randint(0, 1)] = rng.choice(["", "a", "é"])
            names.append("".join(changed))
    rows = [(i, name, rng.choice(["US", "US", "DE"])) for i, name in enumerate(names)]
    rows += [(900, names[5], "US"), (901, "long " * 300 + "x", "DE"), (902, "long " * 300 + "yz", "DE")] + rows[:5]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "id long, name string, isoCountry string, piece string, key int")
    first = {}
    for i, name, country in rows:
        first[country, name] = min(first.get((country, name), i), i)
    want = {(c, i, a, j, b, _edits(a, b)) for (c, a), i in first.items() for (d, b), j in first.items()
            if c == d and i < j and abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2}
    got = [tuple(r) for r in similar_names(df).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 100
    assert similar_names(df.limit(0)).collect() == []


def test_similar_long_names_equal_all_pairs(spark):
    rng = random.Random(3)
    names = []
    for length in range(60, 70):  # around the length from which names are compared by their pieces
        name = "".join(rng.choice("abcdef ") for _ in range(length - 1)) + "x"
        names += [name, name[1:], name[:30] + "é" + name[30:], name[:20] + "zz" + name[20:], name[:9] + "z" + name[10:-1] + "z", name[3:]]
    df = spark.createDataFrame([(i, name, "US") for i, name in enumerate(names)], "id long, name string, isoCountry string")
    want = {(i, j, _edits(a, b)) for i, a in enumerate(names) for j, b in enumerate(names) if i < j and abs(len(a) - len(b)) <= 2 and _edits(a, b) <= 2}
    assert {(r.id, r.other_id, r.edits) for r in similar_names(df).collect()} == want and len(want) == 60


def test_common_parts_bring_no_names_together(spark, monkeypatch):
    rng = random.Random(4)
    parts = ["gormo", "tilwe", "lusha", "venka", "ostbi", "drane"]
    names = sorted({"".join(rng.choice(parts) for _ in range(5)) + " Airport" for _ in range(1500)})
    df = spark.createDataFrame([(i, name, "US") for i, name in enumerate(names)], "id long, name string, isoCountry string")
    assert similar_names(df).count() == 0
    monkeypatch.setattr(similar.F, "levenshtein", lambda *_: F.lit(0))  # keeps every pair that is compared
    assert similar_names(df).count() < len(names)


def test_similar_names_without_country_or_id(spark):
    rows = [(1, "Abel Field", None), (2, "Abel Fields", None), (3, "Abel Field", "US"), (None, "Abel Fields", "US"), (3, "Abel Fielt", "US"), (4, None, "US")]
    df = spark.createDataFrame(rows, "id long, name string, isoCountry string")
    assert similar_names(df).collect() == []
