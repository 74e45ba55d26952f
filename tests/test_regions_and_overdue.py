"""Totals by region against a plain count, and overdue edits as files arrive."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict

from airfield_analytics import streaming
from airfield_analytics.operators.regions import region_totals

MADE = datetime.datetime(2026, 3, 1, 10, tzinfo=datetime.timezone.utc)
AIRPORT = "identifier string, continent string, isoCountry string, isoRegion string, scheduledService boolean"


def test_totals_equal_a_count_over_each_level(spark):
    rng = random.Random(6)
    pick = lambda texts: rng.choice(texts)
    # Regions that hold no airport with runways, idents shared by airports, and keys that are null.
    airports = [
        (f"A{rng.randint(0, 60)}", pick(["EU", "AS", None]), pick(["X", "X", "X", "Y"]), pick(["R1", "R2", None]), pick([True, False, None]))
        for _ in range(120)
    ]
    runways = [(f"A{rng.randint(0, 90)}", pick([None, float("nan"), 100.0, 250.5, 9000.0])) for _ in range(150)]
    want = defaultdict(lambda: [0, 0, 0, None])
    for ident, *keys, scheduled in airports:
        lengths = [length for i, length in runways if i == ident]
        for depth, level in enumerate(("world", "continent", "country", "region")):
            total = want[(level, *keys[:depth], *[None] * (3 - depth))]
            total[0] += 1
            total[1] += bool(scheduled)
            total[2] += len(lengths)
            total[3] = max((x for x in [total[3], *lengths] if x is not None and x == x), default=None)
    table = spark.createDataFrame(airports, AIRPORT)
    lengths = spark.createDataFrame(runways, "airportIdentifier string, length double")
    got = region_totals(table, lengths).collect()
    assert {tuple(r)[:4]: list(r)[4:] for r in got} == dict(want) and len(got) == len(want)
    assert region_totals(table.limit(0), lengths).collect() == []
    assert sum(r.runways for r in region_totals(table, lengths.limit(0)).collect()) == 0


def _add(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_overdue_edits_are_reported_once_and_late_receipts_count(spark, tmp_dir):
    at = lambda **after: MADE + datetime.timedelta(**after)
    edits, receipts = f"{tmp_dir}/edits", f"{tmp_dir}/receipts"
    made, received = "edit_id long, id long, edited_at timestamp", "receipt_id long, edit_id long, received_at timestamp"

    def reported():
        run = streaming.run_overdue_edits(spark, (edits, "*.parquet"), (receipts, "*.parquet"), f"{tmp_dir}/out", f"{tmp_dir}/checkpoint")
        return sorted((r.edit_id, r.id) for r in run.collect())

    _add(spark, [(n, n % 3, MADE) for n in (1, 2, 3, 3, 4, 5, 6)] + [(7, 1, None)], made, edits)
    _add(
        spark,
        [
            (10, 1, at(minutes=5)), (11, 1, at(hours=9)),  # in time, and delivered again
            (12, 2, at(hours=1, seconds=1)),
            (13, 4, at(minutes=-10)),  # a clock that is slow
            (14, 5, at(hours=1)),
            (15, 99, at(hours=1)), (16, None, at(hours=1)),
        ],
        received, receipts,
    )
    assert reported() == []  # receipts may still come
    # The receipt of edit 6 reaches the stream late, but was in time.
    _add(spark, [(8, 1, at(days=6)), (3, 0, MADE)], made, edits)
    _add(spark, [(17, 6, at(minutes=30)), (18, 8, at(days=6))], received, receipts)
    assert reported() == [(2, 2), (3, 0)]
    assert reported() == [(2, 2), (3, 0)]
    # Edit 8 arrived; edit 9 did not.
    _add(spark, [(9, 2, at(days=7)), (20, 1, at(days=20))], made, edits)
    _add(spark, [(19, 20, at(days=20))], received, receipts)
    assert reported() == [(2, 2), (3, 0), (9, 2)]
