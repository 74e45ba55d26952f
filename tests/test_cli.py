"""The command-line runner."""

from __future__ import annotations

import os

from airfield_analytics.__main__ import _jobs, main


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(_jobs()) and "report" in listed and "country_query" in listed


def test_run_a_job_with_parameters_into_a_new_folder(spark, sf0001, tmp_dir):
    out = os.path.join(tmp_dir, "top3")
    main(["common_runway_idents", sf0001, "--arg", "k=3", "--out", out])
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3] and rows[0].runwayId == "H1"
