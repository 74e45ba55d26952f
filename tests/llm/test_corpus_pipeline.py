"""Stages of the corpus pipeline on small tables. All texts are made up."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_a_repeated_passage_of_51_words_is_cut(documents, prose):
    short = " ".join("abcdefghijklmnopqrstuvwxyz"[i * i % 26] for i in range(51))  # 101 bytes
    usual = " ".join(prose(30, 51).split())
    fifty = prose(31, 50)
    own = [prose(i, 60) for i in range(40, 52)]
    rows = [(i, f"{own[2 * i]} {passage} {own[2 * i + 1]}") for i, passage in enumerate([short, short, usual, usual.replace(" ", "\n"), fifty, fifty])]
    got = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(None, documents(rows), "").collect()}
    assert got == {i: f"{own[2 * i]}  {own[2 * i + 1]}" if i < 4 else text for i, text in rows}


def test_rows_are_judged_one_by_one(spark, documents, prose, tmp_path):
    item, poor = prose(60, 12), "!!! $$$ ### " * 30
    twice, unnamed = prose(61, 100), prose(62, 100)
    leaked = f"{prose(63, 40)} {item} {prose(64, 40)}"
    clean = [prose(i, 100) for i in range(70, 74)]
    rows = [(1, twice), (1, twice), (None, unnamed), (None, unnamed), (None, poor), (None, leaked), (None, clean[0])]
    rows += [(2, poor), (2, clean[1]), (3, leaked), (3, clean[2]), (4, clean[3])]
    taught = [(100 + i, prose(100 + i, 90) if i % 2 else "!!! $$$ ### " * (20 + i)) for i in range(40)]
    spark.createDataFrame([(i, i % 2) for i, _ in taught], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(rows + taught)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    want = [(1, twice), (None, unnamed), (None, clean[0]), (2, clean[1]), (3, clean[2]), (4, clean[3])]
    assert Counter((r.doc_id, r.text) for r in docs.collect() if (r.doc_id or 0) < 100) == Counter(want)
