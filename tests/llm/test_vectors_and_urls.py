"""Near-duplicate vectors and url verdicts. All rows are made up for these tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from airfield_analytics.llm.components import connected_components
from airfield_analytics.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls
from airfield_analytics.llm.vector_duplicates import near_duplicate_vectors


def test_vectors_equal_all_cosines(spark):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal(16)
    rows = [(i, (centre + 0.03 * rng.standard_normal(16)).tolist(), i % 2) for i in range(600)]  # more than two blocks
    rows += [(1000 + i, rng.standard_normal(16).tolist(), 0) for i in range(50)]
    rows += [(2000, rows[0][1], 0), (2001, (3 * np.array(rows[0][1])).tolist(), 0), (2002, rows[0][1], None), (2003, None, 0),
             (2004, [0.0] * 16, 0), (2005, [float("nan")] * 16, 0), (2006, [None] * 16, 0), (2007, [], 0), (2008, [1.0, 2.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_vectors(df).collect()}
    sound = [r for r in rows if r[2] is not None and r[1] and len(r[1]) == 16 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    x = np.array([r[1] for r in sound])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in sound])
    close = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    ids = np.array([r[0] for r in sound])
    want = {r[0]: (0, r[0], True) for r in rows}
    for i, links in enumerate(close):
        first = int(ids[links].min())
        want[int(ids[i])] = (int(links.sum()) - 1, first, first == ids[i])
    assert got == want
    assert near_duplicate_vectors(df.limit(0)).collect() == []


def test_components_of_a_star_a_path_and_a_ring(spark):
    links = [(0, i) for i in range(1, 50)] + [(i + 1, i) for i in range(100, 160)] + [(200, 201), (201, 202), (202, 200)]
    links += [(300, 300), (None, 5), (5, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(50)} | {i: 100 for i in range(100, 161)} | {i: 200 for i in range(200, 203)}


def test_rules_and_learnt_verdicts(spark):
    rules = (Rule(BLOCK, "net", "/"), Rule(ALLOW, "example.net", "/en/"), Rule(ALLOW, "org", "/"))
    urls = ["http://A.Example.NET/en/1?x#y", "http://example.net/de/", "http://example.net", "http://notexample.net/en/x",
            "no scheme", None, "ftp://x.org/?q=/en/", "http://x.com?a=://b/c"]
    urls += [f"http://w{i}.net/{'9' * 30}?a={i}&b=1" for i in range(60)] + [f"http://w{i}.org/page" for i in range(60)]
    urls += ["http://z.com/" + "9" * 30 + "?a=5&b=1", "http://z.com/page"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r for r in judge_urls(df, rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(8)] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("example.net", "/de/", "net/"), ("example.net", "", None),
        ("notexample.net", "/en/x", "net/"), ("", "", None), ("", "", None), ("x.org", "/", "org/"), ("x.com", "", None)]
    assert (got[len(urls) - 2].verdict, got[len(urls) - 1].verdict) == (BLOCK, ALLOW)
    assert {r.verdict for r in judge_urls(df, ()).collect()} == {ALLOW}
    assert judge_urls(df.limit(0), rules).collect() == []


def test_every_labelled_url_counts_for_its_site(spark):
    # Urls of one site are alike but for their path, so only the site's other urls tell what to do with them.
    rules = (Rule(BLOCK, "com", "/ads/"), Rule(ALLOW, "com", "/doc/"))
    urls = [f"http://{'ab'[i % 2]}{i // 2:03}.com/{'ads' if i % 2 else 'doc'}/{j}" for i in range(400) for j in range(3)]
    sites = [f"http://{'cd'[i % 2]}{i // 2:03}.com" for i in range(100)]
    urls += [f"{site}/{'ads' if i % 2 else 'doc'}/1" for i, site in enumerate(sites)]  # one labelled url each
    first = len(urls)
    df = spark.createDataFrame(list(enumerate(urls + [f"{site}/new/1" for site in sites])), "page_id int, url string")
    got = {r.page_id: r.verdict for r in judge_urls(df, rules).collect()}
    assert [got[first + i] for i in range(100)] == [ALLOW, BLOCK] * 50


def test_trees_learn_from_given_labels(spark):
    rng = np.random.default_rng(6)
    urls = []
    for i in range(1200):  # bad ones have long numbers or many parameters, wherever they are
        bad = i % 3 == 0
        tail = f"{rng.integers(10**12, 10**13)}?" + "&".join(f"p{j}={j}" for j in range(rng.integers(3, 7))) if bad else "page/about"[: rng.integers(4, 10)]
        urls.append((i, f"http://site{rng.integers(300)}.{rng.choice(['net', 'org', 'com'])}/{tail}", bool(bad)))
    df = spark.createDataFrame([(*u, "x", 1.0) for u in urls], "page_id int, url string, blocked boolean, host string, label double")
    labels = df.where("page_id % 2 = 0").union(df.limit(3).withColumn("blocked", F.lit(None).cast("boolean")))
    rules = (Rule(ALLOW, "net", "/"),)
    got = {r.page_id: r for r in judge_urls(df, rules, labels).collect()}
    held_out = [(got[i].verdict == BLOCK) == bad for i, url, bad in urls if i % 2 and ".net/" not in url]
    assert len(got) == len(urls) and np.mean(held_out) > 0.97
    assert all((got[i].verdict, got[i].rule) == (ALLOW, "net/") for i, url, _ in urls if ".net/" in url)
