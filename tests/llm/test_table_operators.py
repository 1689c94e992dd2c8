"""Vectors, URLs, sources and graphs on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fleetlens.llm import bpe, mixing, neighbours, url_rules
from fleetlens.llm.components import connected_components


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_neighbours_reach_the_recall_and_order_ties_by_id(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 8)).astype(np.float32).astype(float)
    vectors[300:700] = vectors[300]  # one very common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0)
    found = got.toPandas().sort_values("rank").groupby("query_id")["vec_id"].apply(list)
    hits = [len(set(found[q]) & set(np.lexsort((np.arange(1500), np.where(np.arange(1500) == q, np.inf, -vectors @ vectors[q])))[:20]))
            for q in range(0, 1500, 20)]
    copies = [i for i in found[320] if 300 <= i < 700]
    assert len(found) == 75 and np.mean(hits) / 20 >= 0.9 and copies == list(range(300, 301 + len(copies)))[:len(copies)]


def test_queries_scored_together_get_the_scores_of_each_alone():
    rng = np.random.default_rng(2)
    vectors, ids = rng.normal(size=(90, 64)), rng.permutation(200)[:90]
    vectors[50:] = vectors[50]  # ties at the last place
    asked, queries = np.append(ids, ids[:3]), np.concatenate([vectors, vectors[:3]])
    got, want = neighbours._best(ids, vectors, asked, queries, 5), []
    for query_id, query in zip(asked, queries):
        scores = (vectors * query).sum(1)
        want += [(query_id, ids[i], scores[i]) for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:5]
    assert list(got.itertuples(index=False, name=None)) == want


def test_neighbours_of_repeated_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 1.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, [1.0])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, k=3)
    # a query that comes twice is answered twice, and none of its own rows is a neighbour
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got.collect()) == [(0, 1, 1, 3.0), (0, 2, 1, 3.0), (0, 3, 2, 2.0)]


def test_aliases_share_decisions_and_allow_wins(spark):
    urls = ["http://a.x/1", "http://b.org/2", "http://c.x/3", "http://d.com/de/", "http://e.x", None]
    links = [(urls[0], urls[1]), (urls[2], urls[3]), (urls[0], "http://f.com/de/")]
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    got = url_rules.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules,
                               spark.createDataFrame(links, "src string, dst string")).collect()
    assert {r.url: r.verdict for r in got} == dict(zip(urls, ["allow", "allow", "block", "block", "allow", "allow"]))


def test_url_columns_with_the_names_of_results_give_way(spark):
    urls = spark.createDataFrame([(1, "http://d.com/de/", "h", "r", "u"), (2, None, "h", "r", "u")],
                                 "page_id long, url string, Host string, rule string, _url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    links = spark.createDataFrame([], "src string, dst string")
    got = sorted(map(tuple, url_rules.judge_urls(urls, rules, links).collect()))
    assert got == [(1, "http://d.com/de/", "u", "d.com", "/de/", "com/de/", "block"), (2, None, "u", "", "", None, "allow")]
    assert url_rules.judge_urls(urls.limit(0), rules, links).count() == 0


def test_declared_targets_meet_their_aliases(spark):
    base = "http://a.com/x/y?q=1"
    want = {"z": "http://a.com/x/z", "../z/": "http://a.com/z/", "./": "http://a.com/x/", "/z": "http://a.com/z", "?p": "http://a.com/x/y?p",
            "//b.com/z": "http://b.com/z", "https://b.com/": "https://b.com/", "mailto:me": None, "": None, "..": "http://a.com/"}
    rows = spark.createDataFrame([(base, t) for t in want], "base string, target string")
    assert {r.target: r.to for r in rows.select("target", url_rules.resolve(F.col("base"), F.col("target")).alias("to")).collect()} == want
    canonical = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([("http://a.com/1", canonical("http://b.com/de/?ref=x")), ("https://b.com/de", ""),
                                   ("http://c.com/d/2", canonical("3")), ("https://c.com/d/3/", "")], "url string, html string")
    rules = spark.createDataFrame([("b.com", "/de", "block"), ("c.com", "/d/3/", "block")], "host string, path string, verdict string")
    got = url_rules.judge_urls(pages.select("url"), rules, url_rules.page_links(pages)).collect()
    assert all(r.verdict == "block" for r in got) and len(got) == 4


def test_sources_without_blanks_weigh_as_many_tokens_as_they_have(spark):
    texts = {"spaced": "one two three four " * 20, "unbroken": "\u4e2d\u6587\u7f51\u9875" * 40}
    docs = spark.createDataFrame([(i, s, texts[s]) for i, s in enumerate(list(texts) * 20)], "doc_id long, source string, text string")
    got = {r.source: r.tokens for r in mixing.plan_mixture(docs).sources.collect()}
    merger = bpe.Merger(bpe.load_ranks())
    assert got == {s: 20 * len(bpe.encode_texts([t], merger)[0]) for s, t in texts.items()} and got["unbroken"] > 20 * 40


def test_mixture_repeats_small_sources_within_the_limit(spark):
    rows = [(i, "big" if i < 900 else "small", "a b c") for i in range(1000)] + [(2000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    uses = mixing.realise_mixture(docs, mixing.plan_mixture(docs, repetition_limit=1.5)).groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()
    got = {r.source: (r.n, r.docs) for r in uses}
    assert got["big"] == (900, 900) and got[None] == (1, 1) and got["small"][1] == 100 and 148 <= got["small"][0] <= 150


def test_mixture_gives_its_own_epoch_and_takes_empty_tables(spark):
    docs = spark.createDataFrame([(i, "s", "a b", 77, 5) for i in range(3)], "doc_id long, source string, text string, epoch int, repeats int")
    used = mixing.realise_mixture(docs, mixing.plan_mixture(docs))
    assert sorted((r.doc_id, r.epoch, r.repeats) for r in used.collect()) == [(0, 0, 5), (1, 0, 5), (2, 0, 5)]
    assert used.columns == ["doc_id", "source", "text", "repeats", "epoch", "position"]
    none = docs.limit(0)
    assert mixing.realise_mixture(none, mixing.plan_mixture(none)).count() == 0
