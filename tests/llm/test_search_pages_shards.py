"""The vectors and pages here are made up for the tests."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import html_text, nearest, sharding


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD_ROWS", 150)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 20)
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(600, 6)).round(1)
    vectors[300:320] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1100, [float("nan")] * 6), (1150, [1.0, 2.0]), (1200, [float("inf")] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for q in range(0, 600, 50):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(600) if i != q)[:5]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest.top_k(table, F.col("vec_id") % 50 == 0).collect()} == expected
    assert nearest.top_k(table.limit(0), F.lit(True)).count() == 0


def test_tree_search_skips_nothing(monkeypatch):
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    draw = np.random.default_rng(4)
    v = draw.integers(-9, 9, (300, 3))
    got = nearest.BallTree(np.arange(300), v).search(np.arange(300), v, np.full(300, nearest.LOWEST), 4)
    for q, rows in got.groupby("query_id"):
        assert [*zip(-rows["score"], rows["vec_id"])] == sorted((-int(v[q] @ v[i]), i) for i in range(300) if i != q)[:4]


PAGE = """<html><head><title>t</title><script>var a = "<p>no</p>";</script></head><body><nav><a>Home</a></nav>
<div class="cookie-notice">We use cookies</div>{}<footer>end</footer>"""


@pytest.mark.parametrize("page, text", [
    (PAGE.format("<article><header><h1>A &amp; B</h1></header><p>one <b>t</b>wo<br>three <aside>ad</aside></p><p>4 < 5</article>"),
     "A & B\none two\nthree\n4 < 5"),
    (PAGE.format("<main><ul><li>x<li>y</ul><section id=comments><p>nice</p></section></main>"), "x\ny"),
    ("<article>cut &amp", "cut &"), ("", ""), (None, ""), ("just text", "just text"), ("<article><p>  </p></article>", "")])
def test_markup_decides(spark, page, text):
    pages = spark.createDataFrame([(1, None, page, "clash")], "page_id long, url string, html string, text string")
    assert [r["text"] for r in html_text.extract_text(pages).collect()] == [text]


def test_runs_repeated_over_a_host_are_dropped(spark):
    bar, foot = "all our news and offers today", "write to us at any time of day"
    pages = spark.createDataFrame([(i, f"http://a.net/{i}", f"<div>{bar}</div><div>story number {i} begins n{i} x{i}</div><div>{foot}</div>")
                                   for i in range(12)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
    assert got == {i: f"story number {i} begins n{i} x{i}" for i in range(12)}


def test_copies_of_a_page_keep_their_text(spark):
    bar, article = "all our news and offers today", "one long article that was put up at several addresses"
    texts = [article] * 5 + [f"story number {i} begins n{i} x{i}" for i in range(7)]
    pages = spark.createDataFrame([(i, f"http://a.net/{i}", f"<div>{bar}</div><div>{t}</div>") for i, t in enumerate(texts)],
                                  "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()} == dict(enumerate(texts))


def test_notices_within_articles_are_dropped_but_shared_passages_stay(spark):
    notice, shared = "sign up here for our weekly letter", "a saying that every third story likes to quote"
    texts = [f"<p>story number {i} begins n{i} x{i} and goes on for y{i} z{i}</p>" + f"<p>{shared}</p>" * (i % 3 == 0) for i in range(12)]
    copies = [f"<article><p>one long article that was put up at several addresses</p><p>copy {i}</p></article>" for i in range(12)]
    pages = [(i, f"http://a.net/{i}", f"<article>{t}<p>{notice}</p></article>") for i, t in enumerate(texts)]
    pages += [(100 + i, f"http://b.net/{i}", t) for i, t in enumerate(copies)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"story number {i} begins n{i} x{i} and goes on for y{i} z{i}" + f"\n{shared}" * (i % 3 == 0) for i in range(12)} | {
        100 + i: f"one long article that was put up at several addresses\ncopy {i}" for i in range(12)}


def test_suffix_array_sorts_all_suffixes():
    tokens = np.random.default_rng(1).integers(0, 3, 200)
    assert html_text.suffix_array(tokens).tolist() == sorted(range(200), key=lambda i: tokens[i:].tolist())


def test_shards_are_even_and_stable(documents, tmp_path, spark):
    names = [f"s{k}" for k in range(7)]
    table = sharding.lookup_table(names, 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    fewer = sharding.lookup_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 6)
    assert moved < 0.15 * len(table)
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)
    docs = documents([*((i, "t") for i in range(300)), (None, "t"), (None, None), (5, "t")]).withColumn("shard", F.lit("clash"))
    placed = sharding.assign_shards(docs, names, size=1009)
    assert placed.count() == 303 and placed.where("doc_id = 5 or doc_id is null").select("doc_id", "shard").distinct().count() == 2
    sharding.write_shards(docs, str(tmp_path / "shards"), names)
    assert spark.read.parquet(str(tmp_path / "shards")).groupBy("shard").count().count() == 7
