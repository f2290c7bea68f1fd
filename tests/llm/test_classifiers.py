"""The texts here are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import quality, toxicity, urls

WORDS = "river stone walks under green light while seven birds carry small letters home before winter comes again".split()


def rows(kind, n, seed):
    draw = random.Random(seed)
    for _ in range(n):
        words = [draw.choice(WORDS) for _ in range(draw.randint(30, 90))]
        if kind == "toxic":
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(["grumpfing", "grumpfer", "grumpfed"])
        if kind == "junk":
            words = [w + "***" for w in words]
        yield " ".join(words)


@pytest.mark.parametrize("kind, fit, score, label", [
    ("toxic", toxicity.fit_toxicity, toxicity.score_toxicity, 1), ("junk", quality.fit_quality, quality.score_quality, 0)])
def test_held_out_rows_are_told_apart(spark, documents, kind, fit, score, label):
    texts = [(t, label) for t in rows(kind, 60, 1)] + [(t, 1 - label) for t in rows("plain", 60, 2)]
    docs = documents([(i, t) for i, (t, _) in enumerate(texts)] + [(900, None), (901, ""), (902, "word " * 60_000)])
    column = "toxic" if kind == "toxic" else "quality"
    labels = spark.createDataFrame([(i, v) for i, (_, v) in enumerate(texts)] + [(900, 1), (5, None)], f"doc_id long, {column} int")
    found = {r["doc_id"]: r["score"] for r in score(docs, fit(docs, labels, F.col("doc_id") % 3 != 0)).collect()}
    assert len(found) == 123 and all(0 <= s <= 1 for s in found.values())
    assert all((found[i] >= 0.5) == (v == 1) for i, (_, v) in enumerate(texts) if i % 3 == 0)


@pytest.mark.parametrize("fit, score, column", [(toxicity.fit_toxicity, toxicity.score_toxicity, "toxic"),
                                                (quality.fit_quality, quality.score_quality, "quality")])
def test_tables_without_rows(spark, documents, fit, score, column):
    model = fit(documents([]), spark.createDataFrame([], f"doc_id long, {column} int"), F.lit(True))
    assert score(documents([]), model).count() == 0
    assert 0 <= score(documents([(1, "a")]), model).first()["score"] <= 1


def test_disguised_insults_and_exceptions():
    matcher = toxicity.ToxicityModel({"idiot": 3.0, "trash": 3.0}, None).matcher()
    total = lambda text: toxicity.match_features(text, matcher)[0]
    assert total("an ID10T") == total("an іdiоt!") == total("an i​diot***") > 0
    assert total("the trash can") == total("nothing here") == 0 < total("such trash")


def test_url_rules_and_odd_urls(spark):
    pages = spark.createDataFrame([
        (1, "https://a.Example.ORG/es/1", "x"), (2, "http://example.org/en/12?q", "x"), (3, "http://example.org/en/2", "x"),
        (4, "http://notexample.org", "x"), (5, "https://shop.com/de/1#t", "x"), (6, None, "x"), (7, "no scheme", "x"),
        (8, "https://www.casino-win.net/en/5", "x"), (9, "https://quiet-library.net/en/5", "x")], "id long, url string, host string")
    weights = urls.fit_urls(spark.createDataFrame(urls.LABELLED_URLS, "url string, unwanted int"))
    got = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.filter_urls(pages, weights).collect()}
    assert got[1] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[2] == ("example.org", "/en/12", "example.org/en/1", "block")
    assert got[3] == ("example.org", "/en/2", "org/", "allow")
    assert got[4][:3] == ("notexample.org", "", None)
    assert got[5] == ("shop.com", "/de/1", "com/de/", "block")
    assert got[6] == got[7] == ("", "", None, "allow")
    assert got[8][2:] == (None, "block") and got[9][2:] == (None, "allow")
