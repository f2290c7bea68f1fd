"""The languages and texts here are made up for the tests."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import language

SYLLABLES = {"aa": ["the", "ing", "on", "er", "wh"], "bb": ["ción", "ll", "ra", "que", "os"], "ru": ["ст", "ов", "ни", "про"],
             "uk": ["їв", "ст", "ів", "ні"]}


def text(lang, draw, words=40):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3))) for _ in range(words)) + "."


def labelled(documents, rows):
    return documents([(i, t) for i, (_, t) in enumerate(rows)]).drop("lang").join(
        documents([]).sparkSession.createDataFrame([(i, lang) for i, (lang, _) in enumerate(rows)], "doc_id long, lang string"), "doc_id")


def test_languages_of_whole_and_mixed_texts(spark, documents):
    draw = random.Random(1)
    rows = [(lang, text(lang, draw)) for lang in SYLLABLES for _ in range(40)] + [(None, text("aa", draw)), ("aa", None), ("bb", "12 !")]
    model = language.fit_languages(labelled(documents, rows), F.col("doc_id") % 4 != 0)
    assert model.languages == sorted(SYLLABLES)
    first, second = text("aa", draw, 60), text("ru", draw, 40)
    asked = [text(lang, draw) for lang in SYLLABLES] + [f"{first} {second}", None, "", "12 %", "ΑΒΓ", text("bb", draw, 60_000)]
    got = language.identify_languages(documents(list(enumerate(asked))).withColumn("language", F.lit(1)), model)
    found = [r["language"] for r in got.orderBy("doc_id").collect()]
    assert [r["lang"] for r in found] == [*SYLLABLES, "aa", "und", "und", "und", found[8]["lang"], "bb"]
    assert found[8]["lang"] in SYLLABLES and all(0 <= r["score"] <= 1 for r in found)
    assert [s["lang"] for s in found[4]["spans"]] == ["aa", "ru"]
    assert found[4]["spans"][1]["start"] == len(first) + 1 and found[4]["spans"][1]["end"] == len(asked[4])
    assert found[5]["score"] == 0 and found[5]["spans"] == []


def test_paths_equal_those_of_all_possible_ones():
    draw = np.random.default_rng(5)
    texts = [(-5 * draw.random((n, 3)) ** 3 * 4).astype(np.float32) for n in (1, 2, 5, 7, 7, 8) for _ in range(5)]
    cost = lambda scores, path: sum(s[k] for s, k in zip(scores, path)) - language.SWITCH_PENALTY * np.count_nonzero(np.diff(path))
    for scores, path in zip(texts, language.best_paths(texts)):
        best = max(cost(scores, p) for p in itertools.product(range(3), repeat=len(scores)))
        assert abs(cost(scores, path) - best) < 1e-3
        whole = language.constant_path(scores)
        assert whole is None or abs(cost(scores, [whole] * len(scores)) - best) < 1e-3


def test_nothing_to_learn_from(spark, documents):
    model = language.fit_languages(documents([(1, None), (2, "")]), F.lit(True))
    assert language.identify_languages(documents([(1, "some words")]), model).first()["language"]["lang"] == "und"
    assert language.identify_languages(documents([]), model).count() == 0
