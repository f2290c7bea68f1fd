"""URL filters: fixed rules first, then a classifier on character n-grams.

A rule names a host and the beginning of a path and allows or blocks every URL
on that host or a subdomain of it whose path begins so; of several fitting rules
the longest decides. All other URLs are judged by a logistic regression on hashed
character n-grams of host and path, trained from a small labelled URL table.

A null URL and one without ``://`` have an empty host and path. They fit no rule
and have no n-grams, so they are allowed as long as most examples are.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .training import fit_logistic, sigmoid

# (host, beginning of the path, verdict)
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Examples made up for training: URLs worth keeping (0) and unwanted ones (1).
LABELLED_URLS = [
    ("https://www.city-library.net/en/catalogue/history", 0), ("https://blog.gardening.net/en/2021/roses", 0),
    ("http://physics.university.edu/courses/101", 0), ("https://news.daily-post.com/world/economy", 0),
    ("https://m.weather-report.net/es/752", 0), ("https://www.cooking-recipes.com/en/soup/85", 0),
    ("http://museum.art.net/fr/expositions/33", 0), ("https://docs.software.net/en/guide/install", 0),
    ("https://travel-notes.net/de/berlin/412", 0), ("https://forum.bicycles.com/en/threads/991", 0),
    ("http://www.local-council.net/meetings/2020", 0), ("https://science-journal.net/en/articles/17", 0),
    ("https://m.football-results.com/en/640", 0), ("https://blog.photography.net/en/portraits", 0),
    ("https://www.health-service.net/en/advice/89", 0), ("http://books.reader.net/en/novels/203", 0),
    ("https://history-of-music.com/en/baroque", 0), ("https://school.teaching.net/en/maths/7", 0),
    ("https://www.railways.net/en/timetable/370", 0), ("http://birds-and-trees.com/en/oak/55", 0),
    ("https://blog.the-other-one.net/en/960", 0), ("https://m.theatre.com/en/474.html", 0),
    ("https://wiki.languages.net/en/grammar/verbs", 0), ("https://www.tradition.com/en/148.html", 0),
    ("https://m.the-herald.com/en/512", 0), ("http://the-three-rivers.com/es/67#top", 0),
    ("https://m.thinking-aloud.com/en/93?page=2", 0), ("https://www.otherwise.com/en/830/", 0),
    ("http://m.threads-and-yarn.com/es/204", 0), ("https://blog.northern-lights.com/en/611", 0),
    ("https://www.casino-win.com/en/bonus", 1), ("http://online-casino.net/en/slots/12", 1),
    ("https://m.casino-jackpot.com/play", 1), ("http://win-big-casino.net/free-spins", 1),
    ("https://poker-betting.com/en/odds/3", 1), ("http://lucky-slots-win.net/en/31", 1),
    ("https://www.cheap-pills.com/en/450", 1), ("http://pills-online.net/viagra", 1),
    ("https://m.buy-cheap-pills.net/en/7", 1), ("http://discount-pharmacy-pills.com/order", 1),
    ("https://cheap-replica-watches.com/en/sale", 1), ("http://cheap-meds.net/en/no-prescription", 1),
    ("https://spam-farm.net/en/728", 1), ("http://www.link-farm.com/en/seo-links/9", 1),
    ("https://m.spam-links.net/en/44", 1), ("http://content-farm-spam.com/en/5", 1),
    ("https://xxx-porn-videos.com/en/hot", 1), ("http://adult-porn.net/free/xxx", 1),
    ("https://hot-sex-cams.net/live", 1), ("http://free-crypto-win.com/double-your-money", 1),
    ("https://payday-loans-fast.com/apply", 1), ("http://warez-cracks.net/download/keygen", 1),
]

BUCKETS = 4096
NGRAM_LENGTHS = (3, 4, 5)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ngram_features(host: str, path: str) -> np.ndarray:
    """Hashed n-gram counts of host and path, scaled to length one."""
    out = np.zeros(BUCKETS)
    for part, text in (("h", f".{host}."), ("p", path)):
        if len(text) > 2:
            for n in NGRAM_LENGTHS:
                for i in range(len(text) - n + 1):
                    out[zlib.crc32(f"{part}{text[i:i + n]}".encode()) % BUCKETS] += 1
    return out / max(np.linalg.norm(out), 1)


def fit_urls(labelled: DataFrame) -> np.ndarray:
    """Regression weights from a small table of (url, unwanted 0 or 1)."""
    rows = labelled.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "unwanted").toPandas()
    x = np.stack([ngram_features(h, p) for h, p in zip(rows["host"], rows["path"])])
    # The weights of a ridge regression lie in the span of the examples, which is far smaller.
    basis = np.linalg.qr(x.T)[0]
    beta = fit_logistic(x @ basis, rows["unwanted"].to_numpy(float), penalty=0.05)
    return np.append(basis @ beta[:-1], beta[-1])


def filter_urls(pages: DataFrame, weights: np.ndarray, rules: list[tuple[str, str, str]] | None = None,
                url_col: str = "url") -> DataFrame:
    """``pages`` with host, path, rule, score (probability of being unwanted) and verdict.

    Columns of these names are replaced. ``rule`` is null where no rule fits.
    """
    rules = sorted(RULES if rules is None else rules, key=lambda r: -len(r[0] + r[1]))
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    @F.pandas_udf(T.DoubleType())
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        w = shared.value
        for hosts, paths in batches:
            yield pd.Series([sigmoid(ngram_features(h, p) @ w[:-1] + w[-1]) for h, p in zip(hosts, paths)], dtype=float)

    host, path = F.col("host"), F.col("path")
    rule = verdict = F.lit(None).cast("string")
    for rule_host, start, what in reversed(rules):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(start)
        rule = F.when(fits, F.lit(rule_host + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(what)).otherwise(verdict)
    return (pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
            .withColumns({"rule": rule, "score": score(host, path)})
            .withColumn("verdict", F.coalesce(verdict, F.when(F.col("score") >= 0.5, "block").otherwise("allow"))))
