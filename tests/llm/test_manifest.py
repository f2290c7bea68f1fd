"""The manifest against a plain computation with hashlib."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import manifest

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, digest string, rank int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def fold(digests, proofs):
    """The top of a list of (digest, members) nodes; adds each level's siblings to the proofs of the members."""
    while len(digests) > 1:
        above = []
        for at in range(0, len(digests), 16):
            run = digests[at:at + 16]
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            above.append((sha("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        digests = above
    return digests[0]


def expected(rows):
    order = sorted(range(len(rows)), key=lambda k: (rows[k][0] is not None, rows[k][0] or 0, leaf_of(rows[k])))
    proofs, tops, subroot = dict.fromkeys(order, ""), [], {}
    for source in sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        top = fold([(leaf_of(rows[k]), [k]) for k in order if rows[k][1] == source], proofs)
        subroot |= dict.fromkeys(top[1], top[0])
        tops.append(top)
    root = fold(tops, proofs)[0]
    return sorted((rows[k][0] or -1, leaf_of(rows[k]), subroot[k], root, sha(proofs[k])) for k in order)


def proved(spark, rows, claimed=None):
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], COLUMNS)
    path = F.col("path")
    return manifest.prove(docs, claimed).select(
        F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "leaf", "subroot", "root", manifest.digest(manifest.siblings(path)).alias("proof"),
        (manifest.folded(F.col("claimed"), path) == F.col("root")).alias("holds"))


def documents(sizes):
    draw = random.Random(3)
    ids = draw.sample(range(10_000), sum(sizes.values()))
    return [(ids.pop(), source, draw.choice(["en", None]), 3, draw.choice(["", None, "Größe", "A b"]))
            for source, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {"a": 16, None: 17}, {None: 1, "B": 300, "a": 33, "é": 1, "": 2}, {f"site{k}": 1 + k % 3 for k in range(20)}])
def test_proofs_equal_a_plain_computation(spark, sizes):
    rows = documents(sizes)
    got = proved(spark, rows).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(rows) and all(r["holds"] for r in got)


def test_altered_documents_fail_and_repeated_rows_have_their_own_proofs(spark):
    rows = documents({"a": 40, "b": 3})
    rows += [rows[0]] * 40 + [(None, "a", None, None, None)]
    altered = manifest.leaf_digest(text=F.lower("text"))
    got = proved(spark, rows, altered).collect()
    assert sorted(tuple(r)[:5] for r in got) == expected(rows)
    text = {leaf_of(r): r[4] for r in rows}
    assert all(r["holds"] == (text[r["leaf"]] is None or text[r["leaf"]] == text[r["leaf"]].lower()) for r in got)


def test_no_documents(spark):
    assert proved(spark, []).count() == 0
