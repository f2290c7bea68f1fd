"""The texts here are made up for the tests."""

import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, lines, near_duplicates, words


def prose(draw, n):
    return [f"w{draw.randrange(10 ** 6)}" for _ in range(n)]


def similarity(a, b):
    bags = [Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) for w in (a.split(), b.split())]
    return sum((bags[0] & bags[1]).values()) / sum((bags[0] | bags[1]).values())


def test_classes_equal_those_of_all_pairs(documents):
    draw = random.Random(11)
    passage, texts = prose(draw, 60), []
    for _ in range(12):
        base = prose(draw, 120)
        texts.append(base)
        for _ in range(draw.randrange(6)):
            copy = list(base)
            for _ in range(draw.randrange(5)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(copy)
    texts += [passage + prose(draw, 14) for _ in range(40)] + [["again"] * 90, ["again"] * 100, ["few", "words"], ["few", "words"]]
    texts = [" ".join(t) for t in texts]
    near = {i: i for i in range(len(texts))}

    def root(i):
        return i if near[i] == i else root(near[i])

    for i in range(len(texts)):
        for j in range(i):
            if similarity(texts[i], texts[j]) >= 0.8:
                a, b = sorted((root(i), root(j)))
                near[b] = a
    n = len(texts)
    docs = documents([*enumerate(texts), (n, None), (n + 1, ""), (n + 2, ""), (0, texts[0])]).withColumn("class_id", F.lit("clash"))
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == n + 4
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: root(i) for i in range(n)} | {n: n, n + 1: n + 1, n + 2: n + 2}
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and kept.count() == len({root(i) for i in range(n)}) + 3


def test_rows_with_null_or_shared_ids_are_not_lost(documents):
    docs = documents([(3, "one text of its own"), (5, "one text of its own"), (5, "quite another story"), (5, "and a third one"),
                      (5, "and a third one"), (None, "without an id"), (None, None)])
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in near_duplicates.keep_one_per_class(docs).collect()) == [
        (0, ""), (0, "without an id"), (3, "one text of its own"), (5, "and a third one"), (5, "quite another story")]


def test_duplicates_of_an_empty_table(documents):
    assert near_duplicates.near_duplicate_classes(documents([])).count() == 0


def test_boilerplate_goes_and_copies_stay(documents):
    rows = [(i, f" menu \n\nstory {i} told at length\nfooter", "a") for i in range(20)]
    rows += [(100 + i, "one copied article\nwith a second line", "a") for i in range(20)]
    rows += [(200, "menu\nelsewhere", "b"), (201, None, "a"), (202, "", None), (203, "menu", "a")]
    docs = documents(rows).withColumn("host", F.lit("clash"))
    got = {r["doc_id"]: (r["text"], r["n"]) for r in lines.drop_boilerplate_lines(docs, 0.3, dropped_col="n").collect()}
    assert got[3] == ("\nstory 3 told at length", 2)
    assert got[107] == ("one copied article\nwith a second line", 0)
    assert got[200] == ("menu\nelsewhere", 0) and got[201] == (None, 0) and got[202] == ("", 0) and got[203] == ("", 1)
    assert lines.drop_boilerplate_lines(documents([])).count() == 0


def test_a_long_notice_on_every_page_is_boilerplate(documents):
    notice = "all rights reserved and no part of this site may be copied " * 10
    docs = documents([(i, f"menu\nstory {i}\n{notice}\nfooter") for i in range(20)] + [(100 + i, f"page {i}") for i in range(20)])
    got = {r["doc_id"]: r["text"] for r in lines.drop_boilerplate_lines(docs, 0.3).collect()}
    assert got == {i: f"story {i}" for i in range(20)} | {100 + i: f"page {i}" for i in range(20)}


def test_leaks_are_found_with_other_numbers_but_not_with_mixed_up_ones(spark, documents):
    question = "a train covers 120 km in 3 hours, how far does it go in 5 hours if after 3 hours it keeps its speed"
    items = spark.createDataFrame([(1, question), (2, None), (3, "too short"), (1, question)], "item_id long, text string")
    docs = documents([
        (1, f"Some words before. {question} and some after"), (2, question.replace("3", "7").replace("120", "90").upper()),
        (3, question.replace("after 3", "after 4")), (4, "a clean text about trains that cover some distance in hours"),
        (5, None), (6, ""), (7, "1 2 3 4 5 6 7 8 9 10 11 12")])
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()} == {1, 2}
    assert {r["doc_id"] for r in decontamination.drop_leaks(docs, items).collect()} == {3, 4, 5, 6, 7}
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_each_occurrence_of_an_item_is_judged_by_itself(spark, documents):
    question = "a train covers {} km in {} hours, how far does it go in {} hours if it keeps its speed"
    twice = "first the shop sells {} red apples to a man and then the shop sells {} red apples to a man"
    items = spark.createDataFrame([(1, question.format(120, 3, 5)), (2, twice.format(4, 9))], "item_id long, text string")
    exact, other, mixed = question.format(120, 3, 5), question.format(90, 3, 7), question.format(80, 4, 4)
    docs = documents([
        (1, f"{exact}? {other}?"), (2, f"{other} and {exact}"), (3, f"{exact} " + "more words " * 50 + "a train covers 7 km in 3 hours, how far"),
        (4, twice.format(4, 9)), (5, twice.format(6, 6)), (6, f"{mixed} {mixed}"),
        (7, exact.replace("how far", "so tell me now how far") + " " + "more words " * 50 + other)])
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {
        (1, 1), (2, 1), (3, 1), (4, 2), (7, 1)}


def test_items_of_mostly_numbers_and_names_are_found_word_by_word(spark, documents):
    names = "the winners were Anna Berg, Carl Dahl, Eva Falk, Gus Holm and Ida Juhl"
    items = spark.createDataFrame([(1, "Solve 3x + 5 = 20"), (2, names), (3, "Paris 1900 London 1908")], "item_id long, text string")
    docs = documents([(1, "now Solve 3x + 5 = 20 at home"), (2, "Solve 4x + 5 = 20"), (3, f"we heard that {names}"),
                      (4, "held in Paris 1900, London 1908 and later"), (5, "held in Paris 1924, London 1948 and later")])
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 1), (3, 2), (4, 3)}


def test_items_full_of_names_are_found_in_any_letter_case(spark, documents):
    item = "did Anna Weber meet Jonas Falk in Turin before Clara Moss wrote to Emil Brandt about the Vienna archive"
    copies = [item, item.lower(), item.upper(), item.title()]
    docs = documents([(i, f"Something else first. {c} and more.") for i, c in enumerate(copies)] + [(9, "did someone else meet in spring")])
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r["doc_id"] for r in decontamination.find_leaks(docs, items).collect()} == {0, 1, 2, 3}


def test_word_hashes_use_all_their_bits():
    found = {words.hash_word(f"w{i:06d}") for i in range(200_000)}
    assert len({h >> 32 for h in found}) > 199_900 and len({h & 0xFFFFFFFF for h in found}) > 199_900
    assert len({(h >> 32) ^ (h & 0xFFFFFFFF) for h in found}) > 199_900
