"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from vitrine.llm import spelling_variants as sv


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_all_near_words_are_found(spark):
    rng = random.Random(4)
    # Few letters and repeated bigrams, so that rare ones and their places are ambiguous.
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(700)} | {"aaaaaa", "aaaaaaa", "bbbbbb"}
    counts = {w: rng.choice([5, 6, 30, 200, 1000]) for w in words}
    near: dict[str, set[str]] = {w: set() for w in words}
    for a, b in itertools.combinations(words, 2):
        if _near(a, b):
            near[a].add(b)
            near[b].add(a)
    found = {r.word: r for r in sv.spelling_variants(spark, spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(found) == words
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    for w, row in found.items():
        root = w
        while form[root]:
            root = form[root]
        assert (row.n_near, row.form, row.form_n, row.root) == (len(near[w]), form[w], counts.get(form[w]), root)


def test_pivots_are_rarest_without_overlap():
    assert sv.choose_pivots([(1, 5), (2, 1), (3, 4)]) == [1, 3]
    assert sv.choose_pivots([(4, 1), (1, 9), (2, 3)]) == [2, 4]


def test_words_of_texts(spark):
    texts = [("Straße STRASSE Éclairs, don't",), (None,), ("",), ("banana Banana bananas ÉCLAIRS",)]
    words = spark.createDataFrame(texts, "text string").select(F.explode(sv.text_words("text")).alias("word"))
    found = {r.word: r.n for r in sv.count_words(words, least_count=1).collect()}
    assert found == {"straße": 1, "strasse": 1, "Éclairs": 2, "banana": 2, "bananas": 1}


def test_no_words(spark):
    assert sv.spelling_variants(spark, spark.createDataFrame([], "word string, n long")).count() == 0


def test_no_table_of_words_is_sent_whole_to_every_task(spark, capsys):
    words = spark.createDataFrame([("letter", 50), ("leter", 5), ("letters", 9)], "word string, n long")
    sv.near_words(spark, words).explain()
    sv.spelling_variants(spark, words).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "BroadcastHashJoin" not in plans
