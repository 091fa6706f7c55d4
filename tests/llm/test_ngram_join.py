"""Similarity join of n-gram sets against all pairs. All texts are made up."""

import random

import numpy as np
import pytest

from jobsift.llm import near_dedup, ngram_join
from tests.llm.test_corpus_operators import shingles

SCHEMA = "doc_id bigint, text string, set_id int"


def groups(texts, k, percent):
    sets, group = [shingles(t, k) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def near_copies(rng, count):
    """Texts in chains and stars of edits, texts of one template, and odd ones."""
    word = lambda: "".join(rng.choices("abcdefg", k=4))
    out = [None, "", " \n", "one", "One", "a b c", "a b c d"]
    for _ in range(count):
        line = [[word() for _ in range(rng.randrange(5, 120))]]
        for _ in range(rng.randrange(6)):
            words = list(rng.choice(line))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = word()
            line.append(words[: len(words) - rng.randrange(3)])
        out += [" ".join(words) for words in line]
    form = [word() for _ in range(100)]
    for _ in range(60):  # alike, but mostly not enough
        words = list(form)
        for _ in range(rng.choice([1, 3, 5])):
            words[rng.randrange(100)] = rng.choice(form)
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize("percent, partitions", [(85, 8), (80, 200), (60, 8)])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, percent, partitions):
    monkeypatch.setattr(ngram_join, "TREE_SETS", 7)
    monkeypatch.setattr(ngram_join, "WALKS_AT_ONCE", 100)
    texts = near_copies(random.Random(percent), 40)
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = {r.doc_id: tuple(r[1:]) for r in ngram_join.similar_groups(rows, 4, percent).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert got == groups(texts, 4, percent)


def test_walks_find_every_pair_that_is_alike():
    rng = np.random.default_rng(3)
    for _ in range(30):
        sets = [np.unique(np.append(0, rng.integers(1, 14, rng.integers(1, 13)))) for _ in range(40)]
        path = np.full((40, 4), np.iinfo(np.int64).max)
        for i, s in enumerate(sets):
            path[i, : min(len(s) - 1, 4)] = s[1:5]
        sizes = np.array([len(s) for s in sets])
        found = {frozenset((int(x), int(y))) for xs, ys in ngram_join.walk(
            np.zeros(40, int), sizes, sizes, path, np.arange(40), np.zeros(40, int), 70) for x, y in zip(xs, ys)}
        alike = {frozenset((i, j)) for i in range(40) for j in range(i)
                 if 100 * len(np.intersect1d(sets[i], sets[j])) >= 70 * len(np.union1d(sets[i], sets[j]))}
        assert alike <= found < {frozenset((i, j)) for i in range(40) for j in range(i)}


def test_near_copies_among_many_texts_that_are_somewhat_alike(spark):
    """Every pair of texts shares a template; only the true copies are alike enough, wherever they stand."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    form = [word() for _ in range(180)]
    texts = []
    for _ in range(500):
        own = form + [word() for _ in range(24)]
        texts += [" ".join(own), " ".join(own[:-12] + [word() for _ in range(12)])]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(rows, 5, 85).collect()}
    assert got == {i: i - i % 2 for i in range(1000)}


def test_few_texts_in_many_partitions(spark):
    texts = [" ".join(map(str, range(i, 60))) for i in range(6)]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], SCHEMA)
    spark.conf.set("spark.sql.shuffle.partitions", 200)
    try:
        got = {r.component_id for r in near_dedup.near_duplicate_groups(rows).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert got == {0}


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(3, text, 1), (3, text, 1), (None, text + " x", 2), (None, None, 3), (3, "b", 4),
                                  (None, "b c", 5), (None, "c c", 5)], SCHEMA)
    got = ngram_join.similar_groups(rows).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [
        (3, 26, 3), (3, 26, 3), (None, 27, 3), (None, 0, None), (3, 1, 3), (None, 1, None), (None, 1, None)]))
    assert ngram_join.similar_groups(rows.limit(0)).count() == 0
