import random

import numpy as np
import pytest

from skyledger.llm import runs


def longest_lyndon(s, i):
    """The longest prefix of s[i:] that is smaller than all of its own endings."""
    return max(k for k in range(1, len(s) - i + 1) if all(s[i : i + k] < s[i + j : i + k] for j in range(1, k)))


def all_runs(s, least=6, repeats=4):
    """Every stretch against every period."""
    found = []
    for p in range(1, len(s)):
        i = 0
        while i + p < len(s):
            if s[i] != s[i + p]:
                i += 1
                continue
            j = i
            while j + p < len(s) and s[j] == s[j + p]:
                j += 1
            stretch, length = s[i : j + p], j + p - i
            smallest = next(q for q in range(1, p + 1) if all(stretch[k] == stretch[k + q] for k in range(length - q)))
            if smallest == p and length >= max(least, repeats * p):
                found.append((i, length, p))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def strings():
    rng = random.Random(3)
    for _ in range(400):
        letters = rng.choice([1, 2, 3, 8])
        s = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
        for _ in range(rng.randint(0, 3)):
            root = [rng.randrange(letters) for _ in range(rng.randint(1, 9))]
            s += (root * 9)[: rng.randint(1, 60)] + [rng.randrange(letters)]
        yield s


def test_groups_are_the_longest_lyndon_words():
    for s in strings():
        ranks = np.unique(s, return_inverse=True)[1].tolist()
        size, group = runs.lyndon_groups(ranks)
        assert size == [longest_lyndon(s, i) for i in range(len(s))]
        words = {}
        for i, g in enumerate(group):
            assert words.setdefault(g, s[i : i + size[i]]) == s[i : i + size[i]]


def test_runs_equal_brute_force():
    total = 0
    for s in strings():
        expected = all_runs(s)
        total += len(expected)
        assert runs.find_runs(np.array(s)) == expected
    assert total > 300


def test_long_periods_and_very_long_texts():
    rng = random.Random(5)
    root = [rng.randrange(50) for _ in range(3001)]
    s = [51, *(root * 5), 52, *[7] * 100_000, 53]
    assert (1, 15005, 3001) in runs.find_runs(np.array(s))
    assert (15007, 100_000, 1) in runs.find_runs(np.array(s))


@pytest.fixture()
def collapsed(spark):
    rows = [(1, "so a b a b a b a b a c"), (2, "x\n" * 7), (3, None), (4, ""), (5, " \t "), (6, "no run here at all"), (None, "é é é é é é é"), (1, "so a b a b a b a b a c"), (7, "p p p p p p q q q q q q")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, period int")
    return runs.collapse_runs(docs)


def test_collapsed_texts(collapsed):
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed) for r in collapsed.collect()), key=str)
    twice = (1, 11, [(1, 9, 2)], (1, 9, 2), "so a b c")
    assert got == sorted(
        [twice, twice, (2, 7, [(0, 7, 1)], (0, 7, 1), "x"), (3, 0, [], None, ""), (4, 0, [], None, ""), (5, 0, [], None, ""), (6, 5, [], None, "no run here at all"),
         (None, 7, [(0, 7, 1)], (0, 7, 1), "é"), (7, 12, [(0, 6, 1), (6, 6, 1)], (0, 6, 1), "p q")], key=str)


def test_summary(collapsed):
    rows = {r.doc_id: r for r in runs.summarise_runs(collapsed).collect()}
    assert rows[1][1:6] == (1, 1, 9, 2, 4500)
    assert rows[3][1:6] == (0, None, None, None, None)
    assert rows[3].runs_sha256 == rows[3].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert runs.collapse_runs(collapsed.limit(0).selectExpr("doc_id", "collapsed AS text")).count() == 0
