import random

import pytest

from skyledger.llm import near_duplicates


def brute_force(rows, k=5):
    """Compare every pair of documents."""
    sets = {}
    for doc_id, text in rows:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i : i + k]) for i in range(len(w) - k + 1)} or ({tuple(w)} if w else set())
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in sets}


@pytest.mark.parametrize("block", [2, 500])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_GROUPS", block)
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(1, 5)))
    text = lambda n: [word() for _ in range(n)]
    rows, passage = [], text(30)
    for base in range(25):
        words = text(rng.randint(1, 120))
        for copy in range(rng.randint(1, 12)):
            changed = list(words)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = word()
            rows.append(" ".join(changed).upper() if copy == 3 else " ".join(changed))
    rows += [" ".join(text(20) + passage) for _ in range(20)] + [" ".join(passage)] * 5
    # A chain whose ends are not similar to each other.
    chain = text(100)
    for step in range(12):
        chain = chain[3:] + text(3)
        rows.append(" ".join(chain))
    rows += [None, "", " \n", "One", "one", "one two", "a b c d e", "A b c d e\n"]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i * 3, t, i, i) for i, t in enumerate(rows)], "doc_id long, text string, set_id int, size int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == brute_force([(i * 3, t) for i, t in enumerate(rows)])


def test_a_text_that_many_quote_makes_no_row_per_pair(spark):
    # 300 sets of 200 n-grams share ten, too few to be similar; two of them share ten more.
    rows = [(gram, s, 200, s) for s in range(300) for gram in range(10)] + [(gram, s, 200, s) for s in (7, 8) for gram in range(10, 20)]
    members = spark.createDataFrame(rows, "gram long, set_id long, size long, component long")
    assert near_duplicates._meetings(members, 80).count() <= 300
    assert [tuple(r) for r in near_duplicates._near_groups(members, 80).collect()] == [(7, 8)]


def test_odd_tables(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    text = "one two three four five six"
    docs = spark.createDataFrame([(5, text, "x"), (5, text, "x"), (None, text, None), (7, text, "y"), (8, "other words", "z")], "doc_id long, text string, source string")
    found = sorted(map(tuple, near_duplicates.near_duplicate_groups(docs).collect()), key=str)
    assert found == [(5, 2, 5), (5, 2, 5), (7, 2, 5), (8, 1, 8), (None, 2, None)]
    assert sorted(r.source or "" for r in near_duplicates.keep_one_per_group(docs).collect()) == ["", "x", "x", "z"]


def test_repeated_rows_do_not_raise_similarity(spark):
    words = [f"w{i}" for i in range(100)]
    a, b = " ".join(words), " ".join(words[:83] + [f"x{i}" for i in range(17)])  # 79 of 113 runs in common
    docs = spark.createDataFrame([(1, a), (1, a), (2, b)], "doc_id long, text string")
    assert sorted(r.component_id for r in near_duplicates.near_duplicate_groups(docs).collect()) == [1, 1, 2]
    assert sorted(r.doc_id for r in near_duplicates.keep_one_per_group(docs).collect()) == [1, 1, 2]
