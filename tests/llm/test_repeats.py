import random

from skyledger.llm import repeats


def brute_force(rows, k):
    """Every window of every document against every smaller doc_id."""
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - k + 1):
            w = tuple(words[i : i + k])
            if doc_id is not None:
                first[w] = min(first.get(w, doc_id), doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - k + 1):
            if doc_id is not None and first[tuple(words[i : i + k])] < doc_id:
                gone.update(range(i, i + k))
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc_id, len(words), len(gone), kept.decode()))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(7)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnopqrst") for _ in range(n))
    passage, long = text(14), text(400)
    rows = [(i, text(rng.randint(0, 60))) for i in range(40)]
    rows += [(100 + i, f"{text(5)} {passage}\n{text(i)}") for i in range(12)]
    rows += [(200, long), (150, long), (201, long + " tail"), (202, long.replace(" a ", " x ")), (203, passage + " " + passage)]
    rows += [(300, None), (301, ""), (302, " \t\n"), (None, long), (None, None), (200, long), (203, text(30)), (304, "ü ß " * 30), (305, "ü ß " * 20)]
    docs = spark.createDataFrame([(a, b, "x", "y") for a, b in rows], "doc_id long, text string, kept string, windows string")
    for k in (3, 10):
        assert sorted(map(tuple, repeats.without_repeats(docs, k).collect()), key=str) == brute_force(rows, k)


def test_empty_table_and_columns_kept(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeats.without_repeats(docs).count() == 0
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(1, text, 5), (2, "new words " + text, 6), (3, text, 7), (4, "short\ntext", None)], "doc_id long, text string, n_chars long")
    got = {r.doc_id: (r.text, r.n_chars) for r in repeats.drop_repeated_passages(docs).collect()}
    assert got == {1: (text, 5), 2: ("new words", 9), 4: ("short\ntext", None)}
