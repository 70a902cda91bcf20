import hashlib
import math
import random

import numpy as np

from skyledger.llm import vector_codes as vc


def plain_codes(rows, parts, entries, rounds):
    """Every part against every entry, in plain integers."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    cut = lambda v: [v[p * len(v) // parts : (p + 1) * len(v) // parts] for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in sorted(kept, key=lambda r: r[:2])[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, x: min((distance(x, e), k) for k, e in enumerate(books[p]))
    for _ in range(rounds):
        found = [[nearest(p, cut(v)[p])[1] for _, v, _ in kept] for p in range(parts)]
        for p in range(parts):
            for k in set(found[p]):
                mine = [cut(v)[p] for (_, v, _), e in zip(kept, found[p]) if e == k]
                books[p][k] = [sum(c) // len(mine) for c in zip(*mine)]
    out, lost = [], {}
    for i, v, label in kept:
        best = [nearest(p, x) for p, x in enumerate(cut(v))]
        error = sum(d for d, _ in best)
        lost[label] = lost.get(label, 0) + error
        out.append((i, "".join(f"{k:02x}" for _, k in best), error, label))
    sha = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return sorted(((i, c, e, lost[label], sha) for i, c, e, label in out), key=str)


def test_tree_finds_the_lowest_of_the_nearest_entries():
    rng = np.random.default_rng(4)
    for width, reach, n in ((1, 20, 64), (2, 6, 200), (4, 40, 64), (4, 1 << 27, 64), (3, 1, 30), (4, 60, 1)):
        entries = rng.integers(-reach, reach, (n, width))
        points = np.concatenate([rng.integers(-reach, reach, (500, width)), entries])
        entry, best = vc.SplitTree(entries).nearest(points)
        all_distances = vc.squared(points, entries)
        assert (entry == all_distances.argmin(axis=1)).all() and (best == all_distances.min(axis=1)).all()


def test_tree_rules_out_subtrees(monkeypatch):
    rng = np.random.default_rng(5)
    entries, points = rng.integers(-1000, 1000, (64, 2)), rng.integers(-1000, 1000, (400, 2))
    compared, squared = [], vc.squared
    tree = vc.SplitTree(entries)
    monkeypatch.setattr(vc, "squared", lambda a, b: compared.append(len(a) * len(b)) or squared(a, b))
    tree.nearest(points)
    assert sum(compared) < 0.6 * len(points) * len(entries)


def test_codes_equal_plain_integers(spark):
    rng = random.Random(2)
    rows = [(i, [rng.uniform(-0.5, 0.5) for _ in range(8)], rng.choice([1, 2, None])) for i in range(300)]
    rows += [rows[7], rows[250], (400, None, 1), (401, [], 2), (402, [0.0] * 7 + [None], 1), (403, [math.nan] * 8, 1), (404, [math.inf] + [0.0] * 7, None), (405, [-1 / 512] * 8, 3)]
    df = spark.createDataFrame([(i, v, label, "x", 0) for i, v, label in rows], "vec_id long, embedding array<double>, label int, code string, error int")
    got = sorted(map(tuple, vc.compress(df.repartition(5), 4, 20, 2).collect()), key=str)
    assert got == plain_codes(rows, 4, 20, 2)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(3, [0.5, 1.0], None), (None, [0.25, -1.0], 4)], "vec_id long, embedding array<float>, label int")
    rows = vc.compress(df, 2).collect()
    assert {(r.vec_id, r.code, r.error) for r in rows} == {(None, "0000", 0), (3, "0101", 0)}
    empty = vc.compress(df.limit(0), 2)
    assert empty.columns == vc.compress(df, 2).columns and empty.count() == 0
