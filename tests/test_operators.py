import datetime as dt
import random

from pyspark.sql import functions as F

from skyledger.functions.time import OPEN_END
from skyledger.operators import graph
from skyledger.operators.asof import asof_lookup
from skyledger.operators.intervals import validity_intervals

T0 = dt.datetime(2024, 1, 1)
END = dt.datetime(5999, 1, 1)


def _random_series(seed, keys=3, n=120):
    rnd = random.Random(seed)
    rows = set()
    for _ in range(n):
        k = f"K{rnd.randrange(keys)}"
        # spread over ~4 months so bucket boundaries are crossed
        rows.add((k, T0 + dt.timedelta(minutes=rnd.randrange(0, 4 * 30 * 24 * 60, 37))))
    return sorted(rows)


def test_validity_intervals_match_plain_lead(spark):
    rows = _random_series(1)
    df = spark.createDataFrame([(k, t, i) for i, (k, t) in enumerate(rows)], "k string, ts timestamp, v int")
    out = {(r.k, r.ts): r.valid_to_dttm for r in validity_intervals(df, "k", "ts", bucket="week").collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        ts = sorted(t for kk, t in rows if kk == k)
        for a, b in zip(ts, ts[1:] + [END]):
            expected[(k, a)] = b
    assert out == expected


def test_intervals_neither_overlap_nor_gap_and_one_open(spark):
    rows = _random_series(2)
    df = spark.createDataFrame(rows, "k string, ts timestamp")
    out = validity_intervals(df, "k", "ts", bucket="month").collect()
    by_key = {}
    for r in out:
        by_key.setdefault(r.k, []).append((r.ts, r.valid_to_dttm))
    for spans in by_key.values():
        spans.sort()
        assert sum(1 for _, e in spans if e == END) == 1
        for (a, e), (b, _) in zip(spans, spans[1:]):
            assert e == b


def test_late_observation_shortens_predecessor(spark):
    base = [("K", T0.replace(hour=8)), ("K", T0.replace(hour=9)), ("K", T0.replace(hour=10))]
    late = base + [("K", T0.replace(hour=8, minute=30))]
    df = spark.createDataFrame(late, "k string, ts timestamp")
    out = {r.ts: r.valid_to_dttm for r in validity_intervals(df, "k", "ts").collect()}
    assert out[T0.replace(hour=8)] == T0.replace(hour=8, minute=30)


def _brute_asof(left, right):
    res = []
    for lk, lt, lid in left:
        best = None
        for rk, rt, rend, rv in right:
            if rk == lk and lt is not None and rt <= lt and lt < rend and (best is None or rt > best[0]):
                best = (rt, rv)
        res.append((lid, best[1] if best else None))
    return sorted(res)


def test_asof_lookup_matches_brute_force(spark):
    rnd = random.Random(7)
    obs = _random_series(3, keys=3, n=60)
    right = []
    for k in {k for k, _ in obs}:
        ts = sorted(t for kk, t in obs if kk == k)
        for a, b in zip(ts, ts[1:] + [END]):
            right.append((k, a, b, rnd.random()))
    left = []
    for i in range(300):
        k = f"K{rnd.randrange(4)}"  # K3 has no observations
        t = T0 + dt.timedelta(minutes=rnd.randrange(-5000, 4 * 30 * 24 * 60))
        left.append((k, t, i))
    # exact hits on an observation and a NULL time
    left.append((obs[0][0], obs[0][1], 1000))
    left.append(("K0", None, 1001))
    ldf = spark.createDataFrame(left, "k string, t timestamp, id int")
    rdf = spark.createDataFrame(right, "rk string, vf timestamp, vt timestamp, v double")
    out = asof_lookup(ldf, rdf, "k", "t", "rk", "vf", ["v"], right_end="vt", bucket="day")
    got = sorted((r.id, r.v) for r in out.collect())
    assert len(got) == len(left)
    assert got == _brute_asof(left, right)


def test_graph_components_hops_and_rank(spark):
    edges = [("A", "B", 3), ("B", "C", 1), ("C", "A", 2), ("D", "E", 1), ("E", "F", 5), ("A", "D", 1)]
    edges += [("X", "Y", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    comp = {r.node: r.label for r in graph.connected_components(df).collect()}
    assert comp == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "A", "F": "A", "X": "X", "Y": "X"}
    hops = {r.node: r.hops for r in graph.shortest_hops(df, "B").collect()}
    assert hops == {"B": 0, "C": 1, "A": 2, "D": 3, "E": 4, "F": 5}
    ranks = {r.node: r.rank for r in graph.pagerank(df).collect()}
    # dense power iteration gives the expected ranks
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    n = len(nodes)
    out = {a: sum(w for s, _, w in edges if s == a) for a in nodes}
    r = {a: 1.0 / n for a in nodes}
    for _ in range(500):
        dangling = sum(r[a] for a in nodes if out[a] == 0)
        r = {
            b: 0.15 / n + 0.85 * (sum(r[s] * w / out[s] for s, d, w in edges if d == b) + dangling / n)
            for b in nodes
        }
    for a in nodes:
        assert abs(ranks[a] - r[a]) / r[a] < 1e-6
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_components_of_long_chains_take_few_rounds(spark, monkeypatch):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 1000)
    chain = list(zip(ids, ids[1:]))
    others = [(20_000, 20_001), (20_001, 20_002), (20_002, 20_000), (30_000, 30_000), (40_000, 40_001), (40_001, 40_000)]
    rounds, checkpoint = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: rounds.append(1) or checkpoint(df, eager))
    got = {r.node: r.label for r in graph.connected_components(spark.createDataFrame(chain + others, "src long, dst long")).collect()}
    assert got == {i: min(ids) for i in ids} | {20_000: 20_000, 20_001: 20_000, 20_002: 20_000, 30_000: 30_000, 40_000: 40_000, 40_001: 40_000}
    assert len(rounds) - 2 < 20
