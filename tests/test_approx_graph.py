"""Sketch and graph queries against exact answers computed in the test."""

import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from skyledger.plans import network
from skyledger.plans.model import Model


@pytest.fixture(scope="module")
def staged(spark, data_root):
    return Model(spark, f"{data_root}/sf0.01").staged.cache()


def _edges(staged):
    return [(r[0], r[1]) for r in staged.filter(F.col("cancelled_flg") == 0).select("origin_code", "dest_code").collect()]


def test_components_and_reachability(spark, data_root, staged):
    edges = _edges(staged)
    adj, out = defaultdict(set), defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
        out[a].add(b)
    comp = {}
    for node in sorted(adj):
        if node in comp:
            continue
        seen, todo = {node}, deque([node])
        while todo:
            for nb in adj[todo.popleft()]:
                if nb not in seen:
                    seen.add(nb)
                    todo.append(nb)
        for s in seen:
            comp[s] = (min(seen), len(seen))
    got = {r[0]: (r[1], r[2]) for r in network.route_network_components(spark, f"{data_root}/sf0.01").collect()}
    assert got == comp
    counts = defaultdict(int)
    for r in staged.select("origin_code").collect():
        counts[r[0]] += 1
    start = sorted(counts, key=lambda c: (-counts[c], c))[0]
    dist, todo = {start: 0}, deque([start])
    while todo:
        a = todo.popleft()
        for b in out[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                todo.append(b)
    hops = {r[0]: r[1] for r in network.hub_reachability(spark, f"{data_root}/sf0.01").collect()}
    assert hops == dist


def test_network_rank_matches_power_iteration(spark, data_root, staged):
    edges = _edges(staged)
    w = defaultdict(int)
    for e in edges:
        w[e] += 1
    nodes = sorted({a for a, _ in w} | {b for _, b in w})
    n = len(nodes)
    out = defaultdict(int)
    for (a, _), c in w.items():
        out[a] += c
    r = {a: 1.0 / n for a in nodes}
    for _ in range(300):
        dangling = sum(r[a] for a in nodes if out[a] == 0)
        nr = {a: 0.15 / n + 0.85 * dangling / n for a in nodes}
        for (a, b), c in w.items():
            nr[b] += 0.85 * r[a] * c / out[a]
        r = nr
    got = {row[0]: row[1] for row in network.airport_network_rank(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(nodes)
    for a in nodes:
        assert abs(got[a] - r[a]) <= 1e-4 * r[a]
