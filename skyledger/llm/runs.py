"""Find stretches of words that repeat with a fixed period, and collapse them.

A run is a longest stretch in which words one period apart are equal. Every
run contains a Lyndon word of its period's length, its root, under the order of
words or under the reverse order. So the longest Lyndon word at each place,
under both orders, gives all runs: each root is compared with what stands
before and after it, and the run ends where a word differs.

The longest Lyndon words come from the first phase of Baier's suffix sorting,
which groups places by them in linear time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .words import id_and_bytes, slices

LEAST_WORDS = 6
LEAST_REPEATS = 4
GRAM = 3

RUN = "struct<start:long,length:long,period:long>"
RUNS = f"doc_id long, n_words long, runs array<{RUN}>, strongest {RUN}, collapsed string"


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """The longest Lyndon word at each place: its length, and a number that equal words share.

    Places start in groups by symbol, which are taken from the greatest down. A
    place that stands right before places of the group taken has its own word
    followed by theirs, which makes a longer Lyndon word: it moves to a new
    group just above its old one. Places of groups taken are final and leave
    the chain of neighbours.
    """
    n = len(symbols)
    members: list[list[int]] = [[] for _ in range(max(symbols, default=-1) + 1)]
    group = [-1, *symbols]
    for place in range(1, n + 1):
        members[group[place]].append(place)
    size = [1] * len(members)
    lower = list(range(-1, len(members) - 1))
    higher = list(range(1, len(members) + 1))
    before, after = list(range(-1, n + 1)), list(range(1, n + 3))
    taken = len(members) - 1
    while taken >= 0:
        followers: dict[int, int] = {}
        for place in members[taken]:
            if group[place] == taken:
                left, right = before[place], after[place]
                after[left], before[right] = right, left
                followers[left] = followers.get(left, 0) + 1
        followers.pop(0, None)
        moves = followers.items() if max(followers.values(), default=1) == 1 else sorted(followers.items(), key=lambda m: -m[1])
        made: dict[tuple[int, int], int] = {}
        for place, copies in moves:
            old = group[place]
            new = made.get((old, copies))
            if new is None:
                new = made[old, copies] = len(members)
                members.append([])
                size.append(size[old] + copies * size[taken])
                above = higher[old]
                lower.append(old)
                higher.append(above)
                higher[old] = new
                lower[above] = new
            members[new].append(place)
            group[place] = new
        members[taken] = []
        taken = lower[taken]
    return [size[g] for g in group[1:]], group[1:]


def repetitive_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of separate stretches that hold every run between them.

    In a run of period p, each three words come again within p places, for at
    least 3p - 2 places in a row. Periods are tried by powers of two.
    """
    n = len(words) - GRAM + 1
    if n < LEAST_WORDS - GRAM:
        return []
    value = words.astype(np.uint64)
    grams = (value[:-2] * np.uint64(0x9E3779B97F4A7C15) + value[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + value[2:]
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    gap = np.full(n, len(words), np.int64)
    gap[order[:-1][same]] = np.diff(order)[same]
    edges = np.zeros(len(words) + 1, np.int64)
    period = 1
    while 3 * period - 2 <= n:
        near = np.concatenate([[False], gap < 2 * period, [False]])
        turns = np.flatnonzero(near[1:] != near[:-1])
        starts, ends = turns[::2], turns[1::2]
        long = ends - starts >= max(3 * period - 2, LEAST_WORDS - GRAM)
        edges[starts[long]] += 1
        np.add.at(edges, np.minimum(ends[long] + 2 * period + GRAM, len(words)), -1)
        period *= 2
    inside = np.concatenate([[False], np.cumsum(edges[:-1]) > 0, [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return list(zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True))


def equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values of `a` and `b` are equal."""
    n, start, step = min(len(a), len(b)), 0, 64
    while start < n:
        stop = min(start + step, n)
        differ = a[start:stop] != b[start:stop]
        if differ.any():
            return start + int(differ.argmax())
        start, step = stop, step * 4
    return n


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in `words`, numbered from 0, by start, then period."""
    found = set()
    for begin, end in repetitive_stretches(words):
        part = np.unique(words[begin:end], return_inverse=True)[1]
        for symbols in (part, part.max() - part):
            size, group = map(np.array, lyndon_groups(symbols.tolist()))
            first = np.flatnonzero(np.arange(len(size)) + 3 * size <= len(size))
            step = size[first]
            # A run of four periods holds its root at least three times in a row.
            first = first[(group[first + step] == group[first]) & (group[first + 2 * step] == group[first])]
            earlier = first - size[first]
            first = first[(earlier < 0) | (group[earlier] != group[first])]
            for place in first.tolist():
                period, at = int(size[place]), begin + place
                start = at - equal_ahead(words[:at][::-1], words[: at + period][::-1])
                stop = at + period + equal_ahead(words[at:], words[at + period :])
                if stop - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                    found.add((start, stop - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def strongest(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    """The run with the most repeats; of equal ones the first, then that of the shorter period."""
    best = None
    for run in runs:
        if best is None or run[1] * best[2] > best[1] * run[2]:
            best = run
    return best


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, strongest, collapsed): one row per row of `docs`.

    Runs have at least six words and four periods. `collapsed` holds the words
    left when only the first period of each run is kept, joined by one space.
    Null and empty texts have no words, hence no runs and no strongest run.
    Repeated rows each give a row. Other columns of `docs` are ignored.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_run = lambda run: run and dict(zip(("start", "length", "period"), run, strict=True))
        for batch in slices(batches):
            counts, runs, best, kept = [], [], [], []
            for text in batch.column("text").to_pylist():
                words = text.split()
                known: dict[bytes, int] = {}
                found = find_runs(np.array([known.setdefault(w, len(known)) for w in words], np.int64))
                if found:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for start, length, period in found:
                        edges[start + period] += 1
                        edges[start + length] -= 1
                    words = [w for w, repeated in zip(words, np.cumsum(edges).tolist(), strict=False) if not repeated]
                    counts.append(len(edges) - 1)
                else:
                    counts.append(len(words))
                runs.append([as_run(r) for r in found])
                best.append(as_run(strongest(found)))
                kept.append(b" ".join(words))
            run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
            columns = [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(runs, pa.list_(run)), pa.array(best, run), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "strongest", "collapsed"])

    return id_and_bytes(docs).mapInArrow(work, RUNS)


def summarise_runs(found: DataFrame) -> DataFrame:
    """Per document of `collapse_runs`: number of runs, the strongest one, digests of all runs and of the text left."""
    listed = "concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')))"
    return found.selectExpr(
        "doc_id", "CAST(size(runs) AS BIGINT) AS n_runs", "strongest.start", "strongest.length", "strongest.period",
        "1000 * strongest.length div strongest.period AS exponent_milli",
        f"sha2({listed}, 256) AS runs_sha256", "sha2(collapsed, 256) AS collapsed_sha256",
    )
