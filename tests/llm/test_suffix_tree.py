import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log, log10

import pytest
from pyspark.sql import functions as F

from skyledger.llm import suffix_tree


def by_hand(texts, known):
    """log10 probability of each text, from dictionaries of all contexts."""
    clean = [b" ".join(t.lower().split()) + b"\n" for t in texts]
    follow = defaultdict(Counter)
    for text in (t for t, k in zip(clean, known, strict=True) if k):
        for i, byte in enumerate(text):
            past = b"\n" + text[:i]
            for depth in range(min(suffix_tree.DEPTH, len(past)) + 1):
                follow[past[len(past) - depth :]][byte] += 1

    @cache
    def chances(context):
        seen = follow[context]
        total = sum(seen.values())
        if not context:
            return [(seen[b] + 1) / (total + 256) for b in range(256)]
        base = chances(context[1:])
        gain = sum(n * log(n / total / base[b]) for b, n in seen.items())
        if total < suffix_tree.LEAST_COUNT or gain < suffix_tree.LEAST_GAIN:
            return base
        own = [(seen[b] + suffix_tree.SMOOTHING * base[b]) / (total + suffix_tree.SMOOTHING) for b in range(256)]
        assert sum(own) == pytest.approx(1)
        return own

    return [sum(log10(chances((b"\n" + t[:i])[-suffix_tree.DEPTH :])[byte]) for i, byte in enumerate(t)) for t in clean]


@pytest.mark.parametrize("frequent", [0, 50, 2_000_000])
def test_equals_scores_by_hand(spark, monkeypatch, frequent):
    monkeypatch.setattr(suffix_tree, "FREQUENT_WINDOWS", frequent)
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7))) for _ in range(30)]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(80)] + ["", "ab \x00 Ж"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    want = by_hand([t.encode() for t in texts], [i % 4 != 0 for i in range(len(texts))])
    assert [got[i] for i in range(len(texts))] == pytest.approx(want)


def test_contexts_count_however_large_the_corpus(spark):
    # What follows 123 depends on the letter before it, in 30 texts each among four million bytes.
    rows = [(0, "ab " * 33_000)] * 40 + [(0, "k123m"), (0, "p123n")] * 30 + [(1, "k123m"), (2, "k123n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") == 0).collect()}
    assert score[1] > score[2] + 0.5


def test_bytes_of_a_rare_script_are_told_apart(spark):
    common = " ".join(chr(c) for c in range(33, 127)) + " "
    docs = spark.createDataFrame([(0, common * 50), (0, "жжжжжжжж ж" * 3), (1, "ж"), (2, "з")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in suffix_tree.score_texts(docs, F.col("doc_id") == 0).collect()}
    assert score[1] > score[2] + 0.5


def test_word_scores_by_hand(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "FREQUENT_WORDS", 5)
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice("ABCdefghijkl") * rng.randint(1, 3) for _ in range(rng.randint(0, 30)))) for i in range(60)]
    rows += [(100, None), (101, ""), (None, "a b zz"), (3, "c c"), (102, "x" * 70_000 + " é")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, word string")
    got = suffix_tree.score_texts(docs, F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))).collect()
    tokens = lambda t: [*(t or "").lower().split(), "<end>"]
    seen = Counter(w for d, t in rows if d is None or d % 3 for w in tokens(t))
    n = sum(seen.values())
    want = sorted((str(d), len(tokens(t)), sum(seen[w] > 0 for w in tokens(t)), n, round(sum(log10((seen[w] + 1) / (n + len(seen) + 1)) for w in tokens(t)), 6)) for d, t in rows)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_predicts_held_out_texts_better_than_word_frequencies(spark, data_root):
    rows = suffix_tree.scored_documents(spark, os.path.join(data_root, "sf0.1")).toPandas()
    assert (rows.held_out == [zlib.crc32(str(d).encode()) % 7 == 2 for d in rows.doc_id]).all()
    held = rows[rows.held_out]
    print("log10 per token", held.score.sum() / held.n_tokens.sum(), held.base_score.sum() / held.n_tokens.sum())
    assert held.score.sum() > held.base_score.sum()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_tree.score_texts(docs, F.lit(True)).count() == 0
    only = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert suffix_tree.score_texts(only, F.lit(False)).first().base_score == pytest.approx(0)
