import os
import random

import numpy as np

from skyledger.llm import toxicity


def best_run(scores):
    return max((sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=0)


def by_definition(scores, offset=0):
    """Maximal segments by their recursive definition: the best run, then the same on either side."""
    runs = [(sum(scores[a:b]), -(b - a), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    if not runs or max(runs)[0] <= 0:
        return []
    total, _, a, b = max(runs)
    return by_definition(scores[:a], offset) + [(a + offset, b + offset, total)] + by_definition(scores[b:], offset + b)


def test_segments_follow_their_definition():
    rng = random.Random(3)
    for _ in range(300):
        # Powers of two with distinct sizes keep totals free of ties.
        scores = [rng.choice((-1, 1)) * (rng.randint(1, 9) + rng.randrange(1 << 20) / (1 << 20)) for _ in range(rng.randint(0, 14))]
        got = toxicity.maximal_segments(np.array(scores, np.float64))
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in by_definition(scores)]


def test_held_out_accuracy(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = toxicity.scored_documents(spark, data).join(labels, "doc_id").filter("held_out AND toxic IS NOT NULL").select("score", "toxic", "predicted").toPandas()
    rank = rows["score"].rank()
    n = rows["toxic"].sum()
    auc = (rank[rows["toxic"] == 1].sum() - n * (n + 1) / 2) / (n * (len(rows) - n))
    hit = ((rows["predicted"] == 1) & (rows["toxic"] == 1)).sum()
    print("auc", auc, "precision", hit / rows["predicted"].sum(), "recall", hit / n)
    assert auc > 0.95 and hit / rows["predicted"].sum() > 0.9 and hit / n > 0.85


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a b", "y"), (2, "a" * 9000, None)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = toxicity.toxicity_scores(docs, model).collect()
    assert len(got) == 4 and all(0 <= r.score < 0.5 and r.passages == [] for r in got)
    assert toxicity.drop_toxic(docs, labels).count() == 4
    assert toxicity.toxicity_scores(docs.limit(0), model).count() == 0


def test_words_are_read_to_their_end(spark):
    # Made-up clauses: random characters, with one of two words somewhere after a long start.
    rng = random.Random(6)
    clause = lambda n: "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(n))
    rows = [(i, clause(60) + ("龘龙" if i % 2 else "龐龑") + clause(5), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"))
    start = clause(60)
    tests = [(1, start + "龘龙"), (2, start + "龐龑"), (3, start)]
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert scores[1] > 0.5 > max(scores[2], scores[3])
    assert len(set(toxicity.word_codes("непонятный непонятливый Wörterbuch Wörtersee".encode()).tolist())) == 4
