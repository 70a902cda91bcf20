import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from skyledger.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)}
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed


def test_counts(spark, data_root):
    rng = random.Random(5)
    texts = ["".join(rng.choice(["a", "b", "c", " ", " ", "\n", "\t", "#", "é"]) for _ in range(rng.randint(0, 300))) for _ in range(150)]
    texts += [None, "", " \x0b\n", "a a a a", "a a a", "x\n x\nx\n\n\n", "\x1c \x85 \xa0", "w " * 30_000, "z" * 50_000, "😀 < 😀"]
    given = spark.createDataFrame([(-i, t, "x") for i, t in enumerate(texts)] + [(None, "a b", "y")], "doc_id long, text string, words string")
    docs = given.unionByName(spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")), allowMissingColumns=True)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    got = sorted(((str(r.doc_id), *(r[c] for c in names)) for r in quality.judge_quality(docs, docs.filter("doc_id > 0")).collect()))
    assert got == sorted((str(r.doc_id), *by_hand(r.text)) for r in docs.collect())


def test_keeps_good_documents_and_drops_unlike_ones(spark, data_root):
    data = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = quality.judged_documents(spark, data).join(labels, "doc_id").filter("NOT base_failed").select("quality", "kept", "score").toPandas()
    print(rows.groupby("quality").agg({"kept": ["mean", "size"], "score": ["mean", "min", "max"]}))
    assert rows[rows.quality == 1].kept.mean() > 0.98
    assert rows[rows.quality == 0].kept.mean() < 0.5


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "some words " * 40), (2, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    none = spark.createDataFrame([(None,)], "doc_id long")
    assert {r.doc_id: r.kept for r in quality.judge_quality(docs, none).collect()} == {1: False, 2: True}
    assert quality.judge_quality(docs.limit(0), none).count() == 0


def test_every_trusted_document_shapes_the_model(spark):
    # Each of these texts, made up for the test, is trusted, so none has words that trusted texts lack.
    text = F.when(F.col("id") % 1000 == 0, F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat_ws("-", "id", i)), " ")).otherwise("a b")
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    assert quality.judge_quality(docs, docs).agg(F.min("score")).first()[0] == 0
