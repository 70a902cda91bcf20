import os

from pyspark.sql import functions as F

import corpus_pipeline
from skyledger.llm import mixing


def test_stages_on_documents(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, data).checkpoint()
        assert kept.columns == docs.columns, name
        assert kept.select("doc_id").subtract(before.select("doc_id")).count() == 0
    assert 0.7 * docs.count() < kept.select("doc_id").distinct().count() < docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, data)
    assert packed.select("doc_id").distinct().count() == kept.select("doc_id").distinct().count()


def test_empty_table(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, data).count() == 0


def test_repeated_rows_and_clashing_names(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{data}/documents.parquet")
    names = ["row", "kept", "key", "doc", "uses", "_use", "_kept", "text_key"]
    docs = docs.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    twice = docs.union(docs.filter("doc_id < 20")).checkpoint()
    kept = twice
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, data).checkpoint()
        assert kept.columns == docs.columns, name
        assert kept.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2, name
    assert kept.filter("doc_id < 20").groupBy("doc_id").count().filter("count = 2").count() > 5
    # A repeated row is used as often as two different documents of its source are.
    apart = kept.withColumn("doc_id", F.monotonically_increasing_id())
    words = mixing.word_count(F.col("text"))
    used = lambda df: {r.source: r.n for r in corpus_pipeline.STAGES[3][1](spark, df, data).groupBy("source").agg(F.sum(words).alias("n")).collect()}
    longest = {r.source: r.n for r in kept.groupBy("source").agg(F.max(words).alias("n")).collect()}
    mixed, expected = used(kept), used(apart)
    assert mixed.keys() == expected.keys() and all(abs(mixed[s] - expected[s]) <= longest[s] for s in mixed)
