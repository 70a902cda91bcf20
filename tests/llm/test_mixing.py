import math

import pytest

from skyledger.llm import mixing


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (5 + i % 7), "big" if i % 10 < 7 else "mid" if i % 10 < 9 else None, i) for i in range(2000)]
    return spark.createDataFrame(rows + [(5000, None, "big", 0), (5001, "", "void", 0)], "doc_id long, text string, source string, pass int")


def test_weights_passes_and_blocks(docs):
    used = mixing.mixture(docs, max_passes=2.5, block_tokens=2000).toPandas()
    tokens = docs.toPandas().assign(n=lambda d: d.text.fillna("").str.split().str.len()).groupby("source", dropna=False).n.sum()
    got = used.groupby("source", dropna=False).n_tokens.sum()
    passes = (got / tokens).dropna()
    assert passes["big"] == 1 and passes[passes.index.isna()].iloc[0] == pytest.approx(2.5, abs=0.05)
    exponent = 1 - math.log(2.5) / math.log(tokens["big"] / tokens[tokens.index.isna()].iloc[0])
    assert passes["mid"] == pytest.approx((tokens["mid"] / tokens["big"]) ** (exponent - 1), abs=0.05)
    assert set(used.doc_id) == set(range(2000)) | {5000, 5001}
    assert not used.duplicated(["doc_id", "pass"]).any()
    # Each block holds every source at about its weight.
    share = used.pivot_table(index="block", columns="source", values="n_tokens", aggfunc="sum").drop(columns="void").div(used.groupby("block").n_tokens.sum(), axis=0)
    assert len(share) > 5 and (share["big"] - used[used.source == "big"].weight.iloc[0]).abs().max() < 0.05


def test_target_entropy(spark):
    sizes = [0.7, 0.2, 0.1]
    shares = spark.createDataFrame([(s,) for s in sizes], "share double")
    exponent = mixing.find_exponent(shares, None, 0.9)
    w = [s**exponent for s in sizes]
    w = [x / sum(w) for x in w]
    assert -sum(x * math.log(x) for x in w) == pytest.approx(0.9 * math.log(3), abs=1e-6)
    assert mixing.find_exponent(shares, 7.0) == pytest.approx(0, abs=1e-6)
    assert mixing.find_exponent(shares, 1.0) == 1.0
    assert mixing.find_exponent(shares, 99.0) == 0.0


def test_odd_tables(spark, docs):
    assert mixing.mixture(docs.limit(0)).count() == 0
    assert mixing.repeat_to_weights(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, "c", "y"), (2, None, None)], "doc_id long, text string, source string")
    assert mixing.mixture(odd).filter("pass = 0").count() == 4
    again = mixing.repeat_to_weights(docs)
    assert again.columns == docs.columns and again.count() == mixing.mixture(docs).count()
