import hashlib
import os

from skyledger.llm import fingerprints


def test_phrases_of_a_known_parse():
    assert fingerprints.phrases(b"aababcabcd") == {b"a", b"ab", b"abc", b"abcd"}
    assert fingerprints.phrases(b"") == set()


def test_next_document_and_edit(spark):
    rows = [(i * i, f"text number {i} " * (i % 9), "x") for i in range(300)] + [(7, None, "x"), (-5, "", "y"), (11, "é" * 4000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, range string")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    order = sorted((d, t or "") for d, t, _ in rows)
    assert len(got) == len(rows)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        q = len(text) // 4
        edited = text[: len(text) - q] + following[:q]
        r = got[doc_id]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_next == fingerprints.likeness(fingerprints.signature(text), fingerprints.signature(following))
        assert r.fingerprint == fingerprints.as_text(fingerprints.signature(text))
        assert r.edited_fingerprint == fingerprints.as_text(fingerprints.signature(edited))


def test_tells_revisions_from_other_texts(spark, data_root):
    rows = fingerprints.fingerprinted_documents(spark, os.path.join(data_root, "sf0.01")).filter("n_chars >= 200 AND near_next < 0.9").toPandas()
    print(rows[["near_edited", "near_next"]].describe())
    assert (rows.near_edited > rows.near_next).mean() > 0.99


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert fingerprints.compare_with_edits(spark.createDataFrame([], schema)).count() == 0
    one = fingerprints.compare_with_edits(spark.createDataFrame([(3, "abcdefgh")], schema)).first()
    assert one.edited_sha256 == hashlib.sha256(b"abcdefab").hexdigest() and one.near_next == 1
    odd = spark.createDataFrame([(None, "b"), (None, None), (2, "same"), (2, "same"), (2, "other")], schema)
    assert fingerprints.compare_with_edits(odd).count() == 5
