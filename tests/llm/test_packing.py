import random
import zlib

import numpy as np
import pytest

from skyledger.llm import packing


@pytest.fixture(scope="module")
def tokenizer_json():
    return packing.read_tokenizer()


ODD = [None, "", " ", "One two\tthree\x0bfour\x0cfive\r\nsix", "it's DON'T <|endoftext|> x<|startoftext|>y", "é ́a   b\x1cc", "你好 ΣΣ 1234", "naïve " * 3000, "z" * 5000]


def test_ids_equal_the_tokenizer_on_whole_texts(spark, tokenizer_json):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(ODD)] + [(None, "a b", 1), (3, ODD[3], 9)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, tokenizer_json, 1000).collect()
    for i, text in enumerate(ODD):
        if i == 3:
            continue
        ids = whole.encode(text or "", add_special_tokens=False).ids + [1]
        got = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in got] == list(range(0, len(ids), 1000))
        for r in got:
            part = ids[r.start : r.start + r.length]
            assert zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
        assert sum(r.length for r in got) == len(ids)
    assert sum(r.doc_id == 3 for r in rows) == 2 and sum(r.doc_id is None for r in rows) == 1
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert filled.get(r.sequence_id, 0) == r.offset
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1000


def test_documents_pass_one_python_step_before_they_are_dealt(spark, tokenizer_json, capsys):
    docs = spark.range(40).selectExpr("id AS doc_id", "repeat('word ', int(id)) AS text")
    packing.pack_documents(docs, tokenizer_json).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    pieces = packing.token_pieces(docs.coalesce(1), tokenizer_json)
    groups = packing.pack_pieces(pieces, 40, group_rows=10).selectExpr("sequence_id >> 32 AS slot").groupBy("slot").count()
    assert [r["count"] for r in groups.collect()] == [10] * 4


def test_words_encoded_as_one_text_keep_their_own_ids(tokenizer_json):
    from tokenizers import Tokenizer

    whole, words = Tokenizer.from_str(tokenizer_json), packing.WordTokenizer(tokenizer_json)
    for texts in (["one two", "Three, e\u0301 \u0301 'll"], ["one \0 two", "a\0b c"], ["", " "]):
        expected = [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
        assert words.ids([t.encode() for t in texts]) == expected


def test_empty_table(spark, tokenizer_json):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_json).count() == 0


def test_local_search_empties_bins():
    # Best fit leaves three bins here; exchanging two for one gives two full ones.
    lengths = [5, 5, 4, 3, 3]
    start = packing.best_fit(lengths, 10)
    assert len(packing.swap_search(start, lengths, 10)) == 2
    rng = random.Random(4)
    for _ in range(30):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 80))]
        place, offset = packing.pack(lengths, 100)
        ends = {}
        for b, o, n in sorted(zip(place, offset, lengths)):
            assert ends.get(b, 0) == o
            ends[b] = o + n
        assert max(ends.values()) <= 100
        assert len(ends) <= -(-sum(lengths) // 100) + 1
