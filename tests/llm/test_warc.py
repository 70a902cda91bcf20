import base64
import hashlib
import tempfile

from skyledger.llm import warc

PAGES = [
    (1, "http://a.com/x?q=1#f", "<p>same</p>"), (2, "http://b.com", "<p>same</p>"), (3, None, "<p>same</p>"),
    (4, "http://c.com/\r\nWARC/1.1", "tricky\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"),
    (5, "http://é.com/", "ünïcode" * 500), (6, "http://d.com/", None), (7, "http://d.com/", ""), (8, "http://e.com", "x" * 300_000),
]


def round_trip(spark, pages, **options):
    path = tempfile.mkdtemp(prefix="skyledger-test-") + "/archives"
    warc.write_archives(pages, path, **options)
    return warc.assemble_captures(warc.read_records(spark, path))


def test_exact_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    captures = round_trip(spark, pages)
    got = {r.page_id: r for r in warc.describe(captures).collect()}
    payloads = {int(r.metadata.fields["pageId"]): r for r in captures.collect()}
    assert len(got) == len(PAGES) == len(payloads)
    for page_id, url, html in PAGES:
        data = (html or "").encode()
        last = max(p for p, _, h in PAGES if (h or "") == (html or ""))
        r = got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == page_id else ("revisit", last))
        nested = payloads[page_id]
        assert nested.request.record_type == "request" and nested.response.payload == (data if last == page_id else None)
        assert nested.response.target_uri == (url and url.replace("\r", "%0A").replace("\n", "%0A"))
    small = {r.page_id: r.record_type for r in warc.describe(round_trip(spark, pages, least_revisit_bytes=5)).collect()}
    assert small[6] == small[7] == "response" and small[1] == "revisit"


def test_odd_tables(spark):
    schema = "page_id long, url string, html string"
    assert warc.describe(round_trip(spark, spark.createDataFrame([], schema))).count() == 0
    odd = [(None, "u", "a"), (None, "u", "b"), (1, "u", "a"), (1, "u", "a"), (2, "u", "c"), (2, "u", "d")]
    got = sorted(map(tuple, warc.describe(round_trip(spark, spark.createDataFrame(odd, schema))).select("page_id", "record_type", "refers_to").collect()), key=str)
    assert got == [(1, "response", None), (2, "response", None), (2, "response", None), (None, "response", None), (None, "revisit", 1)]
