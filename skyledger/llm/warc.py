"""Write crawled pages as WARC archives and assemble captures from archives.

A capture is an HTTP request, its response and a metadata record. The request
and the metadata name the response as concurrent to them; reading joins the
three through these identifiers, so they may lie anywhere in the archives.
A payload that several pages share is stored once: other captures of it are
revisits that refer to the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, input_path, new_run_root

END = "\r\n\r\n"
# Readers take an archive as a whole, so its size is bounded by its number of captures.
CAPTURES_PER_FILE = 5_000
HTTP_OK = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
# The digits of a number in base 32, and those that RFC 4648 uses in their place.
DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digest: Column) -> Column:
    """A hexadecimal SHA-1 in upper-case base 32."""
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), DIGITS, BASE32)


def _record_id(kind: str, *parts: Column) -> Column:
    h = F.md5(F.concat_ws("|", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    cuts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(headers: dict[str, Column | str | None], block: Column) -> Column:
    """One record as text, without the blank lines that end it; headers that are null are left out."""
    lines = [F.concat(F.lit(f"\r\n{name}: "), F.lit(v) if isinstance(v, str) else v) for name, v in headers.items()]
    size = F.concat(F.lit("\r\nContent-Length: "), F.octet_length(block).cast("string"))
    return F.concat(F.lit("WARC/1.1"), *[F.coalesce(line, F.lit("")) for line in lines], size, F.lit(END), block)


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z", least_revisit_bytes: int = 0) -> None:
    """Write a request, a response or revisit and a metadata record per row of `pages` (page_id, url, html).

    Of equal payloads of at least `least_revisit_bytes`, the one with the
    largest page_id is stored and the others revisit it. A null html is an
    empty payload and a null url has no target. Rows equal in page_id and
    payload are one capture. Line ends in a url are written as %0A.
    """
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.regexp_replace(F.col("url").cast("string"), "[\r\n]", "%0A").alias("url"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    stored = rows.groupBy("digest").agg(F.max("page_id").alias("first_id"))
    rows = rows.join(stored, "digest")
    again = (F.octet_length("html") >= least_revisit_bytes) & (F.col("page_id").isNull() & F.col("first_id").isNotNull() | (F.col("page_id") != F.col("first_id")))
    revisit = F.coalesce(again, F.lit(False))

    capture = _record_id("capture", F.col("page_id"), F.col("digest"))
    shared = {"WARC-Date": date, "WARC-Target-URI": F.col("url")}
    path_of_url = F.coalesce(F.nullif(F.regexp_extract("url", "://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    request = _record(
        {"WARC-Type": "request", "WARC-Record-ID": _record_id("request", F.col("page_id"), F.col("digest")), "WARC-Concurrent-To": capture, **shared, "Content-Type": "application/http; msgtype=request"},
        F.concat(F.lit("GET "), path_of_url, F.lit(" HTTP/1.1\r\nHost: "), F.coalesce(F.regexp_extract("url", "://([^/?#]*)", 1), F.lit("")), F.lit(END)),
    )
    response = _record(
        {
            "WARC-Type": F.when(revisit, "revisit").otherwise("response"), "WARC-Record-ID": capture, **shared,
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32(F.col("digest"))),
            "WARC-Profile": F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            "WARC-Refers-To": F.when(revisit, _record_id("capture", F.col("first_id"), F.col("digest"))),
            "Content-Type": "application/http; msgtype=response",
        },
        F.concat(F.lit(HTTP_OK), F.when(revisit, "").otherwise(F.col("html"))),
    )
    metadata = _record(
        {"WARC-Type": "metadata", "WARC-Record-ID": _record_id("metadata", F.col("page_id"), F.col("digest")), "WARC-Concurrent-To": capture, **shared, "Content-Type": "application/warc-fields"},
        F.concat(F.lit("pageId: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
    )
    # The text writer ends each row with the blank lines that end a record.
    captures = rows.select(F.concat_ws(END, request, response, metadata))
    captures.write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", CAPTURES_PER_FILE).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record, found by the lengths the headers state."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, data[start:at]
        at += 4


RECORDS = "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary, fields map<string,string>"


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the gzipped archives under `path`.

    Payloads of responses are measured and hashed as they are read; with
    `payloads` false they are then left behind.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]
    text = pa.string()
    types = (text, text, text, text, text, text, pa.int64(), pa.binary(), pa.map_(text, text))

    def row(headers: dict[str, str], block: bytes) -> tuple:
        kind, digest = headers.get("warc-type"), headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        body, size, fields = None, None, None
        if kind == "response":
            body = block.partition(b"\r\n\r\n")[2]
            digest, size = base64.b32encode(hashlib.sha1(body).digest()).decode(), len(body)
        elif kind == "metadata":
            fields = [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in block.decode("utf-8", "replace").splitlines() if line)]
        return headers.get("warc-record-id"), kind, headers.get("warc-concurrent-to"), headers.get("warc-refers-to"), headers.get("warc-target-uri"), digest, size, body if payloads else None, fields

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for headers, block in parse_records(gzip.decompress(content.as_py())):
                    rows.append(row(headers, block))
                    held += len(block) * payloads
                    if len(rows) == 5000 or held > 8_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(read, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """(capture_id, request, response, metadata): one nested row per capture.

    A record belongs to the one it is concurrent to; the response or revisit
    names none and is the capture itself. Missing parts are null.
    """
    part = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), F.struct(*[c for c in records.columns if c != "concurrent_to"])), ignorenulls=True)
    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's capture."""
    configure(spark)
    path = new_run_root(spark, "archives")
    write_archives(spark.read.parquet(input_path(data_dir, "pages")), path)
    return describe(assemble_captures(read_records(spark, path, payloads=False)))


def describe(captures: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) per capture.

    The size of a revisit's payload and the page it refers to come from the
    capture that stores it.
    """
    flat = captures.select(
        F.col("metadata.fields")["pageId"].try_cast("long").alias("page_id"), "capture_id",
        "response.record_type", "response.payload_digest", "response.payload_bytes", F.col("response.refers_to").alias("target"),
    )
    kept = flat.filter("record_type = 'response'").select(F.col("capture_id").alias("target"), F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("stored_bytes"))
    return flat.join(kept, "target", "left").select("page_id", F.coalesce("payload_bytes", "stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
