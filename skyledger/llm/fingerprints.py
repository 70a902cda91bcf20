"""Fingerprints whose likeness tells how well two texts would compress together.

Each text is parsed as a Lempel-Ziv compressor would: from left to right into
the shortest phrases not met before. Texts that share content share phrases.
The phrase set is hashed into a fixed number of cells that keep their smallest
hash; the share of equal cells estimates how much of the sets is common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import read_documents, word_hashes

CELLS = 128
# Nearly every text of a language holds the same phrases of one or two bytes; they tell nothing.
LEAST_PHRASE_BYTES = 3
EMPTY = np.uint16(0xFFFF)


def phrases(data: bytes) -> set[bytes]:
    """The dictionary phrases of an incremental parse: each the shortest one not seen before."""
    seen: set[bytes] = set()
    start = 0
    for end in range(1, len(data) + 1):
        phrase = data[start:end]
        if phrase not in seen:
            seen.add(phrase)
            start = end
    return seen


def signature(text: str) -> np.ndarray:
    """The smallest hash in each cell, 16 bits each; cells without a phrase hold EMPTY."""
    found = phrases(text.encode())
    telling = [p for p in found if len(p) >= LEAST_PHRASE_BYTES] or list(found)
    hashes = word_hashes(telling)
    cells = np.full(CELLS, EMPTY)
    np.minimum.at(cells, (hashes % np.uint64(CELLS)).astype(np.int64), np.minimum(hashes >> np.uint64(48), np.uint64(0xFFFE)).astype(np.uint16))
    return cells


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two empty texts are alike."""
    used = (a != EMPTY) | (b != EMPTY)
    return float((a == b)[used].mean()) if used.any() else 1.0


def as_text(cells: np.ndarray) -> str:
    return cells.astype(">u2").tobytes().hex()


def map_with_next(docs: DataFrame, work: Callable[[Iterator[tuple]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run `work` over (doc_id, text, text of the next document), where the next one
    follows by doc_id and the first follows the last.

    The table is cut into ranges of doc_id of about equal size, and each range
    also gets the first document of the one after it. So every text is
    shuffled once and no task sees more than its ranges. Rows without a doc_id
    come first; rows that share one are ordered by text. Null texts are empty.
    """
    session = docs.sparkSession
    ranges = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("at", F.col("key").cast("double"))
    cuts = sorted({0.0, *rows.select("at").approxQuantile("at", [i / ranges for i in range(1, ranges)], 0.1 / ranges)})
    rows = Bucketizer(splits=[-np.inf, *cuts, np.inf], inputCol="at", outputCol="range").transform(rows)
    # One row per range, however large the table is.
    firsts = sorted(rows.groupBy("range").agg(F.min("key").alias("key")).collect(), key=lambda r: r.key)
    before = {r.key: firsts[i - 1].range for i, r in enumerate(firsts)}
    lent = F.element_at(F.create_map(*[F.lit(x) for pair in before.items() for x in pair]), F.col("key")) if before else F.lit(None).cast("double")
    places = F.filter(F.array(F.struct(F.col("range").alias("range"), F.lit(0).alias("lent")), F.struct(lent.alias("range"), F.lit(1).alias("lent"))), lambda p: p["range"].isNotNull())
    dealt = rows.select("doc_id", "key", "text", F.explode(places).alias("place")).select("place.*", "key", "doc_id", "text")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held = None
        for batch in batches:
            for place, lent, doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("range", "lent", "doc_id", "text")), strict=True):
                if held and held[0] == place:
                    yield held[1], held[2], text
                held = None if lent else (place, doc_id, text)

    return dealt.repartition("range").sortWithinPartitions("range", "lent", "key", "text").mapInArrow(lambda batches: work(pairs(batches)), schema)


FINGERPRINTS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and the same text with its last quarter taken from the next document.

    The likeness to both the edited text and the next document shows how well
    fingerprints tell a revision from an unrelated text.
    """

    def work(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        last: tuple[str, np.ndarray] | None = None
        types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
        names = [f.split()[0] for f in FINGERPRINTS.split(", ")]
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
        for doc_id, text, following in rows:
            own = last[1] if last and last[0] == text else signature(text)
            last = following, signature(following)
            taken = len(text) // 4
            edited = text[: len(text) - taken] + following[:taken]
            changed = signature(edited) if edited != text else own
            out.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), as_text(own), as_text(changed), likeness(own, changed), likeness(own, last[1])))
            if len(out) == 1000:
                yield batch()
                out = []
        if out:
            yield batch()

    return map_with_next(docs, work, FINGERPRINTS)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with its successor."""
    return compare_with_edits(read_documents(spark, data_dir))
