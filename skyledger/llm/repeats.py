"""Remove passages that an earlier document already holds.

A window is a run of `min_words` consecutive words. Each word covered by a
window that also occurs in a document with a smaller id is removed.

Comparing every window of the corpus would shuffle more than the corpus, so
the windows are narrowed first: each has a landmark, the smallest hash among
its short runs of words. Equal windows have equal landmarks, so only windows
whose landmark occurs in two or more documents are compared. Landmarks and
windows are then reduced to the smallest document id that holds them, an
aggregation that combines before the shuffle, so a passage that a third of
all documents share costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import id_and_bytes, read_documents, run_hashes, slices, stored, word_hashes

MIN_WORDS = 50
LANDMARK_WORDS = 8


def smallest_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    if len(values) < width:
        return values[:0]
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - (width - covered)], values[width - covered :])


def window_landmarks(hashes: np.ndarray, min_words: int) -> np.ndarray:
    """The landmark of every window of a text, given its words' hashes."""
    short = min(LANDMARK_WORDS, min_words)
    return smallest_in_windows(run_hashes(hashes, short), min_words - short + 1)


def _pairs(doc_ids: list[int], values: list[np.ndarray], name: str) -> pa.RecordBatch:
    ids = np.repeat(np.array(doc_ids, np.int64), [len(v) for v in values])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([*values, np.empty(0, np.uint64)]).view(np.int64)), pa.array(ids)], [name, "doc_id"])


def _known(docs: DataFrame) -> DataFrame:
    return id_and_bytes(docs.filter(F.col("doc_id").isNotNull()))


def _landmarks(docs: DataFrame, min_words: int) -> DataFrame:
    """(landmark, doc_id): the distinct landmarks of each document's windows."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            yield _pairs(batch.column("doc_id").to_pylist(), [np.unique(window_landmarks(word_hashes(t.split()), min_words)) for t in texts], "landmark")

    return _known(docs).mapInArrow(find, "landmark long, doc_id long")


def _candidate_windows(docs: DataFrame, landmarks: DataFrame, min_words: int) -> DataFrame:
    """(window, doc_id): hashes of the windows whose landmark is among the document's `landmarks`."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text, marks in zip(batch.column("text").to_pylist(), batch.column("landmarks"), strict=True):
                hashes = word_hashes(text.split())
                chosen = np.isin(window_landmarks(hashes, min_words), marks.values.to_numpy().view(np.uint64))
                found.append(np.unique(run_hashes(hashes, min_words)[chosen]))
            yield _pairs(batch.column("doc_id").to_pylist(), found, "window")

    return _known(docs).join(landmarks, "doc_id").mapInArrow(find, "window long, doc_id long")


def _in_earlier(pairs: DataFrame, key: str) -> DataFrame:
    """Rows of `pairs` (key, doc_id) whose key also occurs with a smaller doc_id."""
    first = pairs.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return pairs.join(first, key).filter("doc_id > first").select(key, "doc_id")


def _shared(pairs: DataFrame, key: str) -> DataFrame:
    """Rows of `pairs` (key, doc_id) whose key occurs with two or more doc_ids."""
    spread = pairs.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return pairs.join(spread.select(key), key)


def text_key(text: Column) -> Column:
    """Tells texts apart; null and empty ones are the same."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.xxhash64(text, F.length(text))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): one row per row of `docs`.

    `kept` holds the words left, joined by one space. Null texts have no
    words. Rows without a doc_id are neither changed nor compared with, and
    rows that share a doc_id don't count as earlier than one another. Other
    columns of `docs` are ignored.
    """
    return _cleaned(docs, min_words).drop("text_key")


def _cleaned(docs: DataFrame, min_words: int) -> DataFrame:
    """What `without_repeats` gives, with the key of each row's text."""
    texts = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(text_key(F.col("text")).alias("copy"), F.col("doc_id").cast("long").alias("doc_id"))
    copies = stored(_in_earlier(texts, "copy"), "repeated-texts")
    marks = stored(_landmarks(docs, min_words).join(copies.select("doc_id"), "doc_id", "left_anti"), "landmarks")
    marks = _shared(marks, "landmark").groupBy("doc_id").agg(F.collect_list("landmark").alias("landmarks"))
    windows = stored(_candidate_windows(docs, marks, min_words), "windows")
    drop = (
        _in_earlier(windows, "window")
        .unionByName(copies, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.collect_set("window").alias("windows"), F.collect_set("copy").alias("copies"))
    )

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, n_removed, kept = [], [], []
            for text, copy, windows in zip(batch.column("text").to_pylist(), batch.column("is_copy").to_pylist(), batch.column("windows"), strict=True):
                words = text.split()
                n_words.append(len(words))
                if copy and len(words) >= min_words:
                    words = []
                elif windows.is_valid and len(windows.values):
                    starts = np.flatnonzero(np.isin(run_hashes(word_hashes(words), min_words), windows.values.to_numpy().view(np.uint64)))
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + min_words, -1)
                    words = [w for w, covered in zip(words, np.cumsum(edges), strict=False) if not covered]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), batch.column("text_key")], ["doc_id", "n_words", "n_removed", "kept", "text_key"])

    whole = id_and_bytes(docs.select("doc_id", "text")).join(drop, "doc_id", "left")
    whole = whole.withColumn("text_key", text_key(F.col("text")))
    whole = whole.select("doc_id", "text", "windows", "text_key", F.coalesce(F.array_contains("copies", F.col("text_key")), F.lit(False)).alias("is_copy"))
    return whole.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string, text_key long")


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many repeat earlier documents, and a digest of the rest."""
    return without_repeats(read_documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`docs` with repeated passages cut from their texts; documents left without a word go.

    A text that loses nothing stays as it is. Each row gives at most one row,
    also where doc_ids repeat; rows that share one lose what an earlier
    doc_id holds, not what they have in common.
    """
    key = lambda doc_id, text: F.struct(doc_id.cast("long").alias("doc_id"), text.alias("text"))
    # One row per doc_id and text, so that the join never multiplies rows.
    found = _cleaned(docs, min_words).filter("n_removed > 0")
    found = found.groupBy(key(F.col("doc_id"), F.col("text_key")).alias("key")).agg(F.first("kept").alias("kept"))
    row = F.struct([F.col(c) for c in docs.columns])
    both = docs.select(row.alias("row"), key(F.col("doc_id"), text_key(F.col("text"))).alias("key")).join(found, "key", "left").filter("kept IS NULL OR kept != ''")
    text, field = F.coalesce("kept", "row.text"), lambda c: F.col("row").getField(c)
    changed = {"text": text, "n_chars": F.when(F.col("kept").isNull(), field("n_chars")).otherwise(F.length(text)).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {"text": text}
    return both.select(*[changed.get(c, field(c)).alias(c) for c in docs.columns])
