"""Compress vectors into short codes: each part of a vector becomes its nearest codebook entry.

The entries of a codebook stand in a tree of split points. Each split point
keeps the range of distances from it to the entries under each other one. What
a query's distance to a split point says about those ranges rules out whole
subtrees. Everything is counted in whole numbers, so results don't depend on
how rows are spread over tasks; only the ranges use roots, which are widened
so that rounding never rules out an entry as near as the best.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import bounded_broadcast
from ..session import configure, input_path
from .words import stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
# Squared distances of vectors within this bound fit into 64-bit numbers.
LARGEST = float(1 << 19)
SPLITS, LEAF = 8, 8
SLACK = 1e-9


def squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points (rows) to all entries (columns)."""
    return ((points[:, None, :] - entries[None, :, :]) ** 2).sum(axis=2)


class SplitTree:
    """Nearest-entry search by split points and the ranges of distances to what lies under them."""

    def __init__(self, entries: np.ndarray, ids: np.ndarray | None = None):
        self.ids = np.arange(len(entries)) if ids is None else ids
        self.children: list[SplitTree | None] = []
        if len(self.ids) <= LEAF:
            self.splits = entries[self.ids]
            return
        # Split points lie far apart: each is the entry farthest from those before it.
        chosen = [0]
        apart = squared(entries[self.ids], entries[self.ids[:1]])[:, 0]
        while len(chosen) < SPLITS and apart.max() > 0:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, squared(entries[self.ids], entries[self.ids[chosen[-1:]]])[:, 0])
        rest = np.delete(self.ids, chosen)
        self.ids = self.ids[chosen]
        self.splits = entries[self.ids]
        distances = squared(entries[rest], self.splits)
        nearest = distances.argmin(axis=1)
        self.low, self.high = np.zeros((2, len(chosen), len(chosen)))
        for child in range(len(chosen)):
            under = nearest == child
            self.children.append(SplitTree(entries, rest[under]) if under.any() else None)
            if under.any():
                reach = np.sqrt(distances[under])
                self.low[child], self.high[child] = reach.min(axis=0) * (1 - SLACK), reach.max(axis=0) * (1 + SLACK)

    def search(self, points: np.ndarray, rows: np.ndarray, best: np.ndarray, entry: np.ndarray) -> None:
        """Improve `best` (squared distance) and `entry` of the given `rows`; of equally near entries the lowest stays."""
        exact = squared(points[rows], self.splits)
        for at, split in enumerate(self.ids):
            d = exact[:, at]
            better = (d < best[rows]) | ((d == best[rows]) & (split < entry[rows]))
            best[rows[better]], entry[rows[better]] = d[better], split
        away = np.sqrt(exact)
        for at, child in enumerate(self.children):
            if child is not None:
                reach = np.sqrt(best[rows])[:, None]
                near, far = (away - reach) - SLACK * (away + reach), (away + reach) * (1 + SLACK)
                possible = ((near <= self.high[at]) & (far >= self.low[at])).all(axis=1)
                if possible.any():
                    child.search(points, rows[possible], best, entry)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(entry, squared distance) for every point."""
        best = np.full(len(points), np.iinfo(np.int64).max)
        entry = np.full(len(points), np.iinfo(np.int64).max)
        self.search(points, np.arange(len(points)), best, entry)
        return entry, best


def usable(embeddings: DataFrame, parts: int) -> DataFrame:
    """(vec_id, embedding, label) of the rows whose vector can be coded."""
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    whole = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return rows.filter(whole & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0))


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors as integers, cut into parts: shape (vectors, parts, width)."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE).astype(np.int64)
    return flat.reshape(len(vectors), parts, -1)


def _next_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in codebooks]
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            values = whole_numbers(batch.column("embedding"), parts)
            for part, tree in enumerate(trees):
                entry, _ = tree.nearest(values[:, part])
                np.add.at(sums[part], entry, values[:, part])
                counts[part] += np.bincount(entry, minlength=entries)
        slot = np.flatnonzero(counts)
        table = np.column_stack([counts.reshape(-1, 1), sums.reshape(-1, width)])[slot]
        columns = [np.repeat(slot, width + 1), np.tile(np.arange(width + 1), len(slot)), table.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["slot", "position", "total"])

    sums = vectors.select("embedding").mapInArrow(add_up, "slot long, position long, total long")
    # One row per number in the codebooks, whatever the number of vectors.
    table = np.zeros((parts * entries, width + 1), np.int64)
    for slot, position, total in sums.groupBy("slot", "position").agg(F.sum("total")).collect():
        table[slot, position] = total
    used = table[:, 0] > 0
    new = codebooks.reshape(-1, width).copy()
    new[used] = table[used, 1:] // table[used, :1]
    return new.reshape(codebooks.shape)


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray | None:
    """Codebooks of shape (parts, entries, width), started from the vectors with the smallest ids; None without vectors."""
    first = vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(entries).collect()
    if not first:
        return None
    codebooks = whole_numbers(pa.array([r.embedding for r in first]), parts).transpose(1, 0, 2)
    for _ in range(rounds):
        codebooks = _next_codebooks(vectors, codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits per part, and the squared distance lost."""
    parts = len(codebooks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in codebooks]
        for batch in batches:
            values = whole_numbers(batch.column("embedding"), parts)
            found = [tree.nearest(values[:, part]) for part, tree in enumerate(trees)]
            codes = np.column_stack([entry for entry, _ in found]).astype(np.uint8)
            errors = sum(distance for _, distance in found)
            columns = [batch.column("vec_id"), batch.column("label"), pa.array([bytes(c).hex() for c in codes]), pa.array(errors)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "code", "error"])

    types = dict(vectors.dtypes)
    return vectors.mapInArrow(work, f"vec_id {types['vec_id']}, label {types['label']}, code string, error long")


def digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, code, error, label_error, codebooks_sha256) for each row of `embeddings` that has a usable vector.

    Rows are left out whose vector is null or empty, holds a null, NaN or
    infinite component or one of 2^19 or more, or can't be cut into `parts`
    equal parts. All vectors must be of one length. Repeated rows each give a
    row and count each time; rows without a vec_id or label are coded too, and
    null labels are summed together. With fewer vectors than `entries` the
    codebooks are smaller. An empty table gives an empty result. Other columns
    are ignored.
    """
    if entries > 256:
        raise ValueError("two hex digits hold at most 256 entries")
    vectors = usable(embeddings, parts)
    codebooks = train_codebooks(vectors, parts, entries, rounds)
    if codebooks is None:
        none = F.lit(None)
        return vectors.select("vec_id", none.cast("string").alias("code"), none.cast("long").alias("error"), none.cast("long").alias("label_error"), none.cast("string").alias("codebooks_sha256"))
    codes = stored(encode(vectors, codebooks), "vector-codes")
    per_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = codes.join(bounded_broadcast(per_label), F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, with what they lose per vector and per label."""
    configure(spark)
    return compress(spark.read.parquet(input_path(data_dir, "embeddings")))
