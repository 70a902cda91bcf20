"""Find toxic passages and score documents by them.

Every word gets a log-odds weight: how much likelier it is in toxic
than in clean documents, with a Dirichlet prior drawn from all labelled text
so that rare words stay near zero. A linear-time scan over the weights finds
every maximal-scoring passage. How high a passage must score to mean anything
follows from extreme-value statistics: in clean text of n words, the expected
number of passages that score s or more is density * n * exp(-rate * s). A
document's evidence is the sum over its significant passages, turned into a
probability on labelled documents that the weights have not seen.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import bounded_broadcast
from ..session import input_path
from .words import id_and_bytes, read_documents, slices, stored

# Lower-case words without ASCII punctuation are hashed to a fixed number of weights.
WEIGHTS = 1 << 20
# The weights are learnt from at most this many labelled documents, the calibration from a third as many.
TRAINING_ROWS = 60_000
# Words seen less often in labelled text have no weight, as nothing significant can be said of them.
LEAST_SEEN = 3
# The prior counts as this share of each class's tokens, spread like all labelled text.
PRIOR_SHARE = 0.05
LEAST_Z = 3.0
# What each word takes off a passage's score, so that passages end where toxic words thin out.
DRIFT = 0.2
# Passages of clean documents from this score on show how often chance alone makes one.
TAIL_SCORE = 1.0

_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


# Characters of three or more bytes: scripts that mostly write whole clauses without a space.
_UNSPACED = re.compile(b"[\xe0-\xf4]")


def _pairs(word: bytes) -> list[bytes]:
    """Every two neighbouring characters of a word in a script without spaces; other words are left whole."""
    if not _UNSPACED.search(word):
        return [word]
    letters = word.decode("utf-8", "replace")
    return [letters[i : i + 2].encode() for i in range(max(1, len(letters) - 1))]


def word_codes(text: bytes) -> np.ndarray:
    words = text.lower().translate(_LETTERS).split()
    if _UNSPACED.search(text):
        words = [pair for word in words for pair in _pairs(word)]
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % WEIGHTS


def _smoothed(toxic: np.ndarray, clean: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    prior = PRIOR_SHARE * (toxic + clean + 0.01) / (toxic.sum() + clean.sum())
    return toxic + toxic.sum() * prior, clean + clean.sum() * prior


def log_odds(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Log-odds ratio of each word under a Dirichlet prior; 0 where it isn't significant."""
    if not toxic.any() or not clean.any():
        return np.zeros(len(toxic), np.float32)
    a, b = _smoothed(toxic, clean)
    ratio = np.log(a / (a.sum() - a)) - np.log(b / (b.sum() - b))
    return np.where(np.abs(ratio) >= LEAST_Z * np.sqrt(1 / a + 1 / b), ratio, 0).astype(np.float32)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, total) of every maximal-scoring run, in linear time.

    Each candidate remembers the last one before it whose running total starts
    lower, so that a search to the left never visits a candidate twice.
    """
    total = np.append(0.0, np.cumsum(scores, dtype=np.float64))
    found: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, earlier candidate
    for i in np.flatnonzero(scores > 0).tolist():
        start, end, before, after = i, i + 1, total[i], total[i + 1]
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= after:
                break
            start, before = found[at][0], found[at][2]
            earlier = found[at][4]
            del found[at:]
            at = earlier
        found.append((start, end, before, after, at))
    return [(start, end, after - before) for start, end, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Weights, the extreme-value fit of clean text and the map from evidence to probability."""

    weights: np.ndarray
    rate: float = 1.0
    log_density: float = 0.0
    intercept: float = -20.0
    slope: float = 0.0

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        codes = word_codes(text)
        return len(codes), maximal_segments(self.weights[codes] - np.float32(DRIFT))

    def significance(self, score: float, n: int) -> float:
        """Minus the log of how many passages this good clean text of n words has by chance."""
        return self.rate * score - self.log_density - np.log(max(n, 1))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.intercept + self.slope * np.log1p(evidence))))


def decay_rate(scores: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high-scoring passages get rarer: the positive root of sum(share * exp(rate * score)) = 1."""
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if (share * np.exp(np.minimum(middle * scores, 600))).sum() < 1 else (low, middle)
    return low


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(intercept, slope) of a logistic regression on one feature, with a weak ridge."""
    if not y.any() or y.all():
        return (20.0 if len(y) and y.all() else -20.0), 0.0
    design, beta = np.stack([np.ones(len(x)), x], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from `labels` (doc_id, toxic), at most `rows` of them for the weights.

    Which rows are taken depends only on their doc_id. Rows with a null in
    either column are left out. Without a toxic or a clean example every
    document gets a score near the only label seen.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).filter("doc_id IS NOT NULL AND toxic IS NOT NULL").dropDuplicates(["doc_id"])
    turn = F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(4))
    chosen = [known.filter(part).orderBy(F.xxhash64("doc_id")).limit(n) for part, n in ((turn > 0, rows), (turn == 0, rows // 3))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, WEIGHTS), np.int64)
        for batch in slices(batches):
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                np.add.at(seen[toxic], word_codes(text), 1)
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[1, used]), pa.array(seen[0, used])], ["code", "toxic", "clean"])

    texts = id_and_bytes(docs)
    # Both samples are bounded by `rows`, so they can be sent to every task.
    counts = texts.join(F.broadcast(chosen[0]), "doc_id").mapInArrow(count, "code long, toxic long, clean long")
    counts = stored(counts.groupBy("code").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "word-counts")
    frequent = F.col("toxic") + F.col("clean") >= LEAST_SEEN
    # At most WEIGHTS rows. Rare words are added up in one row of their own, which is neutral.
    seen = counts.filter(frequent).toPandas()
    rare = counts.filter(~frequent).agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.coalesce(F.sum("clean"), F.lit(0))).first()
    toxic, clean = (np.append(seen[c].to_numpy(np.float64), n) for c, n in zip(("toxic", "clean"), rare, strict=True))
    weights = log_odds(toxic, clean)
    weights[-1] = 0
    model = ToxicityModel(np.zeros(WEIGHTS, np.float32))
    model.weights[seen["code"]] = weights[:-1]
    if weights.any():
        usual = _smoothed(toxic, clean)[1]
        model.rate = decay_rate(weights - DRIFT, usual / usual.sum())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [model.passages(t) for t in batch.column("text").to_pylist()]
            totals = [[s for _, _, s in passages] for _, passages in found]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([n for n, _ in found], pa.int64()), pa.array(totals, pa.list_(pa.float64()))], ["toxic", "n", "scores"])

    seen = texts.join(F.broadcast(chosen[1]), "doc_id").mapInArrow(scan, "toxic int, n long, scores array<double>").toPandas()
    clean = (seen["toxic"] == 0).to_numpy(bool)
    high = sum((np.asarray(s) >= TAIL_SCORE).sum() for s in seen["scores"][clean])
    model.log_density = float(np.log((high + 0.5) / (seen["n"][clean].sum() * np.exp(-model.rate * TAIL_SCORE) + 0.5)))
    evidence = np.array([sum(max(0.0, model.significance(x, n)) for x in s) for s, n in zip(seen["scores"], seen["n"], strict=True)], float)
    model.intercept, model.slope = _logistic(np.log1p(evidence), 1.0 - clean)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) for every row of `docs`.

    `passages` lists the significant toxic passages by first word, number of
    words and significance; in scripts without spaces, pairs of characters count
    as words. Null and empty texts have none and get the score
    of documents without evidence. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # WEIGHTS numbers, whatever the corpus

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                n, passages = own.passages(text)
                marked = [{"first_word": a, "n_words": b - a, "significance": float(own.significance(s, n))} for a, b, s in passages]
                found.append([p for p in marked if p["significance"] > 0])
            evidence = np.array([sum(p["significance"] for p in passages) for passages in found], float)
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("significance", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(own.probability(evidence)), pa.array(found, kind)], ["doc_id", "score", "passages"])

    return id_and_bytes(docs).mapInArrow(score, "doc_id long, score double, passages array<struct<first_word: int, n_words: int, significance: double>>")


def held_out() -> Column:
    """A fifth of all documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside the held-out fifth."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(input_path(data_dir, "labels")).filter(~held_out())
    return toxicity_scores(docs, fit(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """`docs` without those scored toxic. Rows without a doc_id stay."""
    toxic = toxicity_scores(docs, fit(docs, labels)).filter(F.col("score") >= threshold).select("doc_id").distinct()
    return docs.join(bounded_broadcast(stored(toxic, "toxic-ids")), "doc_id", "left_anti").select(docs.columns)
