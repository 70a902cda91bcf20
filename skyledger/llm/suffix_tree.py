"""Score texts with a probabilistic suffix tree over their bytes.

The tree holds contexts of up to DEPTH bytes. A context gets a distribution of
its own if it occurs LEAST_COUNT times and what follows it differs enough from
what follows its longest shorter context; otherwise it takes over that one's. A
text's probability is the product over its bytes, each given the longest
context that precedes it.

The tree grows with the corpus, so it is never held in one place. Each byte with
the DEPTH bytes before it is a window, packed into one integer. A table has one
row per distinct window of all texts. It is dealt out by the last DEALT bytes of
the context, so a task has all that follows its longer contexts. Contexts no
longer than that are few whatever the corpus, and are settled first.

For comparison each text also gets its probability under word frequencies with
one added to each count. Frequent words and windows are looked up in tables of
bounded size; the others are joined with the tables of all words and windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import id_and_bytes, read_documents, slices, stored, word_hashes

BYTES = 256
END = 10  # line feeds never lie inside a word, so one ends each text
DEPTH = 6  # with the byte that follows, a context fits into a long
DEALT = 3
LEAST_COUNT = 2
# The log-likelihood a context must gain over its shorter one, and how many bytes that one counts for.
LEAST_GAIN = 10.0
SMOOTHING = 16.0
FREQUENT_WORDS = 200_000
FREQUENT_WINDOWS = 2_000_000
# Distinct windows that a task gathers before it passes them on.
HELD_WINDOWS = 2_000_000
END_HASH = int(word_hashes([b""])[0])


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """(windows of all texts, where each text's begin, their words): lower-case words with one space between.

    A window's lowest byte is the one that follows, the next is the one before
    it and so on. Before a text there are only ends.
    """
    words = [t.lower().split() for t in texts]
    joined = [b" ".join(w) for w in words]
    gap = bytes([END]) * DEPTH
    data = gap + bytes([END]) + gap.join([*joined, b""])
    every = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64) & np.uint64(2 ** (8 * DEPTH + 8) - 1)
    sizes = np.array([len(j) for j in joined]) + 1
    begin = np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
    inside = np.ones(len(every), bool)
    inside[(begin + sizes)[:, None] + np.arange(DEPTH - 1)] = False
    return every[inside].view(np.int64), np.cumsum(sizes) - sizes, words


def deepened(windows: np.ndarray, n: np.ndarray, share: np.ndarray, depths: range) -> np.ndarray:
    """P(last byte | context) of each window with contexts of `depths` bytes, from `share` with shorter ones.

    `n` is how often each window occurs in the training texts. All windows of
    each context must be there.
    """
    for depth in depths if len(windows) else ():
        grams, first, where = np.unique(windows & (2 ** (8 * depth + 8) - 1), return_index=True, return_inverse=True)
        count, base, context = np.bincount(where, n), share[first], grams >> 8
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1]))
        total = np.add.reduceat(count, starts)
        each = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams))))
        gain = np.add.reduceat(count * np.log(np.where(count > 0, count / np.maximum(total, 1)[each] / base, 1)), starts)
        kept = (total >= LEAST_COUNT) & (gain >= LEAST_GAIN)
        if depth > 1:  # an end may only begin a context
            kept &= (context[starts] >> (8 * depth - 16)) & 255 != END
        share = np.where(kept[each], (count + SMOOTHING * base) / (total[each] + SMOOTHING), base)[where]
    return share


def _merged(counted: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Distinct keys with the sums of their counts, from several (keys, counts, ...)."""
    keys, where = np.unique(np.concatenate([c[0] for c in counted]), return_inverse=True)
    return keys, *(np.bincount(where, np.concatenate(n)).astype(np.int64) for n in list(zip(*counted, strict=True))[1:])


def _count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs, by its hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches):
            words = [w for t in batch.column("text").to_pylist() for w in (*t.lower().split(), b"")]
            held.append(np.unique(word_hashes(words), return_counts=True))
            if len(held) == 8:
                yield rows(held)
                held = []
        if held:
            yield rows(held)

    def rows(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        keys, n = _merged(held)
        return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(read, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _count_windows(texts: DataFrame) -> DataFrame:
    """(window, n, seen): how often each window occurs where `known` holds, and in all texts."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in slices(batches):
            for known in (True, False):
                part = batch.filter(batch.column("known") if known else pc.invert(batch.column("known")))
                if part.num_rows:
                    keys, seen = np.unique(as_windows(part.column("text").to_pylist())[0], return_counts=True)
                    held.append((keys, seen * known, seen))
            if len(held) >= 8:
                held = [_merged(held)]
                if len(held[0][0]) >= HELD_WINDOWS:
                    yield from rows(held)
                    held = []
        if held:
            yield from rows([_merged(held)])

    def rows(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(held[0][0]), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100_000]) for c in held[0]], ["window", "n", "seen"])

    return texts.mapInArrow(read, "window long, n long, seen long").groupBy("window").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen"))


def learnt_windows(texts: DataFrame) -> DataFrame:
    """(window, seen, chance) of every window in `texts` (text, known): log10 P(last byte | context), learnt where `known` holds."""
    counts = stored(_count_windows(texts), "window-counts")
    # At most one row per DEALT bytes, whatever the corpus.
    short = counts.groupBy(F.col("window").bitwiseAND(2 ** (8 * DEALT) - 1).alias("window")).agg(F.sum("n").alias("n")).toArrow()
    keys, n = short.column("window").to_numpy(), short.column("n").to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    single = np.bincount(keys & 255, n, minlength=BYTES)
    share = deepened(keys, n, ((single + 1) / (single.sum() + BYTES))[keys & 255], range(1, DEALT))
    shorter = texts.sparkSession.sparkContext.broadcast((keys, share))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches if b.num_rows]
        if not parts:
            return
        windows, n, seen = map(np.concatenate, zip(*parts, strict=True))
        keys, share = shorter.value
        chance = np.log10(deepened(windows, n, share[np.searchsorted(keys, windows & (2 ** (8 * DEALT) - 1))], range(DEALT, DEPTH + 1)))
        for at in range(0, len(windows), 100_000):
            yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100_000]) for c in (windows, seen, chance)], ["window", "seen", "chance"])

    context = F.shiftright("window", 8).bitwiseAND(2 ** (8 * DEALT) - 1)
    return counts.repartition(context).mapInArrow(read, "window long, seen long, chance double")


def _frequent_windows(windows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """(windows, chances), sorted, of the most frequent ones: FREQUENT_WINDOWS at most."""
    level = F.floor(4 * F.log2("seen")).cast("int")
    sizes = sorted(map(tuple, windows.groupBy(level.alias("level")).count().collect()), reverse=True)
    fit = [x for x, total in zip((x for x, _ in sizes), np.cumsum([n for _, n in sizes]), strict=True) if total <= FREQUENT_WINDOWS]
    found = windows.filter(level >= (fit[-1] if fit else 1000)).select("window", "chance").toArrow()
    keys, chances = found.column("window").to_numpy(), found.column("chance").to_numpy()
    order = np.argsort(keys)
    return np.append(keys[order], -1), np.append(chances[order], 0.0)


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of `docs`.

    Learns from the rows where `training` holds. Tokens are lower-case words
    and one end per text, so null and empty texts have one. Scores are log10
    probabilities. Other columns are ignored, also by `training` unless it
    names them.
    """
    texts = id_and_bytes(docs)
    words = stored(_count_words(id_and_bytes(docs.filter(training))), "token-counts")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    marked = docs.select("text", F.coalesce(training, F.lit(False)).alias("known"))
    windows = stored(learnt_windows(id_and_bytes(marked, "known").withColumn("known", F.col("known") == 1)), "windows")
    frequent = words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas()
    keys = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = docs.sparkSession.sparkContext.broadcast((*_frequent_windows(windows), np.append(keys[order], np.uint64(2**64 - 1)), np.append(frequent["n"].to_numpy(np.int64)[order], -1)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, chances, keys, n = model.value
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            every, starts, split = as_windows(batch.column("text").to_pylist())
            different, where = np.unique(every, return_inverse=True)
            at = np.searchsorted(usual[:-1], different)
            here = usual[at] == different
            score = np.add.reduceat(np.where(here, chances[at], 0.0)[where], starts)
            here = here[where]
            unusual = np.append(0, np.cumsum(np.add.reduceat(~here, starts, dtype=np.int64)))
            seldom = pa.ListArray.from_arrays(pa.array(unusual, pa.int32()), pa.array(every[~here]))
            hashes = word_hashes([w for words in split for w in (*words, b"")])
            sizes = np.array([len(words) + 1 for words in split])
            at = np.searchsorted(keys[:-1], hashes)
            found = keys[at] == hashes
            first = np.append(0, np.cumsum(sizes)[:-1])
            common = np.add.reduceat(np.where(found, np.log10(np.maximum(n[at], 0) + 1.0), 0.0), first)
            others = np.append(0, np.cumsum(np.add.reduceat(~found, first, dtype=np.int64)))
            rare = pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(hashes[~found].view(np.int64)))
            columns = [pa.array(row + np.arange(len(sizes))), batch.column("doc_id"), pa.array(sizes), pa.array(sizes - np.diff(others)), pa.array(common), pa.array(score), rare, seldom]
            row += len(sizes)
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "n_tokens", "n_common", "common", "usual", "rare", "seldom"])

    scored = stored(texts.mapInArrow(read, "row long, doc_id long, n_tokens long, n_common long, common double, usual double, rare array<long>, seldom array<long>"), "text-scores")
    rest = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rest"))
    unusual = scored.select("row", F.explode("seldom").alias("window")).join(windows, "window").groupBy("row").agg(F.sum("chance").alias("unusual"))
    base = F.col("common") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * F.lit(float(np.log10(train_tokens + distinct + 1)))
    return scored.drop("rare", "seldom").join(rest, "row", "left").join(unusual, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("usual") + F.coalesce("unusual", F.lit(0.0))).alias("score"),
    )


def held_out() -> Column:
    """A seventh of all documents, never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability, learnt from the documents that aren't held out."""
    scores = score_texts(read_documents(spark, data_dir), F.coalesce(~held_out(), F.lit(True)))
    return scores.select("doc_id", held_out().alias("held_out"), *scores.columns[1:])
