"""Keep documents that read like trusted text and pass plain counting rules.

Words and word pairs are hashed into a fixed number of cells. How often each
cell occurs in trusted documents and in the whole corpus gives two multinomial
models; a document's score is the log-likelihood ratio of the two, divided by
its number of words and pairs. The threshold is the score that nearly all
trusted documents reach, so every document gets the same verdict on each run.

Everything is built from DataFrame functions. Each text is read by one task
and only cell counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.sizing import bounded_broadcast
from ..session import input_path
from .words import read_documents

CELLS = 1 << 14
# The share of trusted documents that may fall below the threshold.
TRUSTED_LOSS = 0.005
SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN, NO_SPACE, SYMBOL = "[\\x20\\x09-\\x0D]+", "[^\\x20\\x09-\\x0D]", "[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` applied to `value`, which is evaluated once however often `body` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that the text holds twice or more.

    Windows are sorted by hash, with their place in the lowest bits; equal
    neighbours are repeats. Their places, sorted, give the words they cover.
    """
    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(bound(F.length(F.bin(F.size(words))), lambda bits: _repeated_words(words, bits)))


def _repeated_words(words: Column, bits: Column) -> Column:
    to_key = lambda i: F.call_function("shiftleft", F.xxhash64(words[i], words[i + 1], words[i + 2]), bits).bitwiseOR(i.cast("long"))
    keys = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - 3), to_key))

    def places(keys: Column) -> Column:
        window = lambda key: F.call_function("shiftright", key, bits)
        same = lambda key, i: (window(key) == window(F.get(keys, i - 1))) | (window(key) == window(F.get(keys, i + 1)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return F.sort_array(F.transform(F.filter(keys, lambda key, i: F.coalesce(same(key, i), F.lit(False))), lambda key: key.bitwiseAND(mask)))

    covered = lambda at: F.aggregate(F.transform(at, lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get(at, i + 1) - p, F.lit(3).cast("long")))), F.lit(0).cast("long"), lambda a, b: a + b)
    return bound(bound(keys, places), covered)


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NO_SPACE))
    return bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def cells_of(words: Column) -> Column:
    """The cells of all words and of all pairs of neighbours."""
    n = F.size(words)
    cell = lambda h: F.pmod(h, F.lit(CELLS)).cast("int")
    singles = F.transform(words, lambda w: cell(F.xxhash64(w)))
    pairs = F.when(n > 1, F.transform(F.sequence(F.lit(0), n - 2), lambda i: cell(F.xxhash64(words[i], words[i + 1])))).otherwise(F.array().cast("array<int>"))
    return F.concat(singles, pairs)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def cell_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """log P(cell | trusted) - log P(cell | all documents), with one added to each count."""
    marked = _texts(docs).join(trusted.withColumn("trusted", F.lit(1)), "doc_id", "left")
    counts = marked.select("trusted", F.explode(bound(words_of(F.col("text")), cells_of)).alias("cell")).groupBy("cell").agg(F.count("*").alias("n"), F.count("trusted").alias("n_trusted"))
    # At most CELLS rows, whatever the corpus.
    cells = {r.cell: (r.n, r.n_trusted) for r in counts.collect()}
    n, n_trusted = (sum(c[i] for c in cells.values()) for i in (0, 1))
    if not n_trusted:
        return [0.0] * CELLS
    pairs = (cells.get(i, (0, 0)) for i in range(CELLS))
    return [log((t + 1) / (n_trusted + CELLS)) - log((a + 1) / (n + CELLS)) for a, t in pairs]


def likelihood_ratio(words: Column, weights: list[float]) -> Column:
    """Mean weight of a text's cells; 0 without words."""
    table = F.split(F.lit(",".join(f"{w:.9g}" for w in weights)), ",").cast("array<double>")
    total = F.aggregate(cells_of(words), F.lit(0.0), lambda total, cell: total + table[cell])
    return F.when(F.size(words) > 0, total / (2 * F.size(words) - 1)).otherwise(0.0)


def judge_quality(docs: DataFrame, trusted: DataFrame, loss: float = TRUSTED_LOSS) -> DataFrame:
    """One row per row of `docs` with its counts, score and verdict.

    `trusted` has the doc_ids of trusted documents, all of which shape the
    model and the threshold. Without any, only the counting rules decide. A
    null text has no words and fails them. Other columns are ignored.
    """
    chosen = bounded_broadcast(trusted.select(F.col("doc_id").cast("long").alias("doc_id")).filter("doc_id IS NOT NULL").distinct())
    weights = cell_weights(docs, chosen)
    long_enough = lambda words: F.when(F.size(words) >= LEAST_WORDS, likelihood_ratio(words, weights))
    # Scored before the join, so that no text is shuffled.
    scores = _texts(docs).select("doc_id", bound(words_of(F.col("text")), long_enough).alias("score"))
    usual = scores.join(chosen, "doc_id").agg(F.percentile_approx("score", loss, 10_000)).first()[0]

    of_words = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        repeated_words(words).alias("n_repeat_words"),
        likelihood_ratio(words, weights).alias("score"),
    )
    counted = _texts(docs).select(
        "doc_id",
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        F.inline(F.array(bound(words_of(F.col("text")), of_words))),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    threshold = F.lit(float("-inf") if usual is None else usual)
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= threshold))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts and verdict, with the documents labelled good as the trusted ones."""
    labels = spark.read.parquet(input_path(data_dir, "labels"))
    return judge_quality(read_documents(spark, data_dir), labels.filter("quality = 1"))
