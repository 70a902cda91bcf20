"""Mix sources by temperature and lay the mixture out as blocks.

A source with share p of all tokens gets a weight proportional to p to the
power of an exponent: 1 keeps the corpus as it is, 0 treats all sources alike.
The exponent is found by bisection so that the mixture is as even as a target
entropy asks, or as even as a limit on repetition allows. The largest source
then passes once and smaller ones several times, each pass in an order of its
own, spread so that every block of the output holds each source at its weight.

Only rows of ids and token counts are shuffled. Running totals are taken over
slots of each source's shuffled order, so that no source is ever sorted as a
whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .words import read_documents, stored

MAX_PASSES = 2.0
BLOCK_TOKENS = 10_000_000
# Each pass over a source is cut into so many slots of its shuffled order.
SLOTS = 4096
# Every round tries the inner points of this many equal parts, which is four bisections at once.
PARTS = 16
ROUNDS = 8


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def _entropy(exponent: float) -> Column:
    """Entropy of the weights share**exponent, as one aggregate over the sources."""
    power = F.pow("share", F.lit(exponent))
    return F.log(F.sum(power)) - F.lit(exponent) * F.sum(power * F.log("share")) / F.sum(power)


def _passes(exponent: float) -> Column:
    """How often the smallest source passes while the largest passes once."""
    return F.pow(F.min("share") / F.max("share"), F.lit(exponent - 1.0))


def find_exponent(shares: DataFrame, max_passes: float | None = MAX_PASSES, entropy_share: float | None = None) -> float:
    """The largest exponent in [0, 1] that reaches `entropy_share` of the highest possible
    entropy, or else the smallest that repeats no source more than `max_passes` times.

    `shares` has one positive `share` per source.
    """
    target = None
    if entropy_share is not None:
        target = entropy_share * (shares.agg(_entropy(0.0)).first()[0] or 0.0)
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        step = (high - low) / PARTS
        points = [low + step * i for i in range(PARTS + 1)]
        values = shares.agg(*[(_passes(p) if target is None else _entropy(p)).alias(str(i)) for i, p in enumerate(points)]).first()
        if values[0] is None:
            return 1.0
        # Both values fall as the exponent grows.
        limit = max_passes if target is None else target
        above = [i for i, v in enumerate(values) if v > limit * (1 + 1e-12)]
        if not above:
            return low
        if len(above) > PARTS:
            return high
        low, high = points[above[-1]], points[above[-1] + 1]
    return high if target is None else low


def mixture(docs: DataFrame, max_passes: float | None = MAX_PASSES, entropy_share: float | None = None, block_tokens: int = BLOCK_TOKENS, seed: int = 0, row: Column | None = None) -> DataFrame:
    """(doc_id, source, n_tokens, pass, weight, block, place): one row per use of a document.

    With `row`, a column of that name tells which row of `docs` is used.

    Tokens are words. `weight` is the source's share of the mixture, `place`
    in [0, 1) orders the whole mixture and `block` numbers its blocks. A null
    source is a source of its own. Every document is used at least once; the
    last, partial pass over a source takes documents while its budget lasts.
    Repeated rows are used like any other. Documents without words have no
    share and pass once. Other columns are ignored.
    """
    which = [] if row is None else [row.alias("row")]
    rows = docs.select(*which, F.col("doc_id").cast("long").alias("doc_id"), "source", F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("_source"), word_count(F.col("text").cast("string")).alias("n_tokens"))
    rows = stored(rows, "document-tokens")
    sources = rows.groupBy("_source").agg(F.sum("n_tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = stored(sources.filter("tokens > 0").withColumn("share", F.col("tokens") / F.lit(max(total, 1))), "source-shares")
    exponent = find_exponent(shares, max_passes, entropy_share)
    largest, powers = shares.agg(F.max("share"), F.sum(F.pow("share", F.lit(exponent)))).first()
    budget = total * (largest or 1.0) ** (1 - exponent) * (powers or 1.0)
    plan = shares.select("_source", "tokens", (F.pow("share", F.lit(exponent)) / F.lit(powers or 1.0)).alias("weight"), F.greatest(F.lit(1.0), F.pow(F.col("share") / F.lit(largest or 1.0), F.lit(exponent - 1.0))).alias("passes"))

    # Passes are rounded a little, so that 1.0000000001 isn't taken as the start of a second one.
    used = rows.join(plan, "_source", "left").withColumn("passes", F.coalesce(F.round("passes", 9), F.lit(1.0)))
    used = used.withColumn("pass", F.explode(F.sequence(F.lit(0), F.when(F.col("n_tokens") > 0, F.ceil("passes").cast("int") - 1).otherwise(0))))
    used = used.withColumn("_order", F.xxhash64(F.lit(seed), "pass", "doc_id", "n_tokens")).withColumn("_slot", F.pmod("_order", F.lit(SLOTS)))
    part = ["_source", "pass", "_slot"]
    slots = used.groupBy(part).agg(F.sum("n_tokens").alias("_tokens"))
    earlier = Window.partitionBy("_source", "pass").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(*part, F.coalesce(F.sum("_tokens").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(part).orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    used = used.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).join(slots, part)
    start = F.col("_before") + F.col("_inside")
    fits = (F.col("pass") == 0) | (start + F.col("n_tokens") <= (F.col("passes") - F.col("pass")) * F.col("tokens"))
    place = F.coalesce((F.col("pass") * F.col("tokens") + start) / (F.col("passes") * F.col("tokens")), F.lit(0.0))
    blocks = max(1, round(budget / block_tokens))
    return used.filter(fits).select(
        *(["row"] if which else []),
        "doc_id", "source", "n_tokens", "pass", F.coalesce("weight", F.lit(0.0)).alias("weight"),
        F.least(F.floor(place * blocks), F.lit(blocks - 1)).cast("long").alias("block"), place.alias("place"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents laid out as a training mixture, smaller sources passing up to twice."""
    return mixture(read_documents(spark, data_dir))


def repeat_to_weights(docs: DataFrame, max_passes: float = MAX_PASSES) -> DataFrame:
    """`docs` with each row as often as the mixture uses it. Rows that repeat, or share a doc_id, count one by one."""
    numbered = stored(docs.select(F.struct([F.col(c) for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    uses = mixture(numbered.select("row", "doc.doc_id", "doc.source", "doc.text"), max_passes, row=F.col("row"))
    often = uses.groupBy("row").agg(F.count("*").cast("int").alias("uses")).filter("uses > 1")
    each = numbered.join(often, "row", "left").select("doc", F.explode(F.sequence(F.lit(1), F.coalesce("uses", F.lit(1)))))
    return each.select("doc.*")
