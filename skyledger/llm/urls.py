"""Judge URLs by rules and, where none fits, by a classifier of their characters.

The classifier is a logistic regression on hashed character n-grams of host
and path, learnt from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, input_path

GRAMS = (3, 4)
FEATURES = 1 << 15
TRAINING_ROWS = 20_000


class Rule(NamedTuple):
    """Holds for `host` and its subdomains where the URL's path starts with `path`."""

    verdict: str
    host: str
    path: str


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Sequence[Rule]) -> Column:
    """Of the rules that fit `host` and `path`, the longest as struct(rule, verdict); else null."""
    fits = [
        F.when(
            ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
            F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(len(r.host)).alias("host_size"), F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in rules
    ]
    none = F.lit(None).cast("struct<size:int,host_size:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def _with_grams(urls: DataFrame) -> DataFrame:
    """`urls` with the character n-grams of host and path, marked at both ends."""
    text = F.concat(F.lit("^"), "host", "path", F.lit("$"))
    cut = lambda n: F.when(F.length(text) >= n, F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda i: F.substring(text, i, F.lit(n)))).otherwise(F.array(text))
    return urls.withColumn("_grams", F.concat(*[cut(n) for n in GRAMS]))


def train(labelled: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Learn P(block) from `labelled` (host, path, verdict), at most `rows` of them; None without both verdicts."""
    chosen = labelled.select("host", "path", (F.col("verdict") == "block").cast("double").alias("_block")).filter("_block IS NOT NULL")
    chosen = chosen.orderBy(F.xxhash64("host", "path"), "host", "path").limit(rows)
    if chosen.select("_block").distinct().count() < 2:
        return None
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    model = LogisticRegression(featuresCol="_features", labelCol="_block", probabilityCol="_probability", predictionCol="_prediction", rawPredictionCol="_raw", regParam=0.001, maxIter=50)
    return PipelineModel([hashing, model.fit(hashing.transform(_with_grams(chosen)))])


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_probability) for every row of `pages`.

    Without a `labelled` table (host, path, verdict) the classifier learns from
    the URLs that rules decide. A null URL, or one without "://", has an empty
    host and path. Where nothing can be learnt, URLs without a rule are
    allowed. Other columns are ignored.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumn("_rule", matching_rule(rules)).select("page_id", "host", "path", "_rule.rule", F.col("_rule.verdict").alias("_verdict"))
    model = train(urls.filter("rule IS NOT NULL").withColumnRenamed("_verdict", "verdict") if labelled is None else labelled)
    chance = vector_to_array("_probability")[1] if model else F.lit(0.0)
    scored = model.transform(_with_grams(urls)) if model else urls
    learnt = F.when(chance >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("_verdict", learnt).alias("verdict"), chance.alias("block_probability"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL with the rule that decides it, or else the classifier's verdict."""
    configure(spark)
    return judge(spark.read.parquet(input_path(data_dir, "pages")))
