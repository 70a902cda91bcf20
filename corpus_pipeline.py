"""Turn a table of raw documents into packed training sequences.

Each stage takes what the one before it kept. All but the last return the
columns of the documents table; the last returns one row per packed piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import mixing, near_duplicates, packing, repeats, toxicity
from skyledger.llm.words import read_documents, stored
from skyledger.session import configure, input_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents scored toxic by what the labels table teaches."""
    return toxicity.drop_toxic(docs, spark.read.parquet(input_path(data_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group."""
    return near_duplicates.keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds."""
    return repeats.drop_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Even out the sources by repeating documents of smaller ones; every document stays."""
    return mixing.repeat_to_weights(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack everything into sequences of 4096 tokens."""
    return packing.pack_documents(docs, packing.read_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written and read back before the next."""
    configure(spark)
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
