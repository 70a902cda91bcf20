"""Row selection by key: first row per key, latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One whole row per key: the first by `order_by` (DISTINCT ON).

    `row_number() == 1` lets Spark insert a WindowGroupLimit on both sides of
    the shuffle, so only one candidate per key and partition is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Row with the greatest `version` per key (ties: arbitrary but identical rows)."""
    return first_per_key(df, keys, [F.col(version).desc()])


def latest_wide_row(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """`latest_per_key` for wide rows of which few share a key.

    They are dealt by key before anything is sorted. Otherwise each task would
    first sort all rows that it reads, only to drop the few older versions.
    """
    return latest_per_key(df.repartition(*keys), keys, version)
