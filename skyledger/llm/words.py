"""Words of whole texts, shared by the operators of this package.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, which is how `bytes.split()` cuts UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import configure, input_path, stored

T = TypeVar("T")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(input_path(data_dir, "documents"))


def id_and_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text as UTF-8 bytes); a null text counts as empty."""
    return docs.select(F.col(key).cast("long").alias(key), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))


_lasting: dict[str, object] = {}


def lasting(definition: str, make: Callable[[str], T]) -> T:
    """What `make` builds from `definition`, kept in this worker process from task to task."""
    if definition not in _lasting:
        _lasting.clear()
        _lasting[definition] = make(definition)
    return _lasting[definition]


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = 4_000_000, keep: bool = False) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about `max_bytes` of text, so that lists of words stay small.

    Workers are used again by later steps, so what earlier tasks left to last
    is freed, unless `keep` says that it is still needed.
    """
    if not keep:
        _lasting.clear()
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over their whole range (finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of `length` consecutive words; entry i covers words i to i + length - 1."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    return mixed(out)
