"""Broadcast only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. Dimension-sized inputs (airports, station
# lists) stay far below it; anything larger is joined by a shuffle, and AQE
# may still switch to a broadcast at run time from measured sizes.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when `df` is proven to hold at most max_rows rows.

    The proof is a bounded count (`limit(max_rows + 1)`), so the check never
    reads more than the bound even if the input turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast only for a side whose size was proven small."""
    return F.broadcast(df) if small else df


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    return maybe_broadcast(df, fits_broadcast(df, max_rows))


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a global aggregate (exactly one row) to every row.

    A grouping-free aggregate has one row by construction, so broadcasting it
    is bounded; the equi-join on a constant key keeps the plan a hash join.
    """
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(totals.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")
