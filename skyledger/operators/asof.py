"""As-of (interval) lookup without pairwise comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    left_time: str,
    right_key: str,
    right_time: str,
    right_cols: Sequence[str],
    right_end: str | None = None,
    bucket: str = "day",
    prefix: str = "",
) -> DataFrame:
    """Attach to each left row the right row of the same key with the greatest
    `right_time <= left_time` (an observation exactly at the left time wins).

    Right columns come back as `prefix + name` and are NULL when nothing
    matches; with `right_end` the match must also satisfy
    `left_time < right_end` (a validity interval). Every left row is returned
    exactly once.

    Plan: left and right rows are unioned and sorted per (key, time bucket);
    `last(..., ignorenulls)` carries the latest right row forward. Each bucket
    is seeded with the key's latest right row from an earlier bucket, found by
    the same carry-forward over per-bucket maxima, which hold at most one row
    per key and bucket. No pairs are generated, no key's history has to fit
    one task, and hot keys split by time.
    """
    cols = list(right_cols) + [right_time] + ([right_end] if right_end else [])
    cols = list(dict.fromkeys(cols))
    lt = F.col(left_time)
    lrows = left.select(
        F.col(left_key).alias("_k"),
        lt.alias("_t"),
        F.date_trunc(bucket, lt).alias("_b"),
        F.lit(1).alias("_o"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*cols)).schema[0].dataType).alias("_r"),
    )
    rt = F.col(right_time)
    rrows = right.filter(F.col(right_key).isNotNull() & rt.isNotNull()).select(
        F.col(right_key).alias("_k"),
        rt.alias("_t"),
        F.date_trunc(bucket, rt).alias("_b"),
        F.lit(0).alias("_o"),
        F.lit(None).cast(left.select(F.struct(*left.columns)).schema[0].dataType).alias("_l"),
        F.struct(*[F.col(c) for c in cols]).alias("_r"),
    )
    # Seeds: for each (key, bucket) holding left rows, the latest right row of
    # an earlier bucket. Both inputs of this step are per-bucket aggregates.
    lbuckets = lrows.select("_k", "_b").distinct().withColumn("_o", F.lit(0))
    rlast = rrows.groupBy("_k", "_b").agg(F.max_by("_r", "_t").alias("_r")).withColumn("_o", F.lit(1))
    carry = Window.partitionBy("_k").orderBy("_b", "_o").rowsBetween(Window.unboundedPreceding, 0)
    seeds = (
        lbuckets.withColumn("_r", F.lit(None).cast(rlast.schema["_r"].dataType))
        .unionByName(rlast)
        .withColumn("_seed", F.last("_r", ignorenulls=True).over(carry))
        .filter((F.col("_o") == 0) & F.col("_seed").isNotNull())
        .select(
            "_k",
            F.col(f"_seed.{right_time}").alias("_t"),
            "_b",
            F.lit(0).alias("_o"),
            F.lit(None).cast(lrows.schema["_l"].dataType).alias("_l"),
            F.col("_seed").alias("_r"),
        )
    )
    allrows = lrows.unionByName(rrows).unionByName(seeds)
    w = Window.partitionBy("_k", "_b").orderBy("_t", "_o").rowsBetween(Window.unboundedPreceding, 0)
    matched = allrows.withColumn("_m", F.last("_r", ignorenulls=True).over(w)).filter(F.col("_o") == 1)
    m = F.col("_m")
    if right_end:
        m = F.when(F.col("_t") < F.col(f"_m.{right_end}"), m)
    out = matched.select("_l.*", *[m.getField(c).alias(prefix + c) for c in right_cols])
    return out
