"""Validity intervals from a series of observations (SCD2 shape)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.time import open_end


def validity_intervals(
    df: DataFrame,
    key: str | list[str],
    ts: str,
    valid_to: str = "valid_to_dttm",
    bucket: str = "month",
    end: Column | None = None,
) -> DataFrame:
    """Add `valid_to`: the next later `ts` of the same key, or the open end.

    A plain `lead` over `partitionBy(key)` sends one key's whole series to a
    single task. Here the series is split into time buckets: `lead` runs per
    (key, bucket), and the last row of each bucket is closed by the first
    timestamp of the key's next non-empty bucket, found by a second `lead`
    over the small per-bucket minima. Rows are never moved through the driver
    and no key's history has to fit one task.
    """
    end = open_end() if end is None else end
    keys = [key] if isinstance(key, str) else list(key)
    b = F.date_trunc(bucket, F.col(ts))
    # One exchange by (key, bucket) serves the per-bucket lead, the per-bucket
    # minima and the final join.
    tagged = df.withColumn("_bucket", b).repartition(*keys, "_bucket")
    firsts = tagged.groupBy(*keys, "_bucket").agg(F.min(ts).alias("_first"))
    within = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    tagged = tagged.withColumn("_next_in_bucket", F.lead(ts).over(within))
    across = Window.partitionBy(*keys).orderBy("_bucket")
    nexts = firsts.select(*keys, "_bucket", F.lead("_first").over(across).alias("_next_bucket"))
    out = tagged.join(nexts, [*keys, "_bucket"], "left")
    out = out.withColumn(valid_to, F.coalesce("_next_in_bucket", "_next_bucket", end))
    return out.drop("_bucket", "_next_in_bucket", "_next_bucket")
