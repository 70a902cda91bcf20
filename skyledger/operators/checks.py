"""Constraint checks run before a write; a failing check writes nothing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A batch broke a key, NOT NULL or width constraint."""


def duplicate_keys(df: DataFrame, keys: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Keys occurring more than once (within each `group`, e.g. a load)."""
    cols = list(group) + list(keys)
    return df.groupBy(*cols).count().filter(F.col("count") > 1)


def null_violations(df: DataFrame, not_null: Sequence[str]) -> DataFrame:
    cond = F.lit(False)
    for c in not_null:
        cond = cond | F.col(c).isNull()
    return df.filter(cond)


def width_violations(df: DataFrame, key: str, widths: Mapping[str, int]) -> DataFrame:
    """One row per key and column whose value is longer (in characters) than its width."""
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.length(F.col(c)).cast("int").alias("value_length"),
                    F.lit(int(n)).alias("width_limit"),
                )
                for c, n in widths.items()
            ]
        )
    )
    out = df.select(F.col(key).alias(key), stack.alias("v")).select(key, "v.*")
    return out.filter(F.col("value_length") > F.col("width_limit"))


def require_valid(
    df: DataFrame,
    keys: Sequence[str] = (),
    not_null: Sequence[str] = (),
    group: Sequence[str] = (),
    what: str = "batch",
) -> None:
    """Raise ConstraintViolation unless keys are unique and required columns present.

    One job: a partial aggregation by (group, keys) that flags a repeated key
    or a NULL in a required column, read back with `limit(1)`.
    """
    required = list(dict.fromkeys(list(keys) + list(not_null)))
    if not required:
        return
    null_any = F.lit(False)
    for c in required:
        null_any = null_any | F.col(c).isNull()
    if keys:
        cols = list(group) + list(keys)
        flagged = df.select(*cols, null_any.alias("_null")).groupBy(*cols).agg(
            F.count(F.lit(1)).alias("_n"), F.max("_null").alias("_null")
        )
        bad = flagged.filter((F.col("_n") > 1) | F.col("_null")).limit(1).collect()
    else:
        bad = df.filter(null_any).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        kind = "NULL in a required column" if row.get("_null", True) else "duplicate key"
        raise ConstraintViolation(f"{what}: {kind}: {row}")


def fail_on(df: DataFrame, bad: F.Column, message: str) -> DataFrame:
    """Make the plan itself fail when any row satisfies `bad`.

    The check rides in the same pass as the computation (no extra job). It is
    a filter predicate that keeps every row or raises, so column pruning can
    never drop it, whichever columns a consumer reads.
    """
    keep = F.when(bad, F.raise_error(F.lit(message)).cast("boolean")).otherwise(F.lit(True))
    return df.filter(keep)
