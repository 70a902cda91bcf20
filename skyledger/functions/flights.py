"""Flight measure expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay-reason labels, in the order they are concatenated; the first four end
# in a space and the last does not.
DELAY_REASON_LABELS = [
    ("carrier_delay_min", "Carrier "),
    ("weather_delay_min", "Weather "),
    ("nas_delay_min", "NAS "),
    ("security_delay_min", "Security "),
    ("late_aircraft_delay_min", "Late_aircraft"),
]

# Reason names of cancellation codes.
CANCELLATION_REASONS = {"A": "carrier", "B": "weather", "C": "technical", "D": "other"}


def to_int_half_even(c) -> Column:
    """Double to INT rounding half to even: 2.5 -> 2, 3.5 -> 4, -2.5 -> -2."""
    col = F.col(c) if isinstance(c, str) else c
    # The measures are doubles, which `rint` rounds directly; `bround` makes a decimal of each value first.
    return F.rint(col).cast("int")


def total_delay(*causes: str) -> Column:
    """Sum of the cause columns; NULL as soon as one is NULL."""
    total = F.col(causes[0])
    for c in causes[1:]:
        total = total + F.col(c)
    return total


def delay_reasons(labels=DELAY_REASON_LABELS) -> Column:
    """Concatenated labels of the causes above zero; '' when none is."""
    parts = [F.when(F.col(c) > 0, F.lit(label)).otherwise(F.lit("")) for c, label in labels]
    return F.concat(*parts)


def cancellation_reason(code) -> Column:
    """Reason name of an exact cancellation code; NULL for anything else."""
    col = F.col(code) if isinstance(code, str) else code
    out = F.lit(None).cast("string")
    for k, v in reversed(list(CANCELLATION_REASONS.items())):
        out = F.when(col == F.lit(k), F.lit(v)).otherwise(out)
    return out
