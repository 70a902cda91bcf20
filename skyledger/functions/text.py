"""Text cleanup expressions for station files and phenomena."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c) -> Column:
    """Remove every double quote."""
    return F.translate(_c(c), '"', "")


def split_fields(c, sep: str = ";") -> Column:
    return F.split(_c(c), sep, -1)


def field(arr, index: int) -> Column:
    """0-based element; NULL past the end (callers check the field count)."""
    return F.get(_c(arr), index)


def empty_to_null(c) -> Column:
    col = _c(c)
    return F.when(col == "", F.lit(None).cast("string")).otherwise(col)


def normalise_phenomenon(c) -> Column:
    """Lower case, outer white space trimmed, inner runs collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(_c(c)), r"\s+", " "))


def has_text(c) -> Column:
    """Non-NULL and not empty after trimming spaces."""
    col = _c(c)
    return col.isNotNull() & (F.trim(col) != "")


def null_safe_concat_ws(sep: str, *cols) -> Column:
    """Join fields keeping empty positions (concat_ws alone skips NULLs)."""
    return F.concat_ws(sep, *[F.coalesce(_c(c), F.lit("")) for c in cols])
