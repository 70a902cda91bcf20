"""Tables whose rules Spark itself keeps: declared defaults and column widths.

An insert names the columns that its rows have. The table fills in the others
with their defaults, or NULL, and refuses text wider than declared. Values that
are there, NULL and '' included, are never replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class DeclaredTable:
    """A table of the session's catalog, stored as Parquet at `location`."""

    def __init__(self, spark: SparkSession, location: str, schema: T.StructType, defaults: Mapping[str, str] | None = None, widths: Mapping[str, int] | None = None):
        self.spark, self.location, self.schema = spark, location, schema
        self.name = f"declared_{uuid.uuid4().hex}"
        defaults, widths = defaults or {}, widths or {}

        def column(field: T.StructField) -> str:
            kind = f"VARCHAR({widths[field.name]})" if field.name in widths else field.dataType.simpleString()
            return f"`{field.name}` {kind}" + (f" DEFAULT {defaults[field.name]}" if field.name in defaults else "")

        spark.sql(f"CREATE TABLE {self.name} ({', '.join(map(column, schema.fields))}) USING parquet LOCATION '{location}'")

    def insert(self, rows: DataFrame) -> None:
        """Append rows; columns they lack get their defaults."""
        names = ", ".join(f"`{c}`" for c in rows.columns)
        self.spark.sql(f"INSERT INTO {self.name} ({names}) SELECT {names} FROM {{rows}}", rows=rows)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.location)
