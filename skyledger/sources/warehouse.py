"""Warehouse tables on Parquet: whole-table publishes and keyed upserts.

Parquet has no MERGE or DELETE, so table maintenance is expressed with joins:

* `replace` writes a new version folder; a version is visible only once
  Spark's commit marker (_SUCCESS) is in it, and readers take the newest
  committed version, so they see the old or the new table, never a partial one.
* `upsert` rewrites only the partitions a batch touches: the touched
  partitions of the table are read (pruned by a semi-join), rows whose key is
  in the batch are dropped with an anti-join, the batch is added, and the
  touched partitions are overwritten dynamically.
  Partition columns must derive from the key so a row never moves partition.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.checks import require_valid
from ..session import checkpoint_root, configure, cut_shuffles_finely


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = cut_shuffles_finely(configure(spark))
        self.root = root.rstrip("/")
        checkpoint_root(spark)
        self._jvm = spark.sparkContext._jvm
        self._hconf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- file system helpers -------------------------------------------------
    def _fs_path(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._hconf), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def _has_data(self, path: str) -> bool:
        """True when the folder holds at least one data file (at any depth)."""
        fs, p = self._fs_path(path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            n = files.next().getPath().getName()
            if not n.startswith((".", "_")):
                return True
        return False

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists_path(self, name: str) -> bool:
        return self._exists(self.path(name))

    # -- versioned whole tables ----------------------------------------------
    def _current_version(self, name: str) -> str | None:
        versions = sorted(v for v in self._children(self.path(name)) if v.startswith("v="))
        for v in reversed(versions):
            if self._exists(f"{self.path(name)}/{v}/_SUCCESS"):
                return f"{self.path(name)}/{v}"
        return None

    def replace(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Publish `df` as the table's new content in one commit."""
        version = f"{self.path(name)}/v={time.time_ns():020d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        return version

    # -- keyed, partitioned tables -------------------------------------------
    def _keyed_path(self, name: str) -> str:
        return f"{self.path(name)}/data"

    def exists(self, name: str) -> bool:
        return self._current_version(name) is not None or self._exists(self._keyed_path(name))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        """The table's rows; an empty frame of `schema` when it was never written."""
        current = self._current_version(name)
        if current is None and self._exists(self._keyed_path(name)):
            current = self._keyed_path(name)
        if current is None or not self._has_data(current):
            if schema is None:
                raise FileNotFoundError(name)
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.parquet(current)
        if schema is not None:
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df

    def upsert(
        self,
        name: str,
        batch: DataFrame,
        keys: Sequence[str],
        partition_by: Sequence[str],
        not_null: Sequence[str] = (),
        delete_keys: DataFrame | None = None,
        version: str | None = None,
    ) -> None:
        """Whole-row upsert of `batch` on `keys`; incoming NULLs overwrite.

        Keys listed in `delete_keys` (same partition columns plus keys) are
        removed. With `version`, a row never replaces one of its key that has
        a greater version, so older batches can be rerun in any order. Checks
        run before anything is written; rerunning the same batch leaves the
        table unchanged.
        """
        work = self.path(f"_batches/{name}-{uuid.uuid4().hex[:12]}")
        try:
            self._upsert(name, batch, list(keys), list(partition_by), not_null, delete_keys, version, work)
        finally:
            fs, p = self._fs_path(work)
            fs.delete(p, True)

    def _upsert(self, name, batch, keys, parts, not_null, delete_keys, version, work) -> None:
        path = self._keyed_path(name)
        first = not self._exists(path) or not self._has_data(path)
        if first and delete_keys is not None:
            batch = batch.join(delete_keys.select(*keys), keys, "left_anti")
        # The batch is written once, beside the tables: the checks then read its
        # keys only, and a table's first batch becomes the table.
        batch = self._stored(batch, f"{work}/given", parts if first else ())
        require_valid(batch, keys=keys, not_null=not_null, what=f"upsert into {name}")
        if delete_keys is None and batch.isEmpty():
            return
        if first:
            if self._exists(path):  # a table that lost all its rows
                batch.write.mode("overwrite").partitionBy(*parts).parquet(path)
            else:
                self._move(f"{work}/given", path)
            return
        existing = self.spark.read.parquet(path)
        if version is not None:
            months = F.broadcast(batch.select(*parts).distinct())  # one row per touched partition
            stored = existing.join(months, parts, "left_semi").select(*keys, F.col(version).alias("_stored"))
            batch = batch.join(stored, keys, "left").filter(f"_stored IS NULL OR _stored <= {version}").drop("_stored")
            batch = self._stored(batch, f"{work}/newer")
            if delete_keys is None and batch.isEmpty():
                return
        changed = batch.select(*parts, *[k for k in keys if k not in parts])
        if delete_keys is not None:
            changed = changed.unionByName(delete_keys.select(*changed.columns))
        touched = changed.select(*parts).distinct()
        # One row per touched partition value (a month or an airport): bounded
        # by the partitioning scheme, not by the rows, so it is broadcast, and
        # the semi-join prunes the scan to those partitions.
        old = existing.join(F.broadcast(touched), parts, "left_semi")
        kept = old.join(changed.select(*keys).distinct(), keys, "left_anti")
        merged = kept.unionByName(batch.select(*existing.columns))
        # Partitions can only become empty by deletions. They are found before the
        # write, which reads the old files: Spark replaces them once all tasks are done.
        gone = [] if delete_keys is None else touched.join(merged.select(*parts).distinct(), parts, "left_anti").collect()
        (
            merged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(path)
        )
        for row in gone:
            self._drop_partition(path, parts, row)

    def _stored(self, rows: DataFrame, path: str, parts: Sequence[str] = ()) -> DataFrame:
        """`rows` written once as Parquet in the new folder `path`, and read from there."""
        rows.write.partitionBy(*parts).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _move(self, source: str, target: str) -> None:
        fs, p = self._fs_path(target)
        fs.mkdirs(p.getParent())
        if not fs.rename(self._fs_path(source)[1], p):
            raise OSError(f"could not publish {target}")

    def _drop_partition(self, path: str, parts: Sequence[str], row) -> None:
        sub = "/".join(f"{p}={row[p]}" for p in parts)
        fs, p = self._fs_path(f"{path}/{sub}")
        if fs.exists(p):
            fs.delete(p, True)

    # -- tables of whole partitions --------------------------------------------
    def replace_partitions(self, name: str, rows: DataFrame, partition_by: Sequence[str]) -> None:
        """Write `rows` in place of the partitions they belong to; others stay."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*partition_by).parquet(self._keyed_path(name))

    def read_partitions(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of a partitioned table under its declared schema, partition columns included."""
        if not self._exists(self._keyed_path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._keyed_path(name))

    def drop_partition(self, name: str, values: Mapping[str, object]) -> None:
        """Remove one partition of a table that this warehouse wrote."""
        self._drop_partition(self._keyed_path(name), list(values), values)

    # -- small bookkeeping tables --------------------------------------------
    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(name))

    def read_appended(self, name: str, schema: T.StructType) -> DataFrame:
        if not self._exists(self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))
