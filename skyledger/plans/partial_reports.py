"""Flight reports that lack some of the declared columns."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import configure
from ..sources import csv_files
from ..sources.declared import DeclaredTable
from ..sources.inbox import arrival
from ..sources.warehouse import Warehouse
from . import flights, jobs


def land_reports(spark: SparkSession, folder: str, location: str) -> DataFrame:
    """Land all report files under `folder` in a new table at `location`, whose declaration fills omitted columns.

    Files are read together with others of the same columns, always under the
    declared types.
    """
    table = DeclaredTable(configure(spark), location, schemas.LANDED_FLIGHTS, schemas.FLIGHT_DEFAULTS)
    layouts = defaultdict(list)
    for path, columns in csv_files.header_columns(spark, folder).items():
        layouts[tuple(columns)].append(path)
    for columns, paths in layouts.items():
        unknown = set(columns) - set(schemas.FLIGHT_REPORT.fieldNames())
        if unknown:
            raise ValueError(f"undeclared columns {sorted(unknown)} in {paths[0]}")
        rows = csv_files.read_csv(spark, paths, T.StructType([schemas.FLIGHT_REPORT[c] for c in columns]))
        table.insert(rows.select(*columns, arrival(F.col("_metadata.file_path")).alias("processed_dttm")))
    return table.read()


def stage_reports(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Land the report files under `folder` and stage their loads in the warehouse at `root`."""
    wh = Warehouse(spark, root)
    landed = land_reports(spark, folder, wh.path("landed_reports"))
    jobs._upsert_staging(wh, flights.stage(flights.accepted_rows(landed)))
    return wh.read(jobs.STG_FLIGHTS, schemas.STAGED_FLIGHTS)
