"""Load files whose columns drift from delivery to delivery."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from layerkit.sources.tables import TableStore

FILE_DRIFT = "file string, additional array<string>, missing array<string>, retyped array<string>"


def load_drifting_files(
    spark: SparkSession, files: Sequence[str], schema: StructType, store: TableStore, table: str
) -> tuple[DataFrame, DataFrame]:
    """Load Parquet files whose columns differ into bronze ``table``; returns it and a report with one row per file.

    Columns match by name, ignoring case and order, and take the type of
    ``schema``; a value that does not fit it fails the load.  An additional column
    is reported but not stored, a missing one is NULL.  Files that agree in their
    columns are read together, so the plan grows with the kinds of files and not
    with their number.
    """
    wanted, kinds, report = {f.name.lower(): f.dataType for f in schema}, {}, []
    for file in files:
        found = spark.read.parquet(file).schema  # from the footer; no rows are read
        kinds.setdefault(found.json(), []).append(file)
        types = {f.name.lower(): f.dataType for f in found}
        additional = [f.name for f in found if f.name.lower() not in wanted]
        missing = [f.name for f in schema if f.name.lower() not in types]
        retyped = [f.name for f in schema if types.get(f.name.lower(), f.dataType) != f.dataType]
        report.append((file, additional, missing, retyped))
    rows = spark.createDataFrame([], schema)
    for kind, same in kinds.items():
        found = StructType.fromJson(json.loads(kind))
        names = {f.name.lower(): F.col(f"`{f.name}`") for f in found}
        columns = [names.get(f.name.lower(), F.lit(None)).cast(f.dataType).alias(f.name) for f in schema]
        rows = rows.union(spark.read.schema(found).parquet(*same).select(*columns))
    return store.overwrite(rows, "bronze", table), spark.createDataFrame(report, FILE_DRIFT)
