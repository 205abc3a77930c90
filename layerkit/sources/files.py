"""Readers for landing files.

All readers keep values verbatim: nothing is trimmed, an empty field is
NULL and ``"..."`` quoting follows RFC 4180 (a quote inside a quoted field
is doubled).  Pass ``schema`` in production to skip the extra pass that
type inference costs on large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERBATIM = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "",
    "mode": "FAILFAST",
}


def csv_scan_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV file keeping every column as text."""
    return spark.read.options(**_VERBATIM).option("inferSchema", False).csv(path)


def csv_scan_inferred(
    spark: SparkSession,
    path: str,
    sep: str = ",",
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read a headed CSV file, inferring column types from the values.

    ``preferDate`` is off so ISO instants such as ``1743-11-01T00:00:00Z``
    stay TIMESTAMP instead of collapsing to DATE; ``NaN`` reads as a
    floating NaN.  With ``schema`` the names still come from the header
    (``enforceSchema`` off), so a reordered file cannot bind columns by
    position.  Further ``options`` go to Spark's CSV reader.
    """
    reader = spark.read.options(**_VERBATIM).option("sep", sep).option("nanValue", "NaN").options(**options)
    if schema is not None:
        return reader.schema(schema).option("enforceSchema", False).csv(path)
    return reader.option("inferSchema", True).option("preferDate", False).csv(path)


def csv_scan_delimited(
    spark: SparkSession, path: str, sep: str = ";", schema: StructType | None = None, **options
) -> DataFrame:
    """:func:`csv_scan_inferred` with a custom delimiter, ``;`` by default."""
    return csv_scan_inferred(spark, path, sep=sep, schema=schema, **options)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with its embedded schema."""
    return spark.read.parquet(path)


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per file: ``path`` and whole ``content``.

    Line ends are kept as they are in the file, so CRLF survives; the
    label parser splits at CRLF, CR or LF.  Each file is one row, so one
    file must fit in a task; work spreads across files.
    """
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
