"""Raw landing inputs of the arrivals refresh.

The landing folder holds one Parquet table per input: ``arrivals`` (the
admission records), ``label_files`` (one row per code-label description
file: ``path``, ``content``), ``city_demographics``, ``city_temperatures``
and ``airport_codes``.  A landing zone that holds the files as they are
delivered is read with :func:`read_delivered` instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from layerkit.plans import schemas
from layerkit.sources.files import csv_scan_delimited, csv_scan_inferred, parquet_scan, text_scan

ARRIVALS = "arrivals"
LABEL_FILES = "label_files"
CITY_DEMOGRAPHICS = "city_demographics"
CITY_TEMPERATURES = "city_temperatures"
AIRPORT_CODES = "airport_codes"

#: The final delivery of a year, in which every admission record appears once.
YEAR_END_ARRIVALS = "year_end_arrivals"
#: Temperatures since the series in ``city_temperatures`` end.
RECENT_TEMPERATURES = "recent_temperatures"

#: Reads one raw input: (spark, landing folder, name of the input) -> its rows.
Reader = Callable[[SparkSession, str, str], DataFrame]

RAW_TABLES = (ARRIVALS, LABEL_FILES, CITY_DEMOGRAPHICS, CITY_TEMPERATURES, AIRPORT_CODES)


def raw_path(landing: str, name: str) -> str:
    return f"{landing.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """One raw landing table."""
    return parquet_scan(spark, raw_path(landing, name))


#: Text that no CSV field holds: NULL is a bare empty field, ``""`` is empty text.
_NO_NULL_TEXT = {"nullValue": "\0"}


def read_delivered(spark: SparkSession, landing: str, name: str) -> DataFrame:
    """One raw input from the folder of its own name, in the form in which it is delivered.

    Arrivals come as Parquet, label files as plain text, demographics as
    CSV with ``;`` and airports and temperatures as CSV with ``,``.
    """
    path = f"{landing.rstrip('/')}/{name}"
    if name == ARRIVALS:
        return parquet_scan(spark, path)
    if name == LABEL_FILES:
        return text_scan(spark, path)
    if name == CITY_DEMOGRAPHICS:
        return csv_scan_delimited(spark, path, schema=schemas.DEMOGRAPHICS, **_NO_NULL_TEXT)
    schema = {AIRPORT_CODES: schemas.AIRPORTS, CITY_TEMPERATURES: schemas.TEMPERATURES_RAW}[name]
    return csv_scan_inferred(spark, path, schema=schema, **_NO_NULL_TEXT)
