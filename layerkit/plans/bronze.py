"""Bronze layer: landing inputs stored as tables, values unchanged.

Two tables get normalised column names; the code-label description files
become five lookup tables of ``(code, value)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.names import normalize_column_names
from layerkit.plans import landing as raw
from layerkit.plans.concurrency import run_concurrently
from layerkit.session import use_utc
from layerkit.sources.labels import LOOKUP_TABLES, lookup_entries
from layerkit.sources.tables import TableStore

LAYER = "bronze"

def bronze_airports(airports: DataFrame) -> DataFrame:
    return airports


def bronze_cities(cities: DataFrame) -> DataFrame:
    return normalize_column_names(cities)


def bronze_temperatures(temperatures: DataFrame) -> DataFrame:
    return normalize_column_names(temperatures)


def bronze_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals


def lookup_table(entries: DataFrame, name: str) -> DataFrame:
    """One lookup ``(code, value)`` out of the ``(lookup, code, value)`` entries."""
    return entries.where(F.col("lookup") == name).select("code", "value")


def write_lookups(store: TableStore, label_files: DataFrame) -> DataFrame:
    """Parse the description files once and write the five lookup tables.

    Returns the written entries as ``(lookup, code, value)``.
    """
    entries = lookup_entries(label_files).cache()
    try:
        written = [
            store.overwrite(lookup_table(entries, name), LAYER, name).select(
                F.lit(name).alias("lookup"), "code", "value"
            )
            for name in LOOKUP_TABLES.values()
        ]
    finally:
        entries.unpersist()
    out = written[0]
    for df in written[1:]:
        out = out.unionByName(df)
    return out


def write_bronze(spark: SparkSession, landing: str, store: TableStore, read: raw.Reader = raw.read_raw) -> None:
    """Write all nine bronze tables from the inputs that ``read`` finds; independent writes run side by side."""
    run_concurrently(
        [
            lambda: store.overwrite(
                bronze_arrivals(read(spark, landing, raw.ARRIVALS)), LAYER, "i94_immigration"
            ),
            lambda: store.overwrite(
                bronze_airports(read(spark, landing, raw.AIRPORT_CODES)), LAYER, "airport_codes"
            ),
            lambda: store.overwrite(
                bronze_cities(read(spark, landing, raw.CITY_DEMOGRAPHICS)), LAYER, "us_city_demographic"
            ),
            lambda: store.overwrite(
                bronze_temperatures(read(spark, landing, raw.CITY_TEMPERATURES)), LAYER, "world_temperature"
            ),
            lambda: write_lookups(store, read(spark, landing, raw.LABEL_FILES)),
        ]
    )


# -- jobs: (spark, landing folder) -> the table as written -------------------


def bronze_arrivals_load(spark: SparkSession, landing: str) -> DataFrame:
    """Replace bronze ``i94_immigration`` with the raw arrivals, unchanged."""
    store = TableStore.for_session(spark)
    return store.overwrite(bronze_arrivals(raw.read_raw(spark, landing, raw.ARRIVALS)), LAYER, "i94_immigration")


def bronze_lookups_load(spark: SparkSession, landing: str) -> DataFrame:
    """Replace the five bronze lookups parsed from the description files."""
    store = TableStore.for_session(spark)
    return write_lookups(store, raw.read_raw(spark, landing, raw.LABEL_FILES))


def bronze_demographics_load(spark: SparkSession, landing: str) -> DataFrame:
    """Replace bronze ``us_city_demographic`` with normalised column names."""
    store = TableStore.for_session(spark)
    return store.overwrite(
        bronze_cities(raw.read_raw(spark, landing, raw.CITY_DEMOGRAPHICS)), LAYER, "us_city_demographic"
    )


def bronze_temperatures_load(spark: SparkSession, landing: str) -> DataFrame:
    """Replace bronze ``world_temperature``; pre-1900 instants stay exact."""
    use_utc(spark)
    store = TableStore.for_session(spark)
    return store.overwrite(
        bronze_temperatures(raw.read_raw(spark, landing, raw.CITY_TEMPERATURES)), LAYER, "world_temperature"
    )


def bronze_airports_load(spark: SparkSession, landing: str) -> DataFrame:
    """Replace bronze ``airport_codes`` with the raw table, unchanged."""
    store = TableStore.for_session(spark)
    return store.overwrite(bronze_airports(raw.read_raw(spark, landing, raw.AIRPORT_CODES)), LAYER, "airport_codes")


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "bronze_arrivals_load",
    "bronze_lookups_load",
    "bronze_demographics_load",
    "bronze_temperatures_load",
    "bronze_airports_load",
)
