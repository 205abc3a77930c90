"""Silver layer: decoded, dated and filtered tables.

The arrivals build decodes six code columns against the lookups with a
fold of broadcast hash joins: the lookups are bounded by the description
file, so the fact table streams through all six joins in one stage
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.dates import epoch_days_to_date
from layerkit.functions.text import first_token, last_token
from layerkit.operators.broadcast import row_counts
from layerkit.operators.joins import DecodeSpec, decode_all
from layerkit.plans import landing as raw
from layerkit.plans.concurrency import run_concurrently
from layerkit.plans.bronze import (
    bronze_airports_load,
    bronze_arrivals,
    bronze_demographics_load,
    bronze_temperatures,
    lookup_table,
)
from layerkit.session import use_utc
from layerkit.sources.labels import LOOKUP_TABLES, lookup_entries
from layerkit.sources.tables import TableStore

LAYER = "silver"

#: The six decoded columns, in decoding order.  Citizenship, residence,
#: mode and visa are numeric facts; port and address compare as text.
ARRIVAL_DECODES = (
    DecodeSpec("i94cit", "i94cit_res", numeric=True),
    DecodeSpec("i94res", "i94cit_res", numeric=True),
    DecodeSpec("i94port", "i94port"),
    DecodeSpec("i94mode", "i94mode", numeric=True),
    DecodeSpec("i94addr", "i94addr"),
    DecodeSpec("i94visa", "i94visa", numeric=True),
)

#: Readings kept by the temperature build: strictly after this instant (UTC)...
TEMPERATURE_AFTER = "2010-01-01 00:00:00"
#: ...and in this country, compared exactly.
TEMPERATURE_COUNTRY = "United States"


def lookups_from_entries(entries: DataFrame) -> dict[str, DataFrame]:
    """The five lookups out of ``(lookup, code, value)`` entries."""
    return {name: lookup_table(entries, name) for name in LOOKUP_TABLES.values()}


def silver_arrivals(
    arrivals: DataFrame,
    lookups: Mapping[str, DataFrame],
    lookup_rows: Mapping[str, int] | None = None,
    how: str = "inner",
) -> DataFrame:
    """Decode the six codes, split the port label and date the day numbers.

    Output: the 28 arrival columns with ``arrdate`` and ``depdate`` turned
    into DATEs in place, then the six labels, ``application_city`` (port
    label before its first ``", "``) and ``application_state`` (after its
    last).  An unknown or NULL code drops the arrival (``how='left'``
    keeps it with NULL labels).
    """
    decoded = decode_all(arrivals, ARRIVAL_DECODES, lookups, how=how, lookup_rows=lookup_rows)
    return decoded.withColumns(
        {
            "application_city": first_token("i94port_value"),
            "application_state": last_token("i94port_value"),
            "arrdate": epoch_days_to_date("arrdate"),
            "depdate": epoch_days_to_date("depdate"),
        }
    )


def silver_arrivals_from_raw(
    spark: SparkSession, landing: str, how: str = "inner", table: str = raw.ARRIVALS
) -> DataFrame:
    """The silver arrivals computed straight from the landing inputs; ``table`` names the delivery of arrivals.

    The description files (some 30 KB) are read on every run and never cached:
    Spark would go on using cached labels after a file has changed.
    """
    entries = lookup_entries(raw.read_raw(spark, landing, raw.LABEL_FILES))
    return silver_arrivals(
        bronze_arrivals(raw.read_raw(spark, landing, table)),
        lookups_from_entries(entries),
        lookup_rows=row_counts(entries, "lookup"),
        how=how,
    )


def silver_temperatures(
    temperatures: DataFrame, after: str = TEMPERATURE_AFTER, country: str = TEMPERATURE_COUNTRY
) -> DataFrame:
    """Readings strictly after ``after``, in ``country``, with a temperature.

    Only NULL temperatures are removed; NaN readings are kept.  The three
    predicates reach the Parquet scan as pushed filters.
    """
    return temperatures.where(
        (F.col("dt") > F.to_timestamp(F.lit(after)))
        & (F.col("country") == F.lit(country))
        & F.col("averagetemperature").isNotNull()
    )


def stored_entries(store: TableStore) -> DataFrame:
    """The stored lookups as ``(lookup, code, value)`` entries."""
    tables = [store.read("bronze", name).select(F.lit(name).alias("lookup"), "code", "value") for name in LOOKUP_TABLES.values()]
    return reduce(DataFrame.unionByName, tables)


def write_silver_arrivals(store: TableStore, entries: DataFrame | None = None) -> DataFrame:
    """Decode the stored bronze arrivals and write them to silver; labels come from ``entries`` or the stored lookups."""
    entries = stored_entries(store) if entries is None else entries
    lookups, rows = lookups_from_entries(entries), row_counts(entries, "lookup")
    decoded = silver_arrivals(store.read("bronze", "i94_immigration"), lookups, lookup_rows=rows)
    return store.overwrite(decoded, LAYER, "i94_immigration")


def write_silver(store: TableStore) -> None:
    """Build and write the four silver tables from the stored bronze tables, side by side."""
    run_concurrently(
        [
            lambda: write_silver_arrivals(store),
            lambda: store.overwrite(store.read("bronze", "airport_codes"), LAYER, "airport_codes"),
            lambda: store.overwrite(store.read("bronze", "us_city_demographic"), LAYER, "us_city_demographic"),
            lambda: store.overwrite(
                silver_temperatures(store.read("bronze", "world_temperature")), LAYER, "world_temperature"
            ),
        ]
    )


# -- jobs ---------------------------------------------------------------------


def silver_arrivals_build(spark: SparkSession, landing: str) -> DataFrame:
    """Replace silver ``i94_immigration`` with the decoded arrivals."""
    use_utc(spark)
    store = TableStore.for_session(spark)
    return store.overwrite(silver_arrivals_from_raw(spark, landing), LAYER, "i94_immigration")


def silver_temperatures_build(spark: SparkSession, landing: str) -> DataFrame:
    """Replace silver ``world_temperature`` with the filtered readings."""
    use_utc(spark)
    store = TableStore.for_session(spark)
    temps = bronze_temperatures(raw.read_raw(spark, landing, raw.CITY_TEMPERATURES))
    return store.overwrite(silver_temperatures(temps), LAYER, "world_temperature")


def silver_demographics_promote(spark: SparkSession, landing: str) -> DataFrame:
    """Promote bronze ``us_city_demographic`` to silver unchanged."""
    store = TableStore.for_session(spark)
    return store.overwrite(bronze_demographics_load(spark, landing), LAYER, "us_city_demographic")


def silver_airports_promote(spark: SparkSession, landing: str) -> DataFrame:
    """Promote bronze ``airport_codes`` to silver unchanged."""
    store = TableStore.for_session(spark)
    return store.overwrite(bronze_airports_load(spark, landing), LAYER, "airport_codes")


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "silver_arrivals_build",
    "silver_temperatures_build",
    "silver_demographics_promote",
    "silver_airports_promote",
)
