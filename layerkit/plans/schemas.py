"""Declared schemas of the landing inputs and the bronze, silver and gold tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING, DOUBLE, INT, BIGINT = StringType(), DoubleType(), IntegerType(), LongType()
DATE, TIMESTAMP, BOOLEAN = DateType(), TimestampType(), BooleanType()


def _fields(columns: list[tuple[str, DataType]]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in columns])


ARRIVALS = _fields(
    [
        ("cicid", DOUBLE),
        ("i94yr", DOUBLE),
        ("i94mon", DOUBLE),
        ("i94cit", DOUBLE),
        ("i94res", DOUBLE),
        ("i94port", STRING),
        ("arrdate", DOUBLE),
        ("i94mode", DOUBLE),
        ("i94addr", STRING),
        ("depdate", DOUBLE),
        ("i94bir", DOUBLE),
        ("i94visa", DOUBLE),
        ("count", DOUBLE),
        ("dtadfile", STRING),
        ("visapost", STRING),
        ("occup", STRING),
        ("entdepa", STRING),
        ("entdepd", STRING),
        ("entdepu", STRING),
        ("matflag", STRING),
        ("biryear", DOUBLE),
        ("dtaddto", STRING),
        ("gender", STRING),
        ("insnum", STRING),
        ("airline", STRING),
        ("admnum", DOUBLE),
        ("fltno", STRING),
        ("visatype", STRING),
    ]
)

LOOKUP = _fields(
    [
        ("code", STRING),
        ("value", STRING),
    ]
)

DEMOGRAPHICS = _fields(
    [
        ("city", STRING),
        ("state", STRING),
        ("median_age", DOUBLE),
        ("male_population", INT),
        ("female_population", INT),
        ("total_population", INT),
        ("number_of_veterans", INT),
        ("foreign_born", INT),
        ("average_household_size", DOUBLE),
        ("state_code", STRING),
        ("race", STRING),
        ("count", INT),
    ]
)

TEMPERATURES_RAW = _fields(
    [
        ("dt", TIMESTAMP),
        ("AverageTemperature", DOUBLE),
        ("AverageTemperatureUncertainty", DOUBLE),
        ("City", STRING),
        ("Country", STRING),
        ("Latitude", STRING),
        ("Longitude", STRING),
    ]
)

TEMPERATURES = _fields(
    [
        ("dt", TIMESTAMP),
        ("averagetemperature", DOUBLE),
        ("averagetemperatureuncertainty", DOUBLE),
        ("city", STRING),
        ("country", STRING),
        ("latitude", STRING),
        ("longitude", STRING),
    ]
)

AIRPORTS = _fields(
    [
        ("ident", STRING),
        ("type", STRING),
        ("name", STRING),
        ("elevation_ft", INT),
        ("continent", STRING),
        ("iso_country", STRING),
        ("iso_region", STRING),
        ("municipality", STRING),
        ("gps_code", STRING),
        ("iata_code", STRING),
        ("local_code", STRING),
        ("coordinates", STRING),
    ]
)

#: Columns that a version history adds to those of the arrivals.
VERSION_COLUMNS = _fields([("version", INT), ("replaced_on", STRING), ("is_current", BOOLEAN)])

GOLD_KEYS = (
    "origin_country",
    "resident_country",
    "application_state",
    "application_city",
    "arrival_date",
    "i94mode_value",
    "i94visa_value",
)

GOLD = _fields(
    [
        ("origin_country", STRING),
        ("resident_country", STRING),
        ("application_state", STRING),
        ("application_city", STRING),
        ("arrival_date", DATE),
        ("i94mode_value", STRING),
        ("i94visa_value", STRING),
        ("count", BIGINT),
        ("total_city_population", INT),
    ]
)
