"""Weather-station analyses over the monthly city temperatures.

A station is ``(City, Country, Latitude, Longitude)``.  Per-station and
per-calendar-month statistics are aggregated first (partial aggregation
keeps hot stations cheap) and joined back to the readings, instead of a
window that would have to hold a whole station in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import fold_case
from layerkit.operators.asof import latest_reading
from layerkit.operators.broadcast import bounded_broadcast
from layerkit.operators.nearby import nearest_sites
from layerkit.plans import landing as raw
from layerkit.plans.bronze import bronze_temperatures
from layerkit.plans.gold import gold_arrivals_build, gold_from_raw
from layerkit.plans.silver import TEMPERATURE_COUNTRY, silver_temperatures
from layerkit.session import use_utc
from layerkit.sources.tables import TableStore

STATION = ("City", "Country", "Latitude", "Longitude")


def _temperatures(spark: SparkSession, landing: str) -> DataFrame:
    use_utc(spark)
    return raw.read_raw(spark, landing, raw.CITY_TEMPERATURES)


def _valid(c: str = "AverageTemperature") -> F.Column:
    return F.col(c).isNotNull() & ~F.isnan(c)


def weather_city_ambiguity(spark: SparkSession, landing: str) -> DataFrame:
    """City names (lower-cased) shared by several stations, with their countries."""
    stations = _temperatures(spark, landing).select(*STATION).distinct()
    return (
        stations.groupBy(fold_case("City").alias("city_key"))
        .agg(F.count(F.lit(1)).alias("stations"), F.count_distinct("Country").alias("countries"))
        .where(F.col("stations") >= 2)
    )


def us_station_coverage(spark: SparkSession, landing: str) -> DataFrame:
    """Span and completeness of each United States station."""
    return (
        _temperatures(spark, landing)
        .where(F.col("Country") == "United States")
        .groupBy("City", "Latitude", "Longitude")
        .agg(
            F.min("dt").alias("first_reading"),
            F.max("dt").alias("last_reading"),
            F.count_if(_valid()).alias("readings"),
            F.count_if(~_valid()).alias("missing"),
        )
    )


#: Smallest station-month group whose spread is trusted.
MIN_ANOMALY_READINGS = 10
#: Distance from the station-month mean, in standard deviations, that flags a reading.
ANOMALY_SIGMAS = 3.0


def temperature_anomalies(spark: SparkSession, landing: str) -> DataFrame:
    """Readings more than three population standard deviations from their station-month mean."""
    readings = _temperatures(spark, landing).where(_valid()).withColumn("__month", F.month("dt"))
    stats = (
        readings.groupBy(*STATION, "__month")
        .agg(
            F.count(F.lit(1)).alias("__n"),
            F.avg("AverageTemperature").alias("__mean"),
            F.stddev_pop("AverageTemperature").alias("__sd"),
        )
        .where((F.col("__n") >= MIN_ANOMALY_READINGS) & (F.col("__sd") > 0))
    )
    joined = readings.join(stats, [*STATION, "__month"], "inner")
    z = (F.col("AverageTemperature") - F.col("__mean")) / F.col("__sd")
    return joined.where(F.abs(F.col("AverageTemperature") - F.col("__mean")) > ANOMALY_SIGMAS * F.col("__sd")).select(
        "dt", *STATION, "AverageTemperature", z.alias("zscore")
    )


#: Gaps are filled from this instant on.
GAP_FILL_SINCE = "1900-01-01 00:00:00"


def temperature_gap_fill(spark: SparkSession, landing: str) -> DataFrame:
    """Missing readings since 1900 filled with the station's mean for that calendar month."""
    temps = _temperatures(spark, landing).withColumn("__month", F.month("dt"))
    normals = temps.where(_valid()).groupBy(*STATION, "__month").agg(F.avg("AverageTemperature").alias("filled_temperature"))
    gaps = temps.where((F.col("dt") >= F.to_timestamp(F.lit(GAP_FILL_SINCE))) & ~_valid())
    return gaps.join(normals, [*STATION, "__month"], "left").select("dt", *STATION, "filled_temperature")


def arrivals_with_climate_normals(spark: SparkSession, landing: str) -> DataFrame:
    """Gold rows with the city's mean silver temperature for the calendar month of arrival.

    Readings are first reduced to one mean per (city, calendar month) - a
    table bounded by cities times twelve - and then joined to gold.
    """
    temps = silver_temperatures(bronze_temperatures(_temperatures(spark, landing))).where(
        ~F.isnan("averagetemperature")
    )
    normals = temps.groupBy(fold_case("city").alias("__city"), F.month("dt").alias("__month")).agg(
        F.avg("averagetemperature").alias("city_normal_temperature"), F.count(F.lit(1)).alias("readings")
    )
    gold = gold_from_raw(spark, landing)
    cond = (fold_case(gold["application_city"]) == normals["__city"]) & (
        F.month(gold["arrival_date"]) == normals["__month"]
    )
    return gold.join(normals, cond, "left").select(
        *gold.columns, "city_normal_temperature", F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings")
    )


def historic_timestamp_roundtrip(spark: SparkSession, landing: str) -> DataFrame:
    """Write the temperatures to a new table and read them back; 1743 instants stay exact.

    The table store writes 64-bit microsecond timestamps without Julian
    calendar rebasing, so pre-Gregorian-reform instants keep their day.
    """
    store = TableStore.for_session(spark)
    return store.overwrite(_temperatures(spark, landing), "scratch", "temperature_roundtrip")


def with_latest_temperature(gold: DataFrame, readings: DataFrame) -> DataFrame:
    """Gold rows with the latest reading, up to the arrival day, of each station in the city.

    Readings carry no state, so every station of that city name serves the row.
    A missing or NaN reading is passed over for the one before it; rows of cities
    without any earlier reading are dropped.  ``gold`` is read twice: store it first.
    """
    station = ["station_city", "latitude", "longitude"]
    valid = readings.where((F.col("Country") == TEMPERATURE_COUNTRY) & _valid()).select(
        F.col("City").alias("station_city"), F.col("Latitude").alias("latitude"), F.col("Longitude").alias("longitude"),
        F.to_date("dt").alias("reading_date"), F.col("AverageTemperature").alias("city_average_temperature"),
    )
    stations = valid.select(*station, fold_case("station_city").alias("__city")).distinct()
    days = gold.select(fold_case("application_city").alias("__city"), "arrival_date").distinct()
    moments = days.join(stations, "__city").select(*station, "arrival_date")
    latest = latest_reading(moments, valid, station, "arrival_date", "reading_date", ["city_average_temperature"])
    latest = latest.withColumnRenamed("arrival_date", "__day")
    served = (fold_case(gold["application_city"]) == fold_case(latest["station_city"])) & (gold["arrival_date"] == latest["__day"])
    return gold.join(bounded_broadcast(latest), served).drop("__day")


def gold_latest_temperature(spark: SparkSession, landing: str) -> DataFrame:
    """Gold rows with their city's latest temperature up to the arrival day.

    Readings exist only for the first of a month, so the exact match of
    :func:`layerkit.plans.gold.gold_arrivals_weather` leaves most days without one.
    """
    gold = gold_arrivals_build(spark, landing)
    return with_latest_temperature(gold, raw.read_raw(spark, landing, raw.RECENT_TEMPERATURES))


def _degrees(position: str, positive: str, negative: str, most: int) -> F.Column:
    """``42.59N`` as 42.59 and ``71.05W`` as -71.05; NULL if it is no position."""
    value = F.regexp_extract(position, rf"^\s*(\d+(?:\.\d+)?)\s*[{positive}{negative}]\s*$", 1).try_cast("double")
    signed = F.when(F.endswith(F.trim(position), F.lit(negative)), -value).otherwise(value)
    return F.when(value <= most, signed)


def airport_temperatures(airports: DataFrame, readings: DataFrame, store: TableStore) -> DataFrame:
    """For each airport and month with readings: the temperature at the nearest station that has one.

    Airports and stations without a valid position are left out.  ``store`` takes
    the intermediate rounds of the search.
    """
    parts = F.split("coordinates", ",")
    places = airports.select("ident", parts[1].try_cast("double").alias("lat"), parts[0].try_cast("double").alias("lon"))
    places = places.where((F.size(parts) == 2) & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
    sites = readings.where(_valid()).select(
        "dt", _degrees("Latitude", "N", "S", 90).alias("lat"), _degrees("Longitude", "E", "W", 180).alias("lon"), *STATION, "AverageTemperature"
    ).where("lat is not null and lon is not null")
    nearest = nearest_sites(
        places, sites, ["ident"], STATION, "dt", ["AverageTemperature"],
        lambda df, step: store.overwrite(df, "scratch", f"airport_temperatures_{step}"),
    )
    return nearest.select(
        "ident", "dt", F.col("City").alias("station_city"), F.col("Country").alias("station_country"),
        "distance_km", F.col("AverageTemperature").alias("average_temperature"),
    )


def airport_monthly_temperatures(spark: SparkSession, landing: str) -> DataFrame:
    """Monthly temperature of every airport, from the nearest weather station that reported."""
    use_utc(spark)
    airports, readings = (raw.read_raw(spark, landing, name) for name in (raw.AIRPORT_CODES, raw.RECENT_TEMPERATURES))
    return airport_temperatures(airports, readings, TableStore.for_session(spark))


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "weather_city_ambiguity",
    "us_station_coverage",
    "temperature_anomalies",
    "temperature_gap_fill",
    "arrivals_with_climate_normals",
    "historic_timestamp_roundtrip",
    "gold_latest_temperature",
    "airport_monthly_temperatures",
)
