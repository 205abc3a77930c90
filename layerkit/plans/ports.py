"""Ports, lookups and airports: how the code systems relate.

Port codes of the arrivals are not airport IATA codes; these reports show
where they clash and link ports to airports by city and state instead.
The port lookup is bounded by its description file and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.functions.text import first_token, fold_case, last_token
from layerkit.operators.broadcast import bounded_broadcast
from layerkit.plans import landing as raw
from layerkit.plans.bronze import lookup_table
from layerkit.plans.silver import silver_arrivals_from_raw
from layerkit.session import use_utc
from layerkit.sources.labels import DEFAULT_MARKERS, label_entries, lookup_entries


def _entries(spark: SparkSession, landing: str) -> DataFrame:
    return lookup_entries(raw.read_raw(spark, landing, raw.LABEL_FILES))


def label_blocks_extract(spark: SparkSession, landing: str, markers: Sequence[str] = DEFAULT_MARKERS) -> DataFrame:
    """``(marker, code, value)`` for every entry of the marked blocks of every label file."""
    return label_entries(raw.read_raw(spark, landing, raw.LABEL_FILES), markers)


def lookup_label_collisions(spark: SparkSession, landing: str) -> DataFrame:
    """Labels shared by several codes of one lookup; they merge in the gold counts."""
    return (
        _entries(spark, landing)
        .groupBy("lookup", "value")
        .agg(F.count_distinct("code").alias("codes"))
        .where(F.col("codes") >= 2)
    )


def port_entries(spark: SparkSession, landing: str) -> DataFrame:
    """The port lookup with each label split into city and state."""
    ports = lookup_table(_entries(spark, landing), "i94port")
    return ports.select(
        "code",
        "value",
        first_token("value").alias("application_city"),
        last_token("value").alias("application_state"),
    )


def port_label_split(spark: SparkSession, landing: str) -> DataFrame:
    """Each port label split into the city before its first ", " and the state after its last."""
    return port_entries(spark, landing)


def port_iata_clash(spark: SparkSession, landing: str) -> DataFrame:
    """Port codes that are also some airport's IATA code (case-sensitive)."""
    ports = lookup_table(_entries(spark, landing), "i94port")
    airports = raw.read_raw(spark, landing, raw.AIRPORT_CODES).where(F.col("iata_code").isNotNull())
    joined = airports.join(bounded_broadcast(ports), airports["iata_code"] == ports["code"], "inner")
    return joined.select(
        F.col("code").alias("port_code"),
        F.col("value").alias("port_label"),
        "ident",
        F.col("name").alias("airport_name"),
        "iso_country",
        "municipality",
    )


def port_airport_candidates(spark: SparkSession, landing: str) -> DataFrame:
    """US airports in the port's city (case-insensitive) and state (``US-<state>``)."""
    ports = port_entries(spark, landing).select(
        F.col("code").alias("port_code"),
        "application_city",
        "application_state",
        fold_case("application_city").alias("__city"),
        F.concat(F.lit("US-"), F.col("application_state")).alias("__region"),
    )
    airports = raw.read_raw(spark, landing, raw.AIRPORT_CODES).where(F.col("iso_country") == "US")
    cond = (fold_case(airports["municipality"]) == ports["__city"]) & (airports["iso_region"] == ports["__region"])
    return airports.join(bounded_broadcast(ports), cond, "inner").select(
        "port_code", "application_city", "application_state", "ident", "type", "iata_code"
    )


#: Code looked up by default: a port code that is also a foreign airport's IATA code.
DEFAULT_IATA_CODE = "LOS"


#: The lookup as SQL text; ``:code`` is bound as a parameter, never spliced into the text.
AIRPORT_BY_IATA_SQL = "SELECT * FROM {airports} WHERE iata_code = :code"


def airport_by_iata(spark: SparkSession, landing: str, code: str = DEFAULT_IATA_CODE) -> DataFrame:
    """Airports whose IATA code equals ``code`` exactly (case-sensitive, untrimmed).

    Written as a SQL filter with a bound parameter; Catalyst pushes the
    equality into the Parquet scan like any DataFrame filter.
    """
    airports = raw.read_raw(spark, landing, raw.AIRPORT_CODES)
    return spark.sql(AIRPORT_BY_IATA_SQL, args={"code": code}, airports=airports)



def _words(text: Column | str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def match_port_cities(labels: DataFrame, cities: DataFrame) -> DataFrame:
    """``labels`` (i94port_value and more) with the demographic city each one means: ``city_key``, ``state_key``.

    A city fits when the label begins with all its words and its state code is
    among the others.  A label without a comma that names no state at all also
    fits a city whose words occur in one state only.  The city with most words
    wins; a label that still fits several, or none, gives no row.  Every
    beginning of a label is looked up by equality, so no label meets all cities.
    """
    city = F.array_join(_words("city"), " ")
    known = cities.select(city.alias("city_key"), F.lower(F.trim("state_code")).alias("state_key")).where("city_key != ''").distinct()
    states = known.groupBy("city_key").agg(F.collect_set("state_key").alias("city_states"))
    codes = F.array(*[F.lit(r[0]) for r in known.select("state_key").distinct().collect()]).cast("array<string>")
    n = F.size("words")
    starts = (
        labels.withColumn("words", _words("i94port_value")).where(n > 0)
        .withColumn("n_words", F.explode(F.sequence(F.lit(1), n)))
        .withColumn("city_key", F.array_join(F.slice("words", F.lit(1), F.col("n_words")), " "))
        .withColumn("others", F.slice("words", F.col("n_words") + 1, n))
        .join(bounded_broadcast(states), "city_key")
    )
    named = F.array_intersect("city_states", "others")
    only = ~F.contains("i94port_value", F.lit(",")) & ~F.arrays_overlap("others", codes) & (F.size("city_states") == 1)
    fits = starts.withColumn("fits", F.when(F.size(named) > 0, named).when(only, F.col("city_states"))).where("fits is not null")
    best = fits.groupBy("i94port_value").agg(F.max_by(F.struct("city_key", "fits"), "n_words").alias("best"))
    sole = best.where(F.size("best.fits") == 1).select("i94port_value", "best.city_key", F.col("best.fits")[0].alias("state_key"))
    return labels.join(sole, "i94port_value").select("i94port_value", "city_key", "state_key", *[c for c in labels.columns if c != "i94port_value"])


def port_city_recovery(spark: SparkSession, landing: str) -> DataFrame:
    """Demographic city of the port labels whose arrivals gold loses, with the arrivals to be won back."""
    use_utc(spark)
    cities = raw.read_raw(spark, landing, raw.CITY_DEMOGRAPHICS)
    counts = (
        silver_arrivals_from_raw(spark, landing)
        .groupBy("i94port_value", "application_city", "application_state").agg(F.count(F.lit(1)).alias("arrivals"))
    )
    keys = cities.select(fold_case("city").alias("__city"), fold_case("state_code").alias("__state")).distinct()
    found = (fold_case("application_city") == F.col("__city")) & (fold_case("application_state") == F.col("__state"))
    lost = counts.join(bounded_broadcast(keys), found, "left_anti").select("i94port_value", "arrivals")
    return match_port_cities(lost, cities)


def lookup_changes(old_texts: DataFrame, new_texts: DataFrame) -> DataFrame:
    """Codes added, removed or relabelled between two versions of the description files.

    Both sides are parsed like the bronze lookups and reduced to the sorted
    label set of each (lookup, code) - a code rarely has more than one
    label - then matched with a full outer join.  One row per changed code:
    ``lookup``, ``code``, ``change`` (``added``, ``removed`` or
    ``relabelled``), ``old_value`` and ``new_value`` (labels joined with
    `` | `` when a code has several).
    """

    def labels(texts: DataFrame, column: str) -> DataFrame:
        return (
            lookup_entries(texts)
            .groupBy("lookup", "code")
            .agg(F.concat_ws(" | ", F.array_sort(F.collect_set("value"))).alias(column))
        )

    joined = labels(old_texts, "old_value").join(labels(new_texts, "new_value"), ["lookup", "code"], "full_outer")
    change = (
        F.when(F.col("old_value").isNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("removed"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("relabelled"))
    )
    return joined.select("lookup", "code", change.alias("change"), "old_value", "new_value").where(
        F.col("change").isNotNull()
    )


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "port_city_recovery",
    "label_blocks_extract",
    "lookup_label_collisions",
    "port_label_split",
    "port_iata_clash",
    "port_airport_candidates",
    "airport_by_iata",
)
