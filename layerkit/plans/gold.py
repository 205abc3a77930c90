"""Gold layer: daily arrival counts per place and kind of traveller.

Plan shape of the build: the silver scan is pruned to seven columns, a
partial hash aggregate collapses rows inside each task (so a port holding
a tenth of all arrivals costs no more shuffle than any other), one
shuffle on the seven keys finishes the count, and the small distinct
city dimension joins by broadcast.  Counting before joining keeps the
join input at group size, not row size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.joins import enrich_ignore_case
from layerkit.plans import landing as raw
from layerkit.plans.bronze import bronze_cities, bronze_temperatures
from layerkit.plans.schemas import GOLD_KEYS
from layerkit.plans.silver import silver_arrivals_from_raw, silver_temperatures
from layerkit.session import use_utc
from layerkit.sources.tables import TableStore

LAYER = "gold"
TABLE = "grouped_immigration_data"

#: Descriptions stored with the gold columns.
COLUMN_DESCRIPTIONS = {
    "origin_country": "Country of citizenship of the travellers, as labelled in the code-label file.",
    "resident_country": "Country of residence of the travellers, as labelled in the code-label file.",
    "application_state": "State of the port of admission: the port label after its last ', '.",
    "application_city": "City of the port of admission: the port label before its first ', '.",
    "arrival_date": "Calendar day of arrival in the United States.",
    "i94mode_value": "Mode of travel: air, sea, land or not reported.",
    "i94visa_value": "Broad purpose of the visa: business, pleasure or student.",
    "count": "Number of arrival records in the group.",
    "total_city_population": "Total population of the port city from the city demographics.",
}


def group_arrivals(silver: DataFrame) -> DataFrame:
    """Silver rows counted per the seven gold keys (the arrivals' own count column is ignored)."""
    keyed = silver.select(
        F.col("i94cit_value").alias("origin_country"),
        F.col("i94res_value").alias("resident_country"),
        "application_state",
        "application_city",
        F.col("arrdate").alias("arrival_date"),
        "i94mode_value",
        "i94visa_value",
    )
    return keyed.groupBy(*GOLD_KEYS).agg(F.count(F.lit(1)).alias("count"))


def add_city_population(grouped: DataFrame, cities: DataFrame, city_rows: int | None = None) -> DataFrame:
    """Join groups to cities on lower-cased state code and city; add the population.

    Groups are distinct on their keys, so joining the distinct
    (city, state, population) dimension yields distinct rows: a city with
    two populations gives two rows, the race rows of a city give one.
    """
    return enrich_ignore_case(
        grouped,
        cities,
        on=[("application_state", "state_code"), ("application_city", "city")],
        take={"total_population": "total_city_population"},
        dim_rows=city_rows,
    )


def gold_arrivals(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """The gold table from silver arrivals and silver city demographics."""
    return add_city_population(group_arrivals(silver), cities)


def gold_arrivals_with_weather(gold: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Gold counts carrying the city's temperature on the arrival day instead of population.

    A reading matches when its ``dt`` is the arrival day at 00:00 UTC and
    its lower-cased city equals the lower-cased ``application_city``;
    neither state nor country is compared, so stations sharing a city name
    can give several rows per group.  Equal output rows collapse.
    """
    keyed = gold.drop("total_city_population").withColumn("__arrival_ts", F.to_timestamp("arrival_date"))
    out = enrich_ignore_case(
        keyed,
        temperatures,
        on=[("application_city", "city")],
        exact=[("__arrival_ts", "dt")],
        take={"averagetemperature": "city_average_temperature"},
        distinct_result=True,
    )
    return out.drop("__arrival_ts")


def documented(df: DataFrame, descriptions: dict[str, str] = COLUMN_DESCRIPTIONS) -> DataFrame:
    """Attach a ``comment`` to each described column's metadata (kept by Parquet)."""
    for name, text in descriptions.items():
        if name in df.columns:
            df = df.withMetadata(name, {"comment": text})
    return df


def gold_from_raw(spark: SparkSession, landing: str) -> DataFrame:
    """The gold rows computed straight from the landing inputs."""
    cities = bronze_cities(raw.read_raw(spark, landing, raw.CITY_DEMOGRAPHICS))
    return gold_arrivals(silver_arrivals_from_raw(spark, landing), cities)


# -- jobs ---------------------------------------------------------------------


def gold_arrivals_build(spark: SparkSession, landing: str) -> DataFrame:
    """Replace gold ``grouped_immigration_data`` with daily arrival counts and city population.

    The columns carry their descriptions, so every rebuild republishes them.
    """
    use_utc(spark)
    store = TableStore.for_session(spark)
    return store.overwrite(documented(gold_from_raw(spark, landing)), LAYER, TABLE)


def gold_arrivals_weather(spark: SparkSession, landing: str) -> DataFrame:
    """The weather variant of the gold counts, built as its own output."""
    use_utc(spark)
    temps = silver_temperatures(bronze_temperatures(raw.read_raw(spark, landing, raw.CITY_TEMPERATURES)))
    return gold_arrivals_with_weather(gold_from_raw(spark, landing), temps)


def gold_documented_publish(spark: SparkSession, landing: str) -> DataFrame:
    """Publish gold with a description stored on every column; return it as read back.

    The descriptions live in the Parquet schema metadata, so any reader of
    the table sees them (``df.schema[c].metadata["comment"]``).
    """
    return gold_arrivals_build(spark, landing)


def gold_monthly_partitioned_publish(spark: SparkSession, landing: str) -> DataFrame:
    """Write gold partitioned by month of arrival, so readers of one month skip the others' files.

    The month is a derived ``arrival_month`` column; a filter on it prunes
    partitions at planning time.
    """
    use_utc(spark)
    store = TableStore.for_session(spark)
    monthly = gold_from_raw(spark, landing).withColumn("arrival_month", F.trunc("arrival_date", "month"))
    # Bring each month together, so that its files follow its size and not the number of tasks.
    monthly = monthly.hint("rebalance", F.col("arrival_month"))
    return store.overwrite(monthly, LAYER, f"{TABLE}_by_month", partition_by=["arrival_month"])


#: The columns that :func:`gold_subtotals` adds up by.
SUBTOTAL_COLUMNS = ("application_state", "origin_country", "arrival_month")


def subtotals(gold: DataFrame) -> DataFrame:
    """Arrivals and cities for every combination of state, citizenship and month, from one pass over ``gold``.

    ``level`` names the columns that a row holds values for, ``total`` if none.
    A city with two populations counts once.  Arrivals are added up per city
    first, so what is expanded into the eight levels no longer grows with the days.
    """
    groups = gold.select(*GOLD_KEYS, "count").distinct()
    cities = groups.groupBy(*SUBTOTAL_COLUMNS[:2], F.trunc("arrival_date", "month").alias("arrival_month"), "application_city").agg(
        F.sum("count").alias("__arrivals")
    )
    # The state is a level of its own and part of what tells cities apart.
    cities = cities.withColumn("__city", F.struct("application_city", "application_state"))
    held = [F.when(F.grouping(c) == 0, F.lit(c)) for c in SUBTOTAL_COLUMNS]
    return cities.cube(*SUBTOTAL_COLUMNS).agg(
        F.concat_ws(",", *held).alias("level"), F.sum("__arrivals").alias("arrivals"), F.count_distinct("__city").alias("cities")
    ).select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *SUBTOTAL_COLUMNS, "arrivals", "cities")


def gold_subtotals(spark: SparkSession, landing: str) -> DataFrame:
    """Gold counts by state, country of citizenship and month, with every subtotal and the grand total."""
    use_utc(spark)
    return subtotals(gold_from_raw(spark, landing))


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "gold_arrivals_build",
    "gold_arrivals_weather",
    "gold_documented_publish",
    "gold_monthly_partitioned_publish",
    "gold_subtotals",
)
