"""Reports for planning: visitors present per day, and how arrivals follow the weather."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.text import fold_case
from layerkit.operators.broadcast import bounded_broadcast
from layerkit.plans import landing as raw
from layerkit.plans.silver import TEMPERATURE_COUNTRY, silver_arrivals_from_raw
from layerkit.session import use_utc

YEAR = 2016


def daily_presence(silver: DataFrame, year: int = YEAR) -> DataFrame:
    """Visitors staying in each address state on every day of ``year``.

    ``present`` counts both the day of arrival and that of departure;
    ``undeparted`` counts arrivals so far that have no departure.  Stays that
    end before they begin count in neither.  Each stay adds one at its start
    and takes one off after its end, so the running sums work on one row per
    state and day, however many visitors there are.
    """
    first, last = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(31))
    start, end = F.greatest("arrdate", first), F.col("depdate")
    zero, one = F.lit(0), F.lit(1)

    def change(day, present, undeparted):
        return F.struct(day.alias("day"), present.alias("present"), undeparted.alias("undeparted"))

    changes = (
        F.when(end.isNull(), F.array(change(start, zero, one)))
        .when((end >= F.col("arrdate")) & (end >= first), F.array(change(start, one, zero), change(F.date_add(end, 1), -one, zero)))
    )
    moves = silver.select("i94addr_value", F.explode(changes).alias("c")).select("i94addr_value", "c.*").where(F.col("day") <= last)
    calendar = silver.select("i94addr_value").distinct().select(
        "i94addr_value", F.explode(F.sequence(first, last)).alias("day"), zero.alias("present"), zero.alias("undeparted")
    )
    so_far = Window.partitionBy("i94addr_value").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    per_day = moves.union(calendar).groupBy("i94addr_value", "day").agg(
        F.sum("present").alias("present"), F.sum("undeparted").alias("undeparted")
    )
    return per_day.select(
        "i94addr_value", "day", F.sum("present").over(so_far).alias("present"), F.sum("undeparted").over(so_far).alias("undeparted")
    )


def arrivals_by_temperature(silver: DataFrame, temperatures: DataFrame, year: int = YEAR) -> DataFrame:
    """Per port city: whether months with more arrivals are warmer ones.

    A city's month has the mean of the country's readings whose city name is
    the same but for case; months without arrivals count as 0.  The Pearson
    ``correlation`` is NULL with fewer than three such months or where either
    side never changes.
    """
    reading = F.col("AverageTemperature")
    monthly = (
        temperatures.where((F.col("Country") == TEMPERATURE_COUNTRY) & (F.year("dt") == year) & reading.isNotNull() & ~F.isnan(reading))
        .groupBy(fold_case("City").alias("__city"), F.month("dt").alias("month")).agg(F.avg(reading).alias("temperature"))
    )
    place = ["application_city", "application_state"]
    counts = silver.groupBy(*place, F.year("arrdate").alias("__year"), F.month("arrdate").alias("__month")).agg(F.count(F.lit(1)).alias("n"))
    # One map of monthly counts per city, at most a year long, meets the city's temperatures.
    in_year = F.when(F.col("__year") == year, F.struct("__month", "n"))
    cities = counts.groupBy(*place).agg(F.map_from_entries(F.collect_list(in_year)).alias("by_month"))
    months = cities.join(bounded_broadcast(monthly), fold_case("application_city") == F.col("__city")).withColumn(
        "n", F.coalesce(F.try_element_at("by_month", F.col("month")), F.lit(0))
    )
    varied = (F.min("n") != F.max("n")) & (F.min("temperature") != F.max("temperature"))
    return months.groupBy(*place).agg(
        F.count(F.lit(1)).cast("int").alias("months"),
        F.sum("n").alias("arrivals"),
        F.when((F.count(F.lit(1)) >= 3) & varied, F.corr(F.col("n").cast("double"), "temperature")).alias("correlation"),
    )


#: What the yearly arrivals of a city are explained by.
DRIVERS = ("log_population", "foreign_born_share", "median_age")


def arrivals_drivers(silver: DataFrame, census: DataFrame, year: int = YEAR) -> DataFrame:
    """Least-squares fit of the logarithm of a city's arrivals on :data:`DRIVERS`: one row per term.

    Cities match by name and state but for case.  Each counts the same; those
    without arrivals or without one of the values are left out.  Spark
    reduces the cities to their means and covariances, from which the four
    coefficients and standard errors follow (NULL with fewer than five cities).
    """
    arrivals = silver.where(F.year("arrdate") == year).groupBy(
        fold_case("application_city").alias("__city"), fold_case("application_state").alias("__state")
    ).agg(F.count(F.lit(1)).alias("arrivals"))
    age = F.when(~F.isnan("median_age"), F.col("median_age"))
    cities = census.groupBy(fold_case("city").alias("__city"), fold_case("state_code").alias("__state")).agg(
        F.max("total_population").alias("population"), F.max("foreign_born").alias("foreign_born"), F.max(age).alias("median_age")
    )
    rows = arrivals.join(cities, ["__city", "__state"]).where("population > 0").select(
        F.log("population").alias(DRIVERS[0]), (F.col("foreign_born") / F.col("population")).alias(DRIVERS[1]), "median_age",
        F.log("arrivals").alias("y"),
    ).dropna()
    names = [*DRIVERS, "y"]
    pairs = [F.covar_pop(a, b) for a in names for b in names]
    n, *found = rows.agg(F.count(F.lit(1)), *[F.avg(c) for c in names], *pairs).first()
    terms = [("intercept", None, None, n), *[(name, None, None, n) for name in DRIVERS]]
    if n > 4:
        means, covariances = np.array(found[:4]), np.array(found[4:]).reshape(4, 4)
        inverse = np.linalg.pinv(covariances[:3, :3])
        slopes = inverse @ covariances[:3, 3]
        variance = n * (covariances[3, 3] - slopes @ covariances[:3, 3]) / (n - 4)
        at_zero = (1 + means[:3] @ inverse @ means[:3]) / n
        values = [means[3] - slopes @ means[:3], *slopes]
        errors = np.sqrt(variance * np.r_[at_zero, np.diag(inverse) / n])
        terms = [(name, float(v), float(e), n) for (name, *_), v, e in zip(terms, values, errors)]
    return silver.sparkSession.createDataFrame(terms, "term string, coefficient double, standard_error double, cities bigint")


# -- jobs ---------------------------------------------------------------------


def visitors_present_daily(spark: SparkSession, landing: str) -> DataFrame:
    """:func:`daily_presence` over the year's final delivery of arrivals."""
    use_utc(spark)
    return daily_presence(silver_arrivals_from_raw(spark, landing, table=raw.YEAR_END_ARRIVALS))


def city_arrivals_temperature(spark: SparkSession, landing: str) -> DataFrame:
    """:func:`arrivals_by_temperature` over the arrivals and the recent temperatures."""
    use_utc(spark)
    temperatures = raw.read_raw(spark, landing, raw.RECENT_TEMPERATURES)
    return arrivals_by_temperature(silver_arrivals_from_raw(spark, landing), temperatures)


def city_arrivals_drivers(spark: SparkSession, landing: str) -> DataFrame:
    """How a city's population, its foreign-born share and its age go with its yearly arrivals."""
    use_utc(spark)
    return arrivals_drivers(silver_arrivals_from_raw(spark, landing), raw.read_raw(spark, landing, "city_census"))


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = ("visitors_present_daily", "city_arrivals_temperature", "city_arrivals_drivers")
