"""Patterns in the arrivals: returning travellers, lasting level changes, and what lost records have in common."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.dates import epoch_days_to_date
from layerkit.operators.broadcast import row_counts
from layerkit.operators.joins import flag_matches
from layerkit.plans import landing as raw
from layerkit.plans.silver import ARRIVAL_DECODES, lookups_from_entries
from layerkit.session import use_utc
from layerkit.sources.labels import lookup_entries

# -- returning travellers -------------------------------------------------------


def returning(arrivals: DataFrame) -> DataFrame:
    """Travellers of each month of arrival, and how many of them arrive in each later month too.

    A traveller is reduced to the set of months with an arrival, and equal sets
    are counted.  Pairs of months come from these few sets: travellers are
    never joined with each other.
    """
    sets = _travellers(arrivals).groupBy("admnum").agg(F.sort_array(F.collect_set("month")).alias("months"))
    sets = sets.groupBy("months").agg(F.count(F.lit(1)).alias("travellers"))
    # A month on its own gives its travellers; a pair of months, those who return.
    single = sets.select(F.explode("months").alias("arrival_month"), F.lit(None).cast("date").alias("later_month"), "travellers")
    later = F.filter("months", lambda m: m > F.col("arrival_month"))
    pairs = sets.select("months", F.explode("months").alias("arrival_month"), "travellers").select("arrival_month", F.explode(later).alias("later_month"), "travellers")
    counts = single.union(pairs).groupBy("arrival_month", "later_month").agg(F.sum("travellers").alias("n"))
    # One row per month, with all its later months, those without returns included.
    months = counts.groupBy("arrival_month").agg(
        F.max(F.when(F.col("later_month").isNull(), F.col("n"))).alias("travellers"),
        F.map_from_entries(F.collect_list(F.when(F.col("later_month").isNotNull(), F.struct("later_month", "n")))).alias("returns"),
    )
    present = months.agg(F.collect_set("arrival_month").alias("present"))
    return (
        months.join(F.broadcast(present))
        .withColumn("later_month", F.explode(F.filter("present", lambda m: m > F.col("arrival_month"))))
        .select("arrival_month", "later_month", "travellers", F.coalesce(F.try_element_at("returns", "later_month"), F.lit(0)).alias("returned"))
    )


def returning_travellers(spark: SparkSession, landing: str) -> DataFrame:
    """How many of one month's travellers arrive again in each later month."""
    return returning(raw.read_raw(spark, landing, raw.ARRIVALS))


#: Binary logarithm of the travellers up to which a sketch is exact; a full sketch takes half a megabyte.
SKETCH_LG_K = 16


def _travellers(arrivals: DataFrame) -> DataFrame:
    """Admission number and month of arrival of every row that has both."""
    month = F.trunc(epoch_days_to_date("arrdate"), "month").alias("month")
    return arrivals.where(F.col("admnum").isNotNull() & ~F.isnan("admnum")).select("admnum", month).where("month is not null")


def traveller_sketches(arrivals: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """``(month, sketch)``: the travellers of each month of arrival as a theta sketch, which merges with others and intersects."""
    return _travellers(arrivals).groupBy("month").agg(F.theta_sketch_agg("admnum", lg_k).alias("sketch"))


def returning_from_sketches(sketches: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """The columns of :func:`returning`, estimated from sketches alone, and ``standard_error`` of ``returned``.

    A month may have several sketches, such as one from each file with arrivals in
    it.  Months of up to ``2**lg_k`` travellers are exact.  Beyond that the error
    is the square root of ``returned`` times the travellers of the larger month over ``2**lg_k``.
    """
    merged = sketches.groupBy("month").agg(F.theta_union_agg("sketch", lg_k).alias("sketch"))
    merged = merged.withColumn("n", F.theta_sketch_estimate("sketch"))
    # Months are paired by name first: there are as many as the calendar has.
    present = merged.agg(F.sort_array(F.collect_set("month")).alias("present"))
    pairs = present.select(F.explode("present").alias("arrival_month"), "present").select(
        "arrival_month", F.explode(F.filter("present", lambda m: m > F.col("arrival_month"))).alias("later_month")
    )
    first = merged.select(F.col("month").alias("arrival_month"), F.col("sketch").alias("first"), F.col("n").alias("travellers"))
    later = merged.select(F.col("month").alias("later_month"), F.col("sketch").alias("later"), F.col("n").alias("later_travellers"))
    counted = pairs.join(first, "arrival_month").join(later, "later_month").withColumn(
        "returned", F.theta_sketch_estimate(F.theta_intersection("first", "later"))
    )
    larger = F.greatest("travellers", "later_travellers")
    error = F.when(larger > 2**lg_k, F.sqrt(F.col("returned") * larger / 2**lg_k)).otherwise(0.0)
    return counted.select("arrival_month", "later_month", "travellers", "returned", error.alias("standard_error"))


# -- lost arrivals ----------------------------------------------------------------

#: The decoded columns, in the order in which a pattern names them.
CODE_COLUMNS = tuple(spec.column for spec in ARRIVAL_DECODES)


def frequent_patterns(rows: DataFrame, columns: tuple[str, ...], hit: str, min_percent: int) -> DataFrame:
    """Combinations of values of ``columns`` that at least ``min_percent`` of the rows with ``hit`` hold.

    A combination holds no value that is rarer than itself, so single values are
    counted first; the rare ones are then left out, which makes most rows equal
    before they are expanded into combinations.  NULL is a value like any other.
    Returns ``fixed`` (one bit per column), the columns (NULL where not fixed),
    ``hits`` and ``total``, the rows with and without ``hit`` that hold the combination.
    """
    counts = rows.groupBy(*columns).agg(F.count_if(hit).alias("hits"), F.count(F.lit(1)).alias("total"))
    singles = counts.groupingSets([[c] for c in columns], *columns).agg(F.grouping_id().alias("set"), F.sum("hits").alias("hits"))
    # The values of any one column add up to all rows.
    every = F.sum(F.when(F.col("set") == (1 << len(columns) - 1) - 1, F.col("hits"))).over(Window.partitionBy())
    singles = singles.withColumn("all", every).where((F.col("hits") * 100 >= F.col("all") * min_percent) & (F.col("hits") > 0))
    # At most 100 / min_percent values of each column.
    common: dict[str, list] = {c: [] for c in columns}
    all_hits = 0
    for row in singles.collect():
        column = next(c for i, c in enumerate(reversed(columns)) if not row["set"] >> i & 1)
        common[column].append(row[column])
        all_hits = row["all"]

    def is_common(column: str) -> F.Column:
        values = [v for v in common[column] if v is not None]
        known = F.coalesce(F.col(column).isin(values), F.lit(False)) if values else F.lit(False)
        return known | F.col(column).isNull() if None in common[column] else known

    held = sum((F.when(is_common(c), 1 << i).otherwise(0) for i, c in enumerate(columns)), F.lit(0))
    kept = {c: F.when(F.col("held").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)) for i, c in enumerate(columns)}
    reduced = counts.withColumn("held", held).select("held", *[v.alias(c) for c, v in kept.items()], "hits", "total")
    reduced = reduced.groupBy("held", *columns).agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
    subsets = F.filter(F.sequence(F.lit(1), F.lit((1 << len(columns)) - 1)), lambda s: s.bitwiseAND(F.col("held")) == s)
    expanded = reduced.withColumn("fixed", F.explode(subsets))
    fixed = [F.when(F.col("fixed").bitwiseAND(F.lit(1 << i)) != 0, F.col(c)).alias(c) for i, c in enumerate(columns)]
    return (
        expanded.select("fixed", *fixed, "hits", "total").groupBy("fixed", *columns)
        .agg(F.sum("hits").alias("hits"), F.sum("total").alias("total"))
        .where((F.col("hits") * 100 >= all_hits * min_percent) & (F.col("hits") > 0))
    )


def lost_arrival_patterns(spark: SparkSession, landing: str, min_percent: int = 1) -> DataFrame:
    """Combinations of code values behind the arrivals that decoding loses, to show which sources to mend first."""
    entries = lookup_entries(raw.read_raw(spark, landing, raw.LABEL_FILES))
    lookups, lookup_rows = lookups_from_entries(entries), row_counts(entries, "lookup")
    rows = raw.read_raw(spark, landing, raw.ARRIVALS).select(*CODE_COLUMNS)
    for spec in ARRIVAL_DECODES:
        rows = flag_matches(rows, spec, lookups[spec.lookup], lookup_rows=lookup_rows.get(spec.lookup, 0))
    decoded = F.lit(True)
    for column in CODE_COLUMNS:
        decoded = decoded & F.col(f"__hit_{column}")
    found = frequent_patterns(rows.withColumn("__lost", ~decoded), CODE_COLUMNS, "__lost", min_percent)
    names = [F.when(F.col("fixed").bitwiseAND(F.lit(1 << i)) != 0, F.lit(c)) for i, c in enumerate(CODE_COLUMNS)]
    return found.select(
        F.concat_ws(",", *names).alias("fixed_columns"), *CODE_COLUMNS,
        F.col("hits").alias("lost"), F.col("total").alias("arrivals"), (F.col("hits") / F.col("total")).alias("loss_rate"),
    )


# -- level changes ------------------------------------------------------------------


def level_periods(counts: np.ndarray, min_days: int, penalty: float) -> list[tuple[int, int]]:
    """Cheapest division of a series into periods of at least ``min_days``, as ``(first, last)`` places.

    A period costs its squared distance from its mean, plus ``penalty`` in units of
    half the mean squared step between neighbours.  The best division up to a day
    extends the best one up to the day on which its last period begins; of equally
    cheap ones (to a rounding error) the one with the fewest periods is taken.
    """
    n, steps = len(counts), np.diff(counts)
    penalty *= float(steps @ steps) / len(steps) / 2 if len(steps) else 0.0
    centred = counts - counts.mean()
    sums, squares = np.r_[0, np.cumsum(centred)], np.r_[0, np.cumsum(centred**2)]
    slack = 1e-12 * (squares[-1] + penalty)
    # What each period would cost, from its first day (row) to the day after its last (column).
    span = np.arange(n + 1) - np.arange(n + 1)[:, None]
    period_cost = squares - squares[:, None] - (sums - sums[:, None]) ** 2 / np.maximum(span, 1) + penalty
    cost, periods, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0.0
    for end in range(min(min_days, n), n + 1):
        starts = max(1, end - min_days + 1)
        total = cost[:starts] + period_cost[:starts, end]
        cheapest = np.flatnonzero(total <= total.min() + slack)
        start = cheapest[np.argmin(periods[cheapest])]
        cost[end], periods[end], begin[end] = total[start], periods[start] + 1, start
    found, end = [], n
    while end:
        found.append((int(begin[end]), end - 1))
        end = int(begin[end])
    return found[::-1]


def level_changes(daily: DataFrame, first: str, last: str, min_days: int = 28) -> DataFrame:
    """Periods of steady arrivals per port, from ``daily`` (i94port, arrival_date, arrivals).

    Days from ``first`` to ``last`` without a row count as 0.  A port's series, one
    number a day, is divided in one task; ports run side by side.
    """
    days = pd.date_range(first, last)

    def divide(port: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(len(days))
        counts[(pd.to_datetime(port["arrival_date"]) - days[0]).dt.days] = port["arrivals"]
        found = level_periods(counts, min_days, 3 * math.log(len(days)))
        rows = [(port["i94port"].iloc[0], days[a].date(), days[b].date(), counts[a : b + 1].mean()) for a, b in found]
        return pd.DataFrame(rows, columns=["i94port", "first_day", "last_day", "mean_arrivals"])

    within = daily.where(F.col("arrival_date").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))) & F.col("i94port").isNotNull())
    # A few rows a port but much work: keep the ports spread over the cluster.
    within = within.repartition(daily.sparkSession.sparkContext.defaultParallelism, "i94port")
    return within.groupBy("i94port").applyInPandas(divide, "i94port string, first_day date, last_day date, mean_arrivals double")


def port_level_changes(spark: SparkSession, landing: str) -> DataFrame:
    """When each port's daily arrivals of 2016 moved to a lastingly higher or lower level, apart from single busy days."""
    use_utc(spark)
    arrivals = raw.read_raw(spark, landing, raw.ARRIVALS)
    daily = arrivals.groupBy("i94port", epoch_days_to_date("arrdate").alias("arrival_date")).agg(F.count(F.lit(1)).alias("arrivals"))
    return level_changes(daily, "2016-01-01", "2016-12-31")


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = ("returning_travellers", "lost_arrival_patterns", "port_level_changes")
