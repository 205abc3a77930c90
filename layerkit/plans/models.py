"""Learned and statistical models over the arrivals and the weather stations.

* ``departure_match_classifier`` - Spark ML logistic regression predicting
  whether an arrival will be matched to a departure record.
* ``daily_arrivals_forecast`` - per-port daily forecasts from the weighted
  median of all earlier daily counts, recent days weighing most.
* ``station_climate_clusters`` - Spark ML k-means over stations' monthly
  climate profiles, refined to an exact Lloyd fixed point.

Training data are aggregated or sampled by Spark; only model parameters
(a few numbers per feature or centroid) reach the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.dates import epoch_days_to_date
from layerkit.operators.broadcast import bounded_broadcast
from layerkit.plans import landing as raw
from layerkit.plans.bronze import bronze_temperatures
from layerkit.plans.silver import silver_temperatures
from layerkit.session import use_utc

# -- departure match classifier --------------------------------------------------------

#: Last arrival day used for training; later arrivals are scored.
TRAIN_UNTIL = "2016-09-30"
#: Pseudo-count pulling a rare visa type's match rate toward the overall rate.
RATE_PRIOR_WEIGHT = 20.0


def _match_examples(arrivals: DataFrame) -> DataFrame:
    """One row per record id with the label and the facts known at arrival."""
    return arrivals.dropDuplicates(["cicid"]).select(
        "cicid",
        F.coalesce(F.col("matflag") == "M", F.lit(False)).cast("double").alias("label"),
        epoch_days_to_date("arrdate").alias("arrival"),
        F.col("arrdate").alias("arrival_day"),
        F.when(~F.isnan("i94bir"), F.col("i94bir")).alias("age"),
        F.coalesce(F.col("visatype"), F.lit("missing")).alias("visatype"),
        F.coalesce(F.col("i94visa").cast("string"), F.lit("missing")).alias("visa"),
        F.coalesce(F.col("i94mode").cast("string"), F.lit("missing")).alias("mode"),
        F.coalesce(F.col("gender"), F.lit("missing")).alias("gender"),
    )


def visatype_rates(train: DataFrame) -> tuple[DataFrame, float]:
    """Smoothed training match rate per visa type, and the overall rate for unseen types."""
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    rates = train.groupBy("visatype").agg(
        ((F.sum("label") + F.lit(RATE_PRIOR_WEIGHT * overall)) / (F.count(F.lit(1)) + F.lit(RATE_PRIOR_WEIGHT))).alias(
            "visatype_rate"
        )
    )
    return rates, overall


def match_features(df: DataFrame, rates: DataFrame, overall: float) -> DataFrame:
    """Add the visa type's training match rate (as log-odds) to the examples."""
    rate = F.coalesce(F.col("visatype_rate"), F.lit(overall))
    rate = F.least(F.greatest(rate, F.lit(1e-6)), F.lit(1 - 1e-6))
    return df.join(bounded_broadcast(rates), "visatype", "left").withColumn("visatype_logit", F.log(rate / (1 - rate)))


def departure_match_model(train: DataFrame) -> Pipeline:
    """Logistic regression over the visa-type log-odds, arrival day, age and one-hot categories."""
    categorical = ["visa", "mode", "gender"]
    stages = [
        StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical]),
        Imputer(inputCols=["age"], outputCols=["age_filled"]),
        VectorAssembler(
            inputCols=["visatype_logit", "arrival_day", "age_filled", *[f"{c}_oh" for c in categorical]],
            outputCol="raw_features",
            handleInvalid="keep",
        ),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.0),
    ]
    return Pipeline(stages=stages)


def departure_match_classifier(spark: SparkSession, landing: str, train_until: str = TRAIN_UNTIL) -> DataFrame:
    """Probability that each arrival after ``train_until`` will be matched to a departure.

    Trained on earlier arrivals with facts known at arrival only (never the
    departure date, departure flags, match flag or filing date).
    """
    # Rates, indexes and every optimizer step read the examples: reduce the arrivals to them once.
    examples = _match_examples(raw.read_raw(spark, landing, raw.ARRIVALS)).persist()
    cutoff = F.to_date(F.lit(train_until))
    train = examples.where(F.col("arrival") <= cutoff)
    score = examples.where(F.col("arrival") > cutoff)
    try:
        rates, overall = visatype_rates(train)
        # A few rows, one per class of admission; kept as values for the scoring below.
        rates = spark.createDataFrame(rates.collect(), rates.schema)
        features = match_features(train, rates, overall)
        model = departure_match_model(features).fit(features)
    finally:
        examples.unpersist()
    scored = model.transform(match_features(score, rates, overall))
    return scored.select("cicid", vector_to_array("probability")[1].alias("probability"))


# -- daily arrivals forecast ----------------------------------------------------------------

FORECAST_PORTS = 20
FORECAST_TRAIN_UNTIL = dt.date(2016, 10, 31)
FORECAST_FROM = dt.date(2016, 11, 1)
FORECAST_TO = dt.date(2016, 12, 31)
#: Days after which a daily count weighs half as much in the forecast level.
HALF_LIFE_DAYS = 7.0


def daily_port_counts(arrivals: DataFrame) -> DataFrame:
    """Rows per port and arrival day."""
    return (
        arrivals.where(F.col("i94port").isNotNull())
        .groupBy("i94port", epoch_days_to_date("arrdate").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def busiest_ports(counts: DataFrame, until: dt.date, n: int) -> DataFrame:
    """The ``n`` ports with most arrivals up to ``until``, ties by code."""
    totals = counts.where(F.col("arrival_date") <= F.lit(until)).groupBy("i94port").agg(F.sum("arrivals").alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("i94port").asc()).limit(n).select("i94port")


def daily_arrivals_forecast(
    spark: SparkSession,
    landing: str,
    ports: int = FORECAST_PORTS,
    train_until: dt.date = FORECAST_TRAIN_UNTIL,
    start: dt.date = FORECAST_FROM,
    end: dt.date = FORECAST_TO,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Daily forecasts for the busiest ports: the weighted median of all daily counts up to ``train_until``.

    A count weighs half as much for each ``half_life`` days of age; empty days
    count as zero.  The median minimises absolute error and shrugs off single
    unusual days, unlike repeating last week's values.
    """
    counts = daily_port_counts(raw.read_raw(spark, landing, raw.ARRIVALS))
    top = busiest_ports(counts, train_until, ports)
    first_day = counts.where(F.col("arrival_date") <= F.lit(train_until)).agg(F.min("arrival_date")).first()[0] or train_until
    history = top.select("i94port", F.explode(F.sequence(F.lit(first_day), F.lit(train_until))).alias("arrival_date"))
    filled = history.join(counts, ["i94port", "arrival_date"], "left").fillna(0, ["arrivals"])
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(train_until), "arrival_date") / F.lit(half_life))
    upward = Window.partitionBy("i94port").orderBy("arrivals", "arrival_date")
    ranked = filled.withColumn("weight", weight).select(
        "i94port", "arrivals", F.sum("weight").over(upward).alias("up_to"),
        (F.sum("weight").over(Window.partitionBy("i94port")) / 2).alias("half"),
    )
    level = ranked.where("up_to >= half").groupBy("i94port").agg(F.min("arrivals").cast("double").alias("forecast"))
    return level.select(
        "i94port", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("arrival_date"), "forecast"
    )


# -- station climate clusters ---------------------------------------------------------------

CLUSTERS = 4
MONTHS = list(range(1, 13))
STATION = ("city", "latitude", "longitude")


def monthly_profiles(temperatures: DataFrame) -> DataFrame:
    """Stations with the mean temperature of each calendar month, complete profiles only."""
    valid = temperatures.where(~F.isnan("averagetemperature")).withColumn("month", F.month("dt"))
    wide = valid.groupBy(*STATION).pivot("month", MONTHS).agg(F.avg("averagetemperature"))
    wide = wide.toDF(*STATION, *[f"m{m}" for m in MONTHS])
    return wide.dropna(subset=[f"m{m}" for m in MONTHS])


def _distance(centroid: list[float]) -> F.Column:
    """Squared Euclidean distance of a profile to ``centroid``."""
    return sum(((F.col(f"m{m}") - F.lit(centroid[i])) ** 2 for i, m in enumerate(MONTHS)), F.lit(0.0))


def _nearest(centroids: list[list[float]]) -> F.Column:
    """Index of the nearest centroid, ties to the lower index."""
    distances = F.array(*[_distance(c) for c in centroids])
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroids(assigned: DataFrame, k: int) -> list[list[float] | None]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(f"m{m}").alias(f"m{m}") for m in MONTHS]).collect()
    found = {r["cluster"]: [r[f"m{m}"] for m in MONTHS] for r in rows}
    return [found.get(i) for i in range(k)]


def climate_clusters(profiles: DataFrame, k: int = CLUSTERS, seed: int = 7) -> DataFrame:
    """Cluster profiles with k-means, then iterate to an exact fixed point.

    Spark ML seeds and runs k-means; Lloyd rounds then repeat until every
    station sits with its nearest centroid, each centroid is the mean of its
    stations, and clusters are numbered by January mean.  Only the k
    centroids reach the driver each round.  There is no limit on the rounds;
    should they ever come back to earlier centroids, the job fails instead of
    returning an unfinished assignment.
    """
    profiles = profiles.persist()
    try:
        centroids = _settled_centroids(profiles, k, seed)
    finally:
        profiles.unpersist()
    return profiles.select(*STATION, (_nearest(centroids) if len(centroids) > 1 else F.lit(0)).alias("cluster"))


def _settled_centroids(profiles: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Centroids, by January mean, that are the means of the profiles nearest to them."""
    n = profiles.count()
    k = min(k, n)
    if k <= 1:
        return []
    features = [f"m{m}" for m in MONTHS]
    vectors = VectorAssembler(inputCols=features, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(vectors)
    centroids = [list(map(float, c)) for c in model.clusterCenters()]
    seen = set()
    while True:
        centroids = sorted(centroids, key=lambda c: c[0])
        state = tuple(map(tuple, centroids))
        if state in seen:
            raise RuntimeError("the clusters do not settle: the same centroids came back")
        seen.add(state)
        current = profiles.withColumn("cluster", _nearest(centroids))
        means = _centroids(current, k)
        if any(m is None for m in means):
            # An empty cluster restarts from the station farthest from its centroid.
            own = F.element_at(F.array(*[_distance(c) for c in centroids]), F.col("cluster") + 1)
            far = current.orderBy(own.desc()).first()
            means = [m if m is not None else [far[f] for f in features] for m in means]
        stable = all(
            m is not None and all(abs(a - b) <= 1e-12 * max(1.0, abs(b)) for a, b in zip(m, c))
            for m, c in zip(means, centroids)
        )
        if stable:
            return centroids
        centroids = means


def station_climate_clusters(spark: SparkSession, landing: str, k: int = CLUSTERS) -> DataFrame:
    """Four climate clusters of United States stations by their monthly mean temperatures."""
    use_utc(spark)
    temps = silver_temperatures(bronze_temperatures(raw.read_raw(spark, landing, raw.CITY_TEMPERATURES)))
    return climate_clusters(monthly_profiles(temps), k)


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "departure_match_classifier",
    "daily_arrivals_forecast",
    "station_climate_clusters",
)
