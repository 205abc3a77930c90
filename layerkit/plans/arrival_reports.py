"""Analyses of the arrivals records, raw and decoded.

Every report is a declarative aggregate: counts are pre-aggregated inside
each task before the shuffle, so the busiest port (a tenth of all rows)
adds no more shuffle volume than any other key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.functions.dates import epoch_days_to_date, month_start
from layerkit.functions.text import fold_case
from layerkit.operators.broadcast import bounded_broadcast, row_counts
from layerkit.operators.joins import flag_matches
from layerkit.operators.profile import column_profile, column_range, distinct_rows, duplicate_keys, preview, row_digest, table_shape
from layerkit.plans import landing as raw
from layerkit.plans.gold import gold_from_raw
from layerkit.plans.schemas import GOLD_KEYS
from layerkit.plans.silver import ARRIVAL_DECODES, lookups_from_entries, silver_arrivals_from_raw
from layerkit.session import use_utc
from layerkit.sources.labels import lookup_entries


def _arrivals(spark: SparkSession, landing: str) -> DataFrame:
    return raw.read_raw(spark, landing, raw.ARRIVALS)


def _silver(spark: SparkSession, landing: str) -> DataFrame:
    use_utc(spark)
    return silver_arrivals_from_raw(spark, landing)


# -- raw arrivals ---------------------------------------------------------------


def arrivals_duplicate_cicid(spark: SparkSession, landing: str) -> DataFrame:
    """Record ids held by several rows: ``n`` rows, ``versions`` distinct rows among them.

    Rows are first collapsed to distinct rows with their multiplicity (NULL
    equals NULL and NaN equals NaN), then summed per id.  Rows are told apart by
    their digests, so only ids and digests are held in memory and shuffled.
    """
    df = _arrivals(spark, landing)
    versions = df.groupBy("cicid", row_digest(df).alias("__row")).agg(F.count(F.lit(1)).alias("__copies"))
    return (
        versions.groupBy("cicid")
        .agg(F.sum("__copies").alias("n"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("n") > 1)
    )


def arrivals_distinct_rows(spark: SparkSession, landing: str) -> DataFrame:
    """One row per distinct arrivals row (all 28 columns compared)."""
    return distinct_rows(_arrivals(spark, landing))


#: Columns required by default when dropping incomplete arrivals.
COMPLETE_COLUMNS = ("i94cit", "i94res", "i94mode", "i94addr", "depdate", "i94bir")


def arrivals_drop_incomplete(
    spark: SparkSession, landing: str, columns: Sequence[str] = COMPLETE_COLUMNS
) -> DataFrame:
    """Arrivals with neither NULL nor NaN in any listed column; repeats kept."""
    return _arrivals(spark, landing).dropna(how="any", subset=list(columns))


def arrivals_preview(spark: SparkSession, landing: str, n: int = 10) -> DataFrame:
    """The first ``n`` arrivals in record-id order."""
    return preview(_arrivals(spark, landing), n, order_by=["cicid"])


#: Sampling rate per visa class; other classes are never taken.
VISA_SAMPLE_RATES = {1.0: 0.01, 2.0: 0.002, 3.0: 0.05}


def arrivals_stratified_sample(
    spark: SparkSession, landing: str, seed: int = 42, rates: Mapping[float, float] = VISA_SAMPLE_RATES
) -> DataFrame:
    """Seeded Bernoulli sample of arrivals with a rate per visa class.

    Each row (repeats separately) is taken independently; rare classes get
    higher rates to balance the sample.  The draw hashes the seed with the
    row's file and place in it, so the same rows come back however Spark
    splits the files.  Sampling happens inside each task.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    rate = F.coalesce(*[F.when(F.col("i94visa") == visa, F.lit(float(r))) for visa, r in rates.items()], F.lit(0.0))
    return _arrivals(spark, landing).where(F.pmod(draw, F.lit(1 << 53)) / F.lit(float(1 << 53)) < rate)


def arrival_date_range(spark: SparkSession, landing: str) -> DataFrame:
    """Smallest and largest raw arrival and departure day numbers (NaN sorts highest)."""
    return column_range(_arrivals(spark, landing), ["arrdate", "depdate"])


def arrivals_age_gender_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Arrivals per ten-year age band and gender; NULL or NaN age gives a NULL band."""
    age = F.col("i94bir")
    band = F.when(~F.isnan(age), (F.floor(age / 10) * 10).cast("int"))
    return (
        _arrivals(spark, landing)
        .groupBy(band.alias("age_band"), "gender")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def late_filed_arrivals(spark: SparkSession, landing: str) -> DataFrame:
    """Records filed in a later month than the traveller arrived, per file month and arrival month."""
    arrival = epoch_days_to_date("arrdate")
    df = _arrivals(spark, landing).select(
        F.col("i94yr").cast("int").alias("file_year"),
        F.col("i94mon").cast("int").alias("file_month"),
        arrival.alias("__arrival"),
    )
    late = (F.year("__arrival") != F.col("file_year")) | (F.month("__arrival") != F.col("file_month"))
    return (
        df.where(late)
        .groupBy("file_year", "file_month", month_start("__arrival").alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def arrivals_column_profile(spark: SparkSession, landing: str) -> DataFrame:
    """NULL, NaN and exact distinct counts of every arrivals column."""
    return column_profile(_arrivals(spark, landing))


def table_shapes(spark: SparkSession, landing: str) -> DataFrame:
    """Rows and columns of every raw table."""
    shapes = [table_shape(raw.read_raw(spark, landing, name), name) for name in raw.RAW_TABLES]
    out = shapes[0]
    for df in shapes[1:]:
        out = out.unionByName(df)
    return out


def normalize_column_names(spark: SparkSession, landing: str) -> DataFrame:
    """Source and normalised name of every column of the raw tables.

    The rule runs as a Spark expression over the names; it must agree with
    :func:`layerkit.functions.names.normalize_name`, which renames tables.
    """
    names = [
        (table, position, column)
        for table in raw.RAW_TABLES
        for position, column in enumerate(raw.read_raw(spark, landing, table).columns, start=1)
    ]
    df = spark.createDataFrame(names, "table_name string, position int, source_name string")
    return df.withColumn("normalized_name", F.regexp_replace(F.lower("source_name"), "[ -]", "_"))


# -- decoded (silver) arrivals ------------------------------------------------------


#: Log2 of the HyperLogLog register count: about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct_travellers_by_port(spark: SparkSession, landing: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct admission numbers per port label (DataSketches HyperLogLog).

    Each task builds one sketch per label and the shuffle carries sketches,
    not admission numbers.  Small groups stay in the sketch's coupon list
    (26-bit hashes that almost never collide), so a label with a handful of
    travellers is counted essentially exactly; large ones carry about
    ``1.04 / sqrt(2**lg_k)`` relative error.  Numbers are
    sketched by their text form, which is distinct for distinct values.
    """
    sketches = (
        _silver(spark, landing)
        .groupBy("i94port_value")
        .agg(F.hll_sketch_agg(F.col("admnum").try_cast("string"), lg_k).alias("__sketch"))
    )
    return sketches.select(
        "i94port_value", F.coalesce(F.hll_sketch_estimate("__sketch"), F.lit(0)).cast("double").alias("travellers")
    )


def arrivals_monthly_by_port(spark: SparkSession, landing: str) -> DataFrame:
    """Decoded arrivals per port code, port label and calendar month of arrival."""
    return (
        _silver(spark, landing)
        .groupBy("i94port", "i94port_value", month_start("arrdate").alias("arrival_month"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def departure_match_rate(spark: SparkSession, landing: str) -> DataFrame:
    """Share of arrivals matched to a departure record, per port label and month."""
    return (
        _silver(spark, landing)
        .groupBy("i94port_value", month_start("arrdate").alias("arrival_month"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count_if(F.col("matflag") == "M").alias("matched"),
        )
        .withColumn("match_rate", F.col("matched") / F.col("arrivals"))
    )


def _stay() -> F.Column:
    return F.datediff("depdate", "arrdate")


def stay_length_by_visa(spark: SparkSession, landing: str) -> DataFrame:
    """Length of stay per visa class: valid stays with avg/min/max, negative and missing departures."""
    stay = _stay()
    valid = stay >= 0
    return (
        _silver(spark, landing)
        .groupBy("i94visa_value")
        .agg(
            F.count_if(valid).alias("stays"),
            F.avg(F.when(valid, stay)).alias("avg_stay"),
            F.min(F.when(valid, stay)).cast("int").alias("min_stay"),
            F.max(F.when(valid, stay)).cast("int").alias("max_stay"),
            F.count_if(stay < 0).alias("negative_stays"),
            F.count_if(F.col("depdate").isNull()).alias("missing_departures"),
        )
    )


def stay_length_by_country(spark: SparkSession, landing: str) -> DataFrame:
    """Exact median stay per country of citizenship, and the share of stays that outlast their permission.

    The share covers stays whose ``dtaddto`` is a real ``mmddyyyy`` day.  The
    median keeps a count per length of stay, so no group's rows are gathered.
    """
    stay = _stay()
    valid = stay >= 0
    until = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_timestamp("dtaddto", F.lit("MMddyyyy")).cast("date"))
    return (
        _silver(spark, landing)
        .groupBy("i94cit_value")
        .agg(
            F.count_if(valid).alias("stays"),
            F.median(F.when(valid, stay)).alias("median_stay"),
            F.avg(F.when(valid, (F.col("depdate") > until).cast("int"))).alias("overstay_share"),
        )
    )


def stay_length_quantiles_by_visa(spark: SparkSession, landing: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile stay per visa class (rank error about 1/``accuracy``).

    ``percentile_approx`` keeps a bounded quantile summary per task and
    merges summaries, so no group is ever sorted in one place.
    """
    stay = _stay()
    quantiles = F.percentile_approx(stay, [0.5, 0.9], accuracy)
    return (
        _silver(spark, landing)
        .where(stay >= 0)
        .groupBy("i94visa_value")
        .agg(F.count(F.lit(1)).alias("stays"), quantiles.alias("__q"))
        .select(
            "i94visa_value",
            "stays",
            F.col("__q")[0].cast("int").alias("median_stay"),
            F.col("__q")[1].cast("int").alias("p90_stay"),
        )
    )


def top_ports_by_month(spark: SparkSession, landing: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest port labels of each arrival month, ties by label.

    The ranking window runs over the monthly per-label counts, so each
    month's partition holds at most one row per port label.
    """
    counts = (
        _silver(spark, landing)
        .groupBy(month_start("arrdate").alias("arrival_month"), "i94port_value")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    order = Window.partitionBy("arrival_month").orderBy(F.col("arrivals").desc(), F.col("i94port_value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("arrival_month", F.col("rank").cast("int"), "i94port_value", "arrivals")
    )


def origin_residence_mismatch(spark: SparkSession, landing: str) -> DataFrame:
    """Travellers whose residence label differs from their citizenship label, per pair."""
    return (
        _silver(spark, landing)
        .where(F.col("i94cit_value") != F.col("i94res_value"))
        .groupBy(F.col("i94cit_value").alias("origin_country"), F.col("i94res_value").alias("resident_country"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )


def gold_unmatched_cities(spark: SparkSession, landing: str) -> DataFrame:
    """Port cities whose arrivals drop out of gold for lack of a demographic row."""
    cities = raw.read_raw(spark, landing, raw.CITY_DEMOGRAPHICS)
    keys = cities.select(fold_case("city").alias("__city"), fold_case("state_code").alias("__state")).distinct()
    counts = (
        _silver(spark, landing)
        .groupBy("application_city", "application_state")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    cond = (fold_case(counts["application_city"]) == F.col("__city")) & (
        fold_case(counts["application_state"]) == F.col("__state")
    )
    return counts.join(bounded_broadcast(keys), cond, "left_anti")


# -- decoding losses -------------------------------------------------------------


def _hit_flags(spark: SparkSession, landing: str) -> DataFrame:
    """Arrivals with, per decoded column, ``__hit_<col>`` TRUE when its code matches."""
    entries = lookup_entries(raw.read_raw(spark, landing, raw.LABEL_FILES))
    lookups = lookups_from_entries(entries)
    rows = row_counts(entries, "lookup")
    df = _arrivals(spark, landing)
    for spec in ARRIVAL_DECODES:
        df = flag_matches(df, spec, lookups[spec.lookup], lookup_rows=rows.get(spec.lookup, 0))
    return df


def decode_loss_summary(spark: SparkSession, landing: str) -> DataFrame:
    """Per decoded column: rows with a NULL code and rows with an unknown code.

    Codes are flagged by left joins against each lookup's distinct codes
    (broadcast, so the facts are not shuffled), then one aggregate counts
    all six columns at once.
    """
    flagged = _hit_flags(spark, landing)
    aggs = []
    for spec in ARRIVAL_DECODES:
        c = spec.column
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & ~F.col(f"__hit_{c}")).alias(f"{c}__unmatched"),
        ]
    wide = flagged.agg(*aggs)
    stack = ", ".join(f"'{s.column}', `{s.column}__null`, `{s.column}__unmatched`" for s in ARRIVAL_DECODES)
    return wide.selectExpr(f"stack({len(ARRIVAL_DECODES)}, {stack}) AS (code_column, null_rows, unmatched_rows)")


def _code_text(c: F.Column, numeric: bool) -> F.Column:
    """A code as text: numbers in decimal form with at least one fractional digit."""
    if not numeric:
        return c
    whole = (c == F.floor(c)) & (F.abs(c) < F.lit(1e15))
    return F.when(whole, F.concat(c.cast("bigint").cast("string"), F.lit(".0"))).otherwise(c.cast("string"))


def unmatched_code_values(spark: SparkSession, landing: str) -> DataFrame:
    """Every unknown non-NULL code value of the six decoded columns with its row count."""
    flagged = _hit_flags(spark, landing)
    slots = F.array(
        *[
            F.struct(
                F.lit(s.column).alias("code_column"),
                F.when(F.col(s.column).isNotNull() & ~F.col(f"__hit_{s.column}"), _code_text(F.col(s.column), s.numeric))
                .alias("code"),
            )
            for s in ARRIVAL_DECODES
        ]
    )
    return (
        flagged.select(F.explode(slots).alias("s"))
        .select("s.*")
        .where(F.col("code").isNotNull())
        .groupBy("code_column", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# -- gold-based --------------------------------------------------------------------


def city_arrival_rate(spark: SparkSession, landing: str) -> DataFrame:
    """Each gold city's arrivals against its population, per 100,000 residents."""
    use_utc(spark)
    pop = F.col("total_city_population")
    return (
        gold_from_raw(spark, landing)
        .groupBy("application_city", "application_state", "total_city_population")
        .agg(F.sum("count").cast("bigint").alias("arrivals"))
        .withColumn(
            "arrivals_per_100k",
            F.when(pop.isNotNull() & (pop != 0), F.col("arrivals") * F.lit(100000.0) / pop),
        )
    )


def gold_state_monthly_rollup(spark: SparkSession, landing: str) -> DataFrame:
    """Gold counts rolled up to state and month, with the number of distinct cities."""
    use_utc(spark)
    groups = gold_from_raw(spark, landing).select(*GOLD_KEYS, "count").distinct()
    return groups.groupBy("application_state", month_start("arrival_date").alias("arrival_month")).agg(
        F.sum("count").cast("bigint").alias("arrivals"),
        F.count_distinct("application_city").alias("cities"),
    )


# -- heavy hitters -------------------------------------------------------------------


def approx_heavy_hitter_ports(spark: SparkSession, landing: str, support: float = 0.01) -> DataFrame:
    """Port codes holding at least ``support`` of all arrivals, with their share.

    Per-port counts are combined inside each task before the shuffle, so
    this costs one pass and a shuffle of at most one row per port per
    task; the shares are then exact, well within any sketch's error.  The
    total comes from a scalar subquery over the same scan.
    """
    df = _arrivals(spark, landing)
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col("i94port").isNotNull()).groupBy("i94port").agg(F.count(F.lit(1)).alias("__n"))
    return counts.select("i94port", (F.col("__n") / total).alias("share")).where(F.col("share") >= support)


def demographics_duplicate_keys(spark: SparkSession, landing: str) -> DataFrame:
    """City, state and group keys held by several demographic rows."""
    return duplicate_keys(raw.read_raw(spark, landing, raw.CITY_DEMOGRAPHICS), ["city", "state", "race"])


def demographics_population_conflicts(spark: SparkSession, landing: str) -> DataFrame:
    """Cities (as the gold join compares them) whose rows disagree on the total population."""
    return (
        raw.read_raw(spark, landing, raw.CITY_DEMOGRAPHICS)
        .groupBy(fold_case("city").alias("city_key"), fold_case("state_code").alias("state_key"))
        .agg(
            F.count_distinct("total_population").alias("populations"),
            F.min("total_population").alias("min_population"),
            F.max("total_population").alias("max_population"),
        )
        .where(F.col("populations") >= 2)
    )


def sas_days_to_dates(spark: SparkSession, landing: str) -> DataFrame:
    """Arrival and departure day numbers with their dates (NULL or NaN gives NULL)."""
    return _arrivals(spark, landing).select(
        "cicid",
        "arrdate",
        epoch_days_to_date("arrdate").alias("arrival_date"),
        "depdate",
        epoch_days_to_date("depdate").alias("departure_date"),
    )


def port_visa_mix(spark: SparkSession, landing: str) -> DataFrame:
    """Share of each visa class among a port label's decoded arrivals, per month of arrival.

    Shows ports whose traveller mix shifts between business, pleasure and
    study.  The per-port monthly total comes from a window over the already
    aggregated counts (at most three visa classes per port and month).
    """
    counts = (
        _silver(spark, landing)
        .groupBy("i94port_value", month_start("arrdate").alias("arrival_month"), "i94visa_value")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    total = F.sum("arrivals").over(Window.partitionBy("i94port_value", "arrival_month"))
    return counts.withColumn("share", F.col("arrivals") / total)


def visa_overstays(spark: SparkSession, landing: str) -> DataFrame:
    """Departures after the admitted-until date, per class of admission.

    ``dtaddto`` holds the admitted-until day as ``MMddyyyy`` (``D/S``, for
    duration of status, and malformed values have none).  Per ``visatype``:
    ``admitted``, rows with an admitted-until day; ``departed``, those with a
    departure day; ``overstays``, those departing after it; ``overstay_rate``
    = overstays / departed; ``avg_overstay_days`` over the overstays.
    """
    until = F.try_to_timestamp(F.col("dtaddto"), F.lit("MMddyyyy")).cast("date")
    departure = epoch_days_to_date("depdate")
    late_days = F.datediff(departure, until)
    df = _arrivals(spark, landing).select("visatype", until.alias("__until"), departure.alias("__dep"), late_days.alias("__late"))
    admitted = F.col("__until").isNotNull()
    departed = admitted & F.col("__dep").isNotNull()
    overstay = departed & (F.col("__late") > 0)
    return (
        df.groupBy("visatype")
        .agg(
            F.count_if(admitted).alias("admitted"),
            F.count_if(departed).alias("departed"),
            F.count_if(overstay).alias("overstays"),
            F.avg(F.when(overstay, F.col("__late"))).alias("avg_overstay_days"),
        )
        .withColumn("overstay_rate", F.when(F.col("departed") > 0, F.col("overstays") / F.col("departed")))
        .select("visatype", "admitted", "departed", "overstays", "overstay_rate", "avg_overstay_days")
    )


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "arrivals_duplicate_cicid",
    "arrivals_distinct_rows",
    "arrivals_drop_incomplete",
    "arrivals_preview",
    "arrivals_stratified_sample",
    "arrival_date_range",
    "arrivals_age_gender_profile",
    "late_filed_arrivals",
    "arrivals_column_profile",
    "table_shapes",
    "normalize_column_names",
    "approx_distinct_travellers_by_port",
    "arrivals_monthly_by_port",
    "departure_match_rate",
    "stay_length_by_visa",
    "stay_length_quantiles_by_visa",
    "top_ports_by_month",
    "origin_residence_mismatch",
    "gold_unmatched_cities",
    "decode_loss_summary",
    "unmatched_code_values",
    "city_arrival_rate",
    "gold_state_monthly_rollup",
    "approx_heavy_hitter_ports",
    "demographics_duplicate_keys",
    "demographics_population_conflicts",
    "sas_days_to_dates",
    "port_visa_mix",
    "visa_overstays",
    "stay_length_by_country",
)
