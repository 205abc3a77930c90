"""Invariants linking the layers: nothing is lost or invented between silver and gold."""

from pyspark.sql import functions as F

from layerkit.plans import arrival_reports as ar
from layerkit.plans import gold, silver
from layerkit.sources.labels import lookup_entries


def _codes_unique(spark, landing):
    entries = lookup_entries(spark.read.parquet(f"{landing}/label_files.parquet"))
    return entries.groupBy("lookup", "code").count().where("count > 1").count() == 0


def test_silver_rows_are_the_arrivals_whose_six_codes_all_match(spark, landing):
    assert _codes_unique(spark, landing)
    flagged = ar._hit_flags(spark, landing)
    all_match = flagged.where(" AND ".join(f"__hit_{c}" for c in ("i94cit", "i94res", "i94port", "i94mode", "i94addr", "i94visa")))
    assert all_match.count() == silver.silver_arrivals_from_raw(spark, landing).count()
    losses = {r.code_column: r.null_rows + r.unmatched_rows for r in ar.decode_loss_summary(spark, landing).collect()}
    arrivals = spark.read.parquet(f"{landing}/arrivals.parquet").count()
    assert max(losses.values()) <= arrivals - all_match.count() <= sum(losses.values())


def test_gold_counts_add_up_to_matched_silver_rows(spark, landing):
    s = silver.silver_arrivals_from_raw(spark, landing)
    cities = spark.read.parquet(f"{landing}/city_demographics.parquet")
    pops = cities.groupBy(F.lower("city").alias("c"), F.lower("state_code").alias("s")).agg(
        F.count_distinct("total_population").alias("p")
    )
    matched = s.join(pops, (F.lower("application_city") == F.col("c")) & (F.lower("application_state") == F.col("s")))
    # A city with k populations appears k times in gold, each with the full count.
    expected = matched.agg(F.sum("p")).first()[0]
    assert gold.gold_from_raw(spark, landing).agg(F.sum("count")).first()[0] == expected


def test_gold_without_population_conflicts_has_unique_keys(spark, landing):
    g = gold.gold_from_raw(spark, landing)
    keys = [c for c in g.columns if c not in ("count", "total_city_population")]
    conflicted = ar.demographics_population_conflicts(spark, landing)
    clean = g.join(
        conflicted,
        (F.lower("application_city") == F.col("city_key")) & (F.lower("application_state") == F.col("state_key")),
        "left_anti",
    )
    assert clean.groupBy(*keys).count().where("count > 1").count() == 0
