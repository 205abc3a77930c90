"""A key holding a third of all rows is combined inside each task before any shuffle."""

import datetime as dt

from pyspark.sql import functions as F

from layerkit.operators import broadcast
from layerkit.operators.quality import TableContract, contract_report
from layerkit.plans.gold import gold_arrivals
from layerkit.plans.incremental import upsert_latest
from layerkit.plans.schemas import ARRIVALS

SILVER = (
    "i94cit_value string, i94res_value string, application_state string, application_city string, "
    "arrdate date, i94mode_value string, i94visa_value string"
)


def _hot_silver(spark, n=30_000):
    # Made-up decoded arrivals: one port city holds a third of the rows.
    day = dt.date(2016, 4, 1)
    return spark.range(n).select(
        F.lit("A").alias("i94cit_value"),
        F.lit("B").alias("i94res_value"),
        F.lit("ST").alias("application_state"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 500).cast("string"))).alias(
            "application_city"
        ),
        F.lit(day).alias("arrdate"),
        F.lit("Air").alias("i94mode_value"),
        F.lit("Business").alias("i94visa_value"),
    ).repartition(8)


def test_gold_counts_a_hot_city_without_gathering_its_rows(spark):
    silver = _hot_silver(spark)
    cities = spark.createDataFrame([("hot", "st", 5, "x"), ("C1", "ST", 7, "y")], "city string, state_code string, total_population int, race string")
    gold = gold_arrivals(silver, cities)
    rows = {r.application_city: r["count"] for r in gold.collect()}
    assert rows == {"HOT": 10_000, "C1": silver.where("application_city = 'C1'").count()}
    grouped_plan = gold._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in grouped_plan


def test_quality_check_on_a_hot_key_is_combined_per_task(spark):
    df = _hot_silver(spark).withColumn("k", F.when(F.col("application_city") == "HOT", F.lit("HOT")).otherwise(F.col("application_city")))
    report = contract_report(df, TableContract("t", ("k",), ("k",)))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan
    row = report.first()
    assert row.row_count == 30_000 and row.duplicate_keys == 501


def test_upsert_of_a_hot_record_id_is_one_aggregation(spark):
    # Made-up records: one record id repeated thousands of times with rising filing days.
    base = spark.createDataFrame([], ARRIVALS)
    batch = (
        spark.range(5_000)
        .select(
            *[
                (F.lit(7.0) if f.name == "cicid" else F.lpad(F.col("id").cast("string"), 8, "0") if f.name == "dtadfile" else F.lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in ARRIVALS.fields
            ]
        )
        .repartition(8)
    )
    merged = upsert_latest(base, batch)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and "Window" not in plan
    rows = merged.collect()
    assert len(rows) == 1 and rows[0].dtadfile == "00004999"


def test_few_rows_with_long_texts_or_arrays_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 10_000)

    def hinted(df, **known):
        return "ResolvedHint" in broadcast.bounded_broadcast(df, **known)._jdf.queryExecution().analyzed().toString()

    few = spark.range(10)
    assert hinted(few) and hinted(few.selectExpr("id", "'short' AS `a.b`", "CAST(NULL AS string) AS c")) and hinted(few.selectExpr("'x' AS a").limit(0))
    assert not hinted(few.selectExpr("id", "repeat('x', 2000) AS a"))
    assert not hinted(few.selectExpr("id", "sequence(0, 2000) AS a"))
    assert not hinted(few, max_rows=9) and not hinted(few.selectExpr("'x' AS a"), max_rows=9) and hinted(few, rows=5, max_rows=9)
