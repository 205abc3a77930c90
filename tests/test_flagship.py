"""The silver and gold arrivals jobs against their reference SQL."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from layerkit.plans import bronze, gold, oracles, silver
from tests.helpers import assert_matches_sql


def test_silver_arrivals_match_sql(spark, landing, duck):
    df = silver.silver_arrivals_from_raw(spark, landing)
    assert len(df.columns) == 36
    assert_matches_sql(df, duck, oracles.statement("silver_arrivals"))


def test_gold_arrivals_match_sql(spark, landing, duck):
    df = gold.gold_arrivals_build(spark, landing)
    assert_matches_sql(df, duck, oracles.statement("gold_arrivals"))


def test_gold_on_odd_rows_matches_sql(spark, odd_landing, odd_duck):
    assert_matches_sql(gold.gold_from_raw(spark, odd_landing), odd_duck, oracles.statement("gold_arrivals"))


def test_gold_plan_has_one_fact_shuffle_and_no_python(spark, landing):
    plan = gold.gold_from_raw(spark, landing)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # one exchange for the group-by of the facts, one inside the dimension's distinct
    assert plan.count("Exchange hashpartitioning") <= 2


def test_gold_keys_unique_unless_population_conflicts(spark, landing):
    df = gold.gold_from_raw(spark, landing)
    keys = [c for c in df.columns if c not in ("count", "total_city_population")]
    assert df.groupBy(*keys, "total_city_population").count().where(F.col("count") > 1).count() == 0


def test_silver_plan_never_shuffles_the_facts(spark, landing):
    df = silver.silver_arrivals_from_raw(spark, landing)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan
    assert plan.count("BroadcastExchange") >= 6


def test_gold_scan_is_pruned_and_filtered(spark, landing):
    plan = gold.gold_from_raw(spark, landing)._jdf.queryExecution().executedPlan().toString()
    facts_scan = [line for line in plan.splitlines() if "arrivals.parquet" in line][0]
    assert "IsNotNull(i94cit)" in facts_scan
    assert "visatype" not in facts_scan and "admnum" not in facts_scan


def test_changed_labels_show_in_the_same_session(spark, small_landing, tmp_path):
    for name in ("arrivals", "city_demographics"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{small_landing}/{name}.parquet")
    labels = pq.read_table(f"{small_landing}/label_files.parquet").to_pylist()

    def visas(word):
        edited = [{**row, "content": row["content"].replace("Pleasure", word)} for row in labels]
        pq.write_table(pa.Table.from_pylist(edited), tmp_path / "label_files.parquet")
        stored = bronze.bronze_lookups_load(spark, str(tmp_path)).where("lookup = 'i94visa'")
        built = silver.silver_arrivals_from_raw(spark, str(tmp_path)), gold.gold_from_raw(spark, str(tmp_path))
        return {r[0] for r in stored.select("value").collect()}, *[{r[0] for r in df.select("i94visa_value").distinct().collect()} for df in built]

    assert all("Pleasure" in found for found in visas("Pleasure"))
    assert all("Leisure" in found and "Pleasure" not in found for found in visas("Leisure"))
