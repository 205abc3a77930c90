"""Loads, promotions, quality gates, the layered refresh and the table store."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from layerkit.operators.quality import QualityGateError, TableContract, contract_report, enforce
from layerkit.plans import arrival_reports as ar
from layerkit.plans import bronze, gold, oracles, refresh, silver, weather
from layerkit.plans.schemas import ARRIVALS, LOOKUP
from layerkit.session import storage_root
from layerkit.sources import tables
from layerkit.sources.tables import KEEP_VERSIONS, SchemaMismatchError, TableStore
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows

SQL_CASES = [
    (bronze.bronze_arrivals_load, "raw_arrivals"),
    (bronze.bronze_demographics_load, "raw_demographics"),
    (bronze.bronze_temperatures_load, "bronze_temperatures"),
    (bronze.bronze_airports_load, "raw_airports"),
    (silver.silver_demographics_promote, "raw_demographics"),
    (silver.silver_airports_promote, "raw_airports"),
    (refresh.bronze_quality_gate, "bronze_quality_gate"),
    (refresh.silver_quality_gate, "silver_quality_gate"),
    (refresh.gold_quality_gate, "gold_quality_gate"),
    (refresh.daily_layer_refresh, "daily_layer_refresh"),
    (refresh.table_contract_report, "table_contract_report"),
    (ar.arrivals_column_profile, "arrivals_column_profile"),
    (ar.normalize_column_names, "normalize_column_names"),
    (ar.sas_days_to_dates, "sas_days_to_dates"),
    (weather.historic_timestamp_roundtrip, "raw_temperatures"),
    (gold.gold_documented_publish, "gold_arrivals"),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[f"{j.__name__}" for j, _ in SQL_CASES])
def test_job_matches_sql(spark, landing, duck, job, sql):
    assert_matches_sql(job(spark, landing), duck, oracles.statement(sql))


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[f"{j.__name__}" for j, _ in SQL_CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_landing, odd_duck, job, sql):
    assert_matches_sql(job(spark, odd_landing), odd_duck, oracles.statement(sql))


def test_bronze_lookups_match_sql(spark, landing, duck):
    df = bronze.bronze_lookups_load(spark, landing)
    assert_matches_sql(df, duck, oracles.statement("lookup_entries"))


def test_rerun_replaces_instead_of_appending(spark, small_landing):
    first = bronze.bronze_arrivals_load(spark, small_landing).count()
    second = bronze.bronze_arrivals_load(spark, small_landing).count()
    assert first == second == spark.read.parquet(f"{small_landing}/arrivals.parquet").count()


def test_documented_gold_keeps_descriptions_after_write(spark, small_landing):
    df = gold.gold_documented_publish(spark, small_landing)
    for field in df.schema.fields:
        assert field.metadata.get("comment"), field.name


def test_historic_timestamps_keep_their_day(spark, landing):
    back = weather.historic_timestamp_roundtrip(spark, landing)
    old = back.where(F.year("dt") < 1800).select(F.date_format("dt", "yyyy-MM-dd HH:mm:ss").alias("s"))
    days = {r.s for r in old.collect()}
    assert days and all(s.endswith("-01 00:00:00") for s in days)


# -- the table store -----------------------------------------------------------------


@pytest.fixture()
def store(spark):
    return TableStore(spark, f"{storage_root(spark)}/store-{uuid.uuid4().hex}")


def test_uncommitted_version_is_ignored(spark, store):
    store.overwrite(spark.range(3), "bronze", "t")
    # A stopped writer leaves a version folder without its commit marker.
    spark.range(100).write.parquet(store.path("bronze", "t") + "/v99999999999999999999-stopped")
    fs, p = store._fs(store.path("bronze", "t") + "/v99999999999999999999-stopped/_SUCCESS")
    fs.delete(p, False)
    assert store.read("bronze", "t").count() == 3
    assert store.overwrite(spark.range(5), "bronze", "t").count() == 5
    assert store.read("bronze", "t").count() == 5


def test_schema_change_is_refused(spark, store):
    store.overwrite(spark.range(3), "bronze", "t")
    with pytest.raises(SchemaMismatchError):
        store.overwrite(spark.range(3).selectExpr("cast(id as string) as id"), "bronze", "t")


def test_create_empty_leaves_existing_tables(spark, store):
    assert store.create_empty(LOOKUP, "bronze", "i94mode") is False
    assert store.read("bronze", "i94mode").count() == 0
    store.overwrite(spark.createDataFrame([("1", "Air")], LOOKUP), "bronze", "i94mode")
    assert store.create_empty(LOOKUP, "bronze", "i94mode") is True
    assert store.read("bronze", "i94mode").count() == 1


def test_empty_tables_create_twice(spark, small_landing):
    refresh.empty_tables_create(spark, small_landing)
    second = {r.table_name: r.existed for r in refresh.empty_tables_create(spark, small_landing).collect()}
    assert len(second) == 9 and all(second.values())


# -- contracts -------------------------------------------------------------------------


def test_contract_on_empty_table_reports_zeros_and_fails(spark):
    df = spark.createDataFrame([], ARRIVALS)
    row = contract_report(df, TableContract("t", ("cicid",), ("cicid",))).collect()[0]
    assert (row.row_count, row.incomplete_rows, row.duplicate_keys, row.passed) == (0, 0, 0, False)


def test_two_null_keys_are_duplicates_and_nan_is_missing(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (3.0, float("nan"))], "k double, v double")
    row = contract_report(df, TableContract("t", ("v",), ("k",))).collect()[0]
    assert (row.row_count, row.incomplete_rows, row.duplicate_keys, row.passed) == (3, 1, 1, False)
    with pytest.raises(QualityGateError) as failure:
        enforce(contract_report(df, TableContract("t", ("v",), ("k",))), "bronze")
    assert failure.value.failing == ["t"]


# -- the layered refresh -----------------------------------------------------------------


@pytest.fixture(scope="module")
def clean_landing(spark, tmp_path_factory):
    """The sf0.001 tables with repeated keys removed, so that every gate passes."""
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path_factory.mktemp("clean"))
    arrivals = spark.read.parquet(f"{src}/arrivals.parquet").dropDuplicates(["cicid"])
    cities = spark.read.parquet(f"{src}/city_demographics.parquet")
    conflicting = (
        cities.groupBy(F.lower("city").alias("c"), F.lower("state_code").alias("s"))
        .agg(F.count_distinct("total_population").alias("p"))
        .where("p > 1")
    )
    cities = cities.join(conflicting, (F.lower("city") == F.col("c")) & (F.lower("state_code") == F.col("s")), "left_anti")
    cities = cities.dropDuplicates(["city", "state", "race"])
    arrivals.write.parquet(f"{out}/arrivals.parquet")
    cities.write.parquet(f"{out}/city_demographics.parquet")
    for name in ("label_files", "city_temperatures", "airport_codes"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{out}/{name}.parquet")
    return out


def test_failing_bronze_stops_before_silver(spark, small_landing, store):
    result = refresh.refresh_layers(spark, small_landing, store)
    assert result.failed_layer == "bronze"
    assert {r["layer"] for r in result.reports} == {"bronze"} and len(result.reports) == 9
    assert not store.exists("silver", "i94_immigration")
    assert not store.exists("gold", "grouped_immigration_data")


def test_clean_refresh_runs_all_layers_and_is_idempotent(spark, clean_landing, store):
    first = refresh.refresh_layers(spark, clean_landing, store)
    assert first.succeeded, first.reports
    assert [r["layer"] for r in first.reports] == ["bronze"] * 9 + ["silver"] * 4 + ["gold"]
    gold_rows = spark_rows(store.read("gold", "grouped_immigration_data"))
    second = refresh.refresh_layers(spark, clean_landing, store)
    assert second.reports == first.reports
    assert_same_rows(spark_rows(store.read("gold", "grouped_immigration_data")), gold_rows)


def test_resume_from_gold_reuses_stored_silver(spark, clean_landing, store):
    full = refresh.refresh_layers(spark, clean_landing, store)
    resumed = refresh.refresh_layers(spark, clean_landing, store, start_layer="gold")
    assert resumed.reports == [r for r in full.reports if r["layer"] == "gold"]


def test_failing_silver_keeps_previous_gold(spark, clean_landing, small_landing, store):
    assert refresh.refresh_layers(spark, clean_landing, store).succeeded
    before = spark_rows(store.read("gold", "grouped_immigration_data"))
    refresh.write_layer(spark, small_landing, store, "bronze")
    result = refresh.refresh_layers(spark, small_landing, store, start_layer="silver")
    assert result.failed_layer == "silver"
    assert_same_rows(spark_rows(store.read("gold", "grouped_immigration_data")), before)


def test_concurrent_writers_of_one_table_each_commit_a_version(spark, store):
    from layerkit.plans.concurrency import run_concurrently

    results = run_concurrently([lambda i=i: store.overwrite(spark.range(i + 1), "bronze", "t").count() for i in range(4)])
    assert sorted(results) == [1, 2, 3, 4]
    assert len(store.versions("bronze", "t")) == 4


def test_versions_do_not_pile_up(spark, store):
    for i in range(12):
        store.overwrite(spark.range(i), "bronze", "t")
    assert len(store.versions("bronze", "t")) == KEEP_VERSIONS
    assert store.read("bronze", "t").count() == 11


def test_pruning_keeps_the_newest_versions_of_all_applications(spark, store):
    quiet = TableStore(spark, store.root, keep_versions=None)
    for i in range(3):
        quiet.overwrite(spark.range(i), "gold", "t")
    earlier = quiet.committed_versions("gold", "t")
    tables._written.clear()  # what these versions look like to the next application
    for i in range(3, 7):
        quiet.overwrite(spark.range(i), "gold", "t")
    assert len(quiet.versions("gold", "t")) == 7

    left = quiet.prune("gold", "t", 3)
    assert [v.rpartition("/")[2] for v in left] == [v.rpartition("/")[2] for v in earlier]
    newest = quiet.committed_versions("gold", "t")[:3]
    assert len(quiet.versions("gold", "t")) == 3 + len(left)
    assert [spark.read.parquet(v).count() for v in newest] == [6, 5, 4] and quiet.read("gold", "t").count() == 6
    assert quiet.prune("gold", "t", 3) == left and quiet.committed_versions("gold", "t")[:3] == newest
    with pytest.raises(ValueError):
        quiet.prune("gold", "t", 0)


def test_appends_cost_the_same_however_many_came_before(spark, store, monkeypatch):
    calls, fs = [], TableStore._fs
    monkeypatch.setattr(TableStore, "_fs", lambda self, path: calls.append(path) or fs(self, path))
    costs = []
    for i in range(30):
        calls.clear()
        store.append(spark.range(i, i + 1), "bronze", "t", f"run-{i}")
        costs.append(len(calls))
    assert len(set(costs[1:])) == 1
    store.append(spark.range(7, 8), "bronze", "t", "run-7")  # a repeated batch
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == list(range(30))


def test_table_replaced_during_an_append_keeps_the_batch(spark, store, monkeypatch):
    store.overwrite(spark.range(3), "bronze", "t")
    save, interrupted = TableStore._save, []

    def replaced_meanwhile(self, writer, partition_by, target):
        save(self, writer, partition_by, target)
        if "_appended" in target and not interrupted:
            interrupted.append(target)
            self.overwrite(spark.range(10, 12), "bronze", "t")

    monkeypatch.setattr(TableStore, "_save", replaced_meanwhile)
    store.append(spark.range(100, 101), "bronze", "t", "run-0")
    assert sorted(r.id for r in store.read("bronze", "t").collect()) == [10, 11, 100]


def test_weather_join_by_hand(spark):
    import datetime as dt

    day, other = dt.date(2016, 3, 1), dt.date(2016, 3, 2)
    counts = spark.createDataFrame(
        [("Boston", day, 5, 100), ("Boston", day, 5, 200), ("BOSTON", other, 7, 100), ("Reno", day, 2, None), (None, day, 1, None)],
        "application_city string, arrival_date date, count long, total_city_population int",
    )
    noon, midnight = dt.datetime(2016, 3, 1, 12, tzinfo=dt.timezone.utc), dt.datetime(2016, 3, 1, tzinfo=dt.timezone.utc)
    readings = spark.createDataFrame(
        [("boston", midnight, 1.5), ("Boston", midnight, 1.5), ("Boston", noon, 9.0), ("RENO", midnight, float("nan")), ("Reno", midnight, 4.0)],
        "city string, dt timestamp, averagetemperature double",
    )
    # Two populations and two equal readings give one row; a NaN reading is kept; other days and unknown cities go.
    expected = [("Boston", day, 5, 1.5), ("Reno", day, 2, float("nan")), ("Reno", day, 2, 4.0)]
    assert_same_rows(spark_rows(gold.gold_arrivals_with_weather(counts, readings)), expected)
