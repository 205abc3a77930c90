"""Sketches, sampling, models and incremental jobs: laws and brute-force comparisons."""

import datetime as dt
import math
import uuid
from functools import reduce
from pathlib import Path

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.plans import arrival_reports as ar
from layerkit.plans import incremental, models, oracles, patterns, silver
from layerkit.plans.gold import gold_arrivals
from layerkit.session import storage_root
from layerkit.sources.tables import TableStore
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows


def test_distinct_travellers_within_five_percent(spark, landing):
    est = {r.i94port_value: r.travellers for r in ar.approx_distinct_travellers_by_port(spark, landing).collect()}
    exact = {
        r.i94port_value: r.n
        for r in silver.silver_arrivals_from_raw(spark, landing)
        .groupBy("i94port_value")
        .agg(F.count_distinct("admnum").alias("n"))
        .collect()
    }
    assert est.keys() == exact.keys()
    for label, n in exact.items():
        assert abs(est[label] - n) <= 0.05 * n, (label, est[label], n)


def test_heavy_hitters_cover_every_port_above_the_support(spark, landing):
    arrivals = spark.read.parquet(f"{landing}/arrivals.parquet")
    total = arrivals.count()
    exact = {r.i94port: r["count"] / total for r in arrivals.groupBy("i94port").count().collect() if r.i94port}
    got = {r.i94port: r.share for r in ar.approx_heavy_hitter_ports(spark, landing).collect()}
    assert {p for p, s in exact.items() if s >= 0.011} <= got.keys()
    assert all(exact[p] >= 0.009 and abs(got[p] - exact[p]) <= 0.001 for p in got)
    assert max(exact, key=exact.get) in got


def test_stay_quantiles_within_one_percent_in_rank(spark, landing):
    got = {r.i94visa_value: r for r in ar.stay_length_quantiles_by_visa(spark, landing).collect()}
    s = silver.silver_arrivals_from_raw(spark, landing).select(
        "i94visa_value", F.datediff("depdate", "arrdate").alias("stay")
    )
    stays = {}
    for r in s.where("stay >= 0").collect():
        stays.setdefault(r.i94visa_value, []).append(r.stay)
    assert got.keys() == stays.keys()
    for label, values in stays.items():
        values = np.sort(np.array(values))
        n = len(values)
        assert got[label].stays == n
        for q, v in ((0.5, got[label].median_stay), (0.9, got[label].p90_stay)):
            assert np.sum(values <= v) >= (q - 0.01) * n and np.sum(values < v) <= (q + 0.01) * n


def test_stratified_sample_obeys_its_laws(spark, landing):
    arrivals = spark.read.parquet(f"{landing}/arrivals.parquet")
    first = ar.arrivals_stratified_sample(spark, landing, seed=11)
    again = ar.arrivals_stratified_sample(spark, landing, seed=11)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")  # other file splits, same rows
    try:
        again = spark.createDataFrame(again.collect(), again.schema)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert first.exceptAll(arrivals).count() == 0
    assert sorted(map(tuple, first.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
    sizes = {r.i94visa: r["count"] for r in arrivals.groupBy("i94visa").count().collect()}
    taken = {r.i94visa: r["count"] for r in first.groupBy("i94visa").count().collect()}
    for visa, rate in ar.VISA_SAMPLE_RATES.items():
        n, k = sizes.get(visa, 0), taken.get(visa, 0)
        spread = 4 * math.sqrt(n * rate * (1 - rate)) + 1
        assert n * rate - spread <= k <= n * rate + spread
    assert set(taken) <= set(ar.VISA_SAMPLE_RATES)


def test_preview_is_the_first_rows_by_record_id(spark, landing):
    got = [r.cicid for r in ar.arrivals_preview(spark, landing, 10).collect()]
    ids = sorted(r.cicid for r in spark.read.parquet(f"{landing}/arrivals.parquet").select("cicid").collect())
    assert sorted(got) == ids[:10]


def _monthly_folder(spark, landing):
    """The arrivals written as monthly files (one folder per i94mon), as they would land."""
    folder = f"{storage_root(spark)}/monthly-{uuid.uuid4().hex}"
    spark.read.parquet(f"{landing}/arrivals.parquet").write.partitionBy("i94mon").parquet(folder)
    return folder


def test_monthly_batches_come_in_month_order_with_all_columns(spark, small_landing):
    batches = incremental.monthly_batches(spark, _monthly_folder(spark, small_landing))
    months = [m for m, _ in batches]
    assert months == sorted(months) and len(months) >= 2
    arrivals = spark.read.parquet(f"{small_landing}/arrivals.parquet")
    assert all(b.columns == arrivals.columns for _, b in batches)
    assert sum(b.count() for _, b in batches) == arrivals.count()


def test_upsert_keeps_latest_version_once(spark, small_landing):
    store = TableStore(spark, f"{storage_root(spark)}/upsert-{uuid.uuid4().hex}")
    out = incremental.upsert_monthly_files(spark, _monthly_folder(spark, small_landing), store, "by_cicid")
    arrivals = spark.read.parquet(f"{small_landing}/arrivals.parquet")
    assert out.count() == out.select("cicid").distinct().count() == arrivals.select("cicid").distinct().count()
    latest = arrivals.groupBy("cicid").agg(F.max("dtadfile").alias("latest"))
    joined = out.join(latest, "cicid")
    assert joined.where(~F.col("dtadfile").eqNullSafe(F.col("latest"))).count() == 0
    assert out.exceptAll(arrivals).count() == 0


def test_upsert_replay_changes_nothing(spark, small_landing):
    arrivals = spark.read.parquet(f"{small_landing}/arrivals.parquet")
    batch = arrivals.where("i94mon = 4")
    once = incremental.upsert_latest(batch.limit(0), batch)
    twice = incremental.upsert_latest(once, batch)
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_corrected_file_leaves_nothing_of_the_withdrawn_one(spark, landing):
    root = f"{storage_root(spark)}/incremental-{uuid.uuid4().hex}"
    labels, cities = (spark.read.parquet(f"{landing}/{t}.parquet") for t in ("label_files", "city_demographics"))
    job = incremental.GoldIncrementalRefresh(spark, root, labels, cities, keep_silver=True)
    files = dict(incremental.monthly_batches(spark, _monthly_folder(spark, landing)))
    job.apply_file(files[3.0], "m03")
    first_days = {r[0] for r in job.gold().select("arrival_date").distinct().collect()}
    job.apply_file(files[4.0], "m04")
    stored = {p.name: sorted(f.stat().st_mtime_ns for f in p.iterdir()) for p in Path(job.gold_path).iterdir() if p.is_dir()}

    # The corrected file of April holds its first ten days only.
    corrected = files[4.0].where("arrdate < 20545 + 10")
    touched = job.apply_file(corrected, "m04")
    left = files[3.0].unionByName(corrected)
    expected = gold_arrivals(silver.silver_arrivals(left, job.lookups), cities)
    assert_same_rows(spark_rows(job.gold()), spark_rows(expected))
    assert job.silver().count() == silver.silver_arrivals(left, job.lookups).count()
    assert dt.date(2016, 4, 20) in touched and dt.date(2016, 4, 20) not in {r.arrival_date for r in job.gold().collect()}
    # Dates that neither delivery of April touches keep their files.
    kept = [d for d in first_days if d not in touched]
    assert kept and all(
        sorted(f.stat().st_mtime_ns for f in (Path(job.gold_path) / f"arrival_date={d}").iterdir()) == stored[f"arrival_date={d}"] for d in kept
    )
    job.apply_file(corrected, "m04")  # delivered again
    assert_same_rows(spark_rows(job.gold()), spark_rows(expected))
    job.close()


def test_incremental_gold_equals_full_rebuild(spark, landing, duck):
    root = f"{storage_root(spark)}/incremental-{uuid.uuid4().hex}"
    gold = incremental.refresh_gold_from_monthly_files(spark, _monthly_folder(spark, landing), landing, root)
    assert_matches_sql(gold, duck, oracles.statement("gold_arrivals"))


def test_sketched_travellers_follow_the_files_in_force(spark, landing):
    store = TableStore(spark, f"{storage_root(spark)}/sketches-{uuid.uuid4().hex}")
    folder = _monthly_folder(spark, landing)
    files = dict(incremental.monthly_batches(spark, folder))
    estimated = incremental.estimate_returning_travellers(spark, folder, store, "travellers")
    exact = patterns.returning(spark.read.parquet(f"{landing}/arrivals.parquet"))
    assert exact.where("returned > 0").count() > 0
    # Months this small are exact.
    assert_same_rows(spark_rows(estimated.drop("standard_error")), spark_rows(exact))
    assert estimated.where("standard_error != 0").count() == 0

    # A corrected file for one month arrives alone; the others are not read again.
    corrected, delivery = files[4.0].where("arrdate < 20545 + 10"), f"{storage_root(spark)}/monthly-{uuid.uuid4().hex}"
    corrected.write.partitionBy("i94mon").parquet(delivery)
    estimated = incremental.estimate_returning_travellers(spark, delivery, store, "travellers")
    in_force = reduce(DataFrame.unionByName, [corrected, *(rows for month, rows in files.items() if month != 4.0)])
    assert_same_rows(spark_rows(estimated.drop("standard_error")), spark_rows(patterns.returning(in_force)))


def test_forecast_beats_repeating_last_week(spark, landing):
    fc = models.daily_arrivals_forecast(spark, landing)
    counts = models.daily_port_counts(spark.read.parquet(f"{landing}/arrivals.parquet"))
    rows = fc.join(counts, ["i94port", "arrival_date"], "left").fillna(0, ["arrivals"])
    last_week = counts.where("arrival_date between date'2016-10-25' and date'2016-10-31'").select(
        "i94port", F.dayofweek("arrival_date").alias("dow"), F.col("arrivals").alias("naive")
    )
    scored = rows.withColumn("dow", F.dayofweek("arrival_date")).join(last_week, ["i94port", "dow"], "left")
    scored = scored.fillna(0, ["naive"])
    ours, naive = scored.agg(
        F.avg(F.abs(F.col("forecast") - F.col("arrivals"))), F.avg(F.abs(F.col("naive") - F.col("arrivals")))
    ).first()
    assert fc.count() == 20 * 61 and fc.where("forecast < 0").count() == 0
    assert ours <= naive, (ours, naive)


def test_classifier_beats_visatype_rates(spark, landing):
    scored = models.departure_match_classifier(spark, landing)
    examples = models._match_examples(spark.read.parquet(f"{landing}/arrivals.parquet"))
    cutoff = F.to_date(F.lit(models.TRAIN_UNTIL))
    train, test = examples.where(F.col("arrival") <= cutoff), examples.where(F.col("arrival") > cutoff)
    base = test.join(train.groupBy("visatype").agg(F.avg("label").alias("b")), "visatype", "left").fillna(0.0, ["b"])
    auc_base = BinaryClassificationEvaluator(rawPredictionCol="b", labelCol="label").evaluate(base)
    mine = test.join(scored, "cicid")
    assert mine.count() == test.count() == scored.count()
    assert scored.where("probability < 0 or probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(mine)
    assert auc >= auc_base, (auc, auc_base)


def test_clusters_obey_the_laws(spark):
    # Invented monthly profiles: three warm, three cold and two mild stations.
    rows = []
    for i, base in enumerate([25, 26, 27, 0, 1, 2, 12, 13]):
        rows.append((f"S{i}", "1N", "1W", *[float(base + m % 3) for m in range(12)]))
    profiles = spark.createDataFrame(rows, ["city", "latitude", "longitude", *[f"m{m}" for m in range(1, 13)]])
    out = {r.city: r.cluster for r in models.climate_clusters(profiles, 4).collect()}
    _check_cluster_laws(rows, out, 4)


def test_station_clusters_obey_the_laws(spark, landing):
    profiles = models.monthly_profiles(
        silver.silver_temperatures(
            spark.read.parquet(f"{landing}/city_temperatures.parquet").toDF(
                "dt", "averagetemperature", "averagetemperatureuncertainty", "city", "country", "latitude", "longitude"
            )
        )
    )
    rows = [tuple(r) for r in profiles.collect()]
    out = {r.city: r.cluster for r in models.station_climate_clusters(spark, landing).collect()}
    _check_cluster_laws(rows, out, min(4, len(rows)))


def _check_cluster_laws(rows, assignment, k):
    vectors = {r[0]: np.array(r[3:], dtype=float) for r in rows}
    assert set(assignment.values()) == set(range(k))
    centroids = [np.mean([vectors[c] for c, a in assignment.items() if a == i], axis=0) for i in range(k)]
    for city, cluster in assignment.items():
        d = [float(np.sum((vectors[city] - c) ** 2)) for c in centroids]
        assert cluster == int(np.argmin(d)), (city, d)
    januaries = [c[0] for c in centroids]
    assert januaries == sorted(januaries)
