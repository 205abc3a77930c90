"""Stream jobs against the same results computed in one batch, including restarts.

Each test writes the arrivals as several landing files, runs a stream over
part of them, stops, adds the rest and restarts from the same checkpoint.
"""

import uuid

import pytest
from pyspark.sql import functions as F

from layerkit.operators.broadcast import row_counts
from layerkit.plans import oracles, silver
from layerkit.plans.silver import lookups_from_entries
from layerkit.session import storage_root
from layerkit.sources.labels import lookup_entries
from layerkit.sources.tables import TableStore
from layerkit.streaming import arrivals as streams
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows


@pytest.fixture()
def run(spark, landing):
    """Folders for one stream run, and a function adding landing files in two waves."""
    base = f"{storage_root(spark)}/stream-tests/{uuid.uuid4().hex}"
    arrivals = spark.read.parquet(f"{landing}/arrivals.parquet")
    # Late records come later: the second wave holds the later file months.
    early = arrivals.where(F.col("i94mon") <= 6)
    late = arrivals.where(F.col("i94mon") > 6)
    waves = [early, late]

    def add_wave(i):
        waves[i].repartition(4).write.mode("append").parquet(f"{base}/landing")

    return {
        "source": f"{base}/landing",
        "table": f"{base}/table",
        "checkpoint": f"{base}/checkpoint",
        "add_wave": add_wave,
    }


def _lookups(spark, landing):
    entries = lookup_entries(spark.read.parquet(f"{landing}/label_files.parquet"))
    return lookups_from_entries(entries), row_counts(entries, "lookup")


def test_bronze_append_is_exactly_once_across_restarts(spark, landing, duck, run):
    store = TableStore(spark, run["table"])
    run["add_wave"](0)
    streams.append_to_bronze(spark, run["source"], store, run["checkpoint"], 2)
    streams.append_to_bronze(spark, run["source"], store, run["checkpoint"], 2)  # restart, nothing new
    run["add_wave"](1)
    streams.append_to_bronze(spark, run["source"], store, run["checkpoint"], 2)
    assert_matches_sql(store.read("bronze", "i94_immigration"), duck, oracles.statement("raw_arrivals"))


def test_dedup_keeps_one_row_per_record_id_across_restarts(spark, landing, run):
    run["add_wave"](0)
    streams.dedup_by_record_id(spark, run["source"], run["table"], run["checkpoint"], 2)
    run["add_wave"](1)
    streams.dedup_by_record_id(spark, run["source"], run["table"], run["checkpoint"], 2)
    out = spark.read.parquet(run["table"])
    arrivals = spark.read.parquet(f"{landing}/arrivals.parquet")
    assert out.count() == out.select("cicid").distinct().count() == arrivals.select("cicid").distinct().count()
    # every emitted row is one of the input rows, unchanged
    assert out.exceptAll(arrivals).count() == 0


def test_running_daily_counts_equal_batch_counts(spark, landing, duck, run):
    store = TableStore(spark, run["table"])
    run["add_wave"](0)
    streams.running_daily_counts(spark, run["source"], store, run["checkpoint"], 2)
    run["add_wave"](1)
    streams.running_daily_counts(spark, run["source"], store, run["checkpoint"], 2)
    assert_matches_sql(streams.current_daily_counts(spark, store), duck, oracles.statement("daily_counts"))


def test_silver_incremental_equals_silver_build(spark, landing, duck, run):
    lookups, rows = _lookups(spark, landing)
    store = TableStore(spark, run["table"])
    run["add_wave"](0)
    streams.silver_incremental(spark, run["source"], lookups, rows, store, run["checkpoint"], 2)
    run["add_wave"](1)
    streams.silver_incremental(spark, run["source"], lookups, rows, store, run["checkpoint"], 2)
    assert_matches_sql(store.read("silver", "i94_immigration"), duck, oracles.statement("silver_arrivals"))


def test_quarantine_and_silver_partition_the_input(spark, landing, duck, run):
    lookups, rows = _lookups(spark, landing)
    store = TableStore(spark, run["table"])
    run["add_wave"](0)
    streams.quarantine_invalid(spark, run["source"], lookups, rows, store, run["checkpoint"], 3)
    run["add_wave"](1)
    streams.quarantine_invalid(spark, run["source"], lookups, rows, store, run["checkpoint"], 3)  # restart
    bad = streams.quarantined(spark, store)
    assert_matches_sql(bad, duck, oracles.statement("quarantine_reasons"))
    good = store.read("silver", "i94_immigration")
    assert_same_rows(spark_rows(good), spark_rows(silver.silver_arrivals_from_raw(spark, landing)))


def _brute_force_alerts(counts):
    """The surge rule evaluated day by day in plain Python."""
    by_port = {}
    for r in counts:
        if r.i94port is not None:
            by_port.setdefault(r.i94port, {})[r.arrival_date.toordinal()] = r.arrivals
    alerts = set()
    for port, days in by_port.items():
        first = min(days)
        for day, n in days.items():
            if day - 28 < first:
                continue
            mean = sum(days.get(d, 0) for d in range(day - 28, day)) / 28.0
            if n >= 20 and n > 3 * mean:
                alerts.add((port, day, n, round(mean, 9)))
    return alerts


def test_surge_alerts_match_brute_force(spark):
    import datetime as dt

    base = dt.date(2016, 1, 1)
    rows = []
    # A steady port with one spike, a port too young for a trailing mean, and a NULL port (made up for the test).
    for i in range(60):
        rows.append((base + dt.timedelta(days=i), "SEA", 50 if i == 45 else (3 if i % 2 else 0)))
    rows.append((base + dt.timedelta(days=10), "NEW", 90))
    rows.append((base + dt.timedelta(days=40), None, 500))
    counts = spark.createDataFrame([r for r in rows if r[2] > 0], streams.DAILY_COUNTS)
    got = {
        (r.i94port, r.arrival_date.toordinal(), r.arrivals, round(r.trailing_mean, 9))
        for r in streams.surge_alerts(counts).collect()
    }
    assert got == _brute_force_alerts(counts.collect())
    assert {p for p, *_ in got} == {"SEA"}


def test_port_surges_stream_equals_batch_rule(spark, landing, run):
    store = TableStore(spark, run["table"])
    run["add_wave"](0)
    streams.port_surge_alerts(spark, run["source"], store, run["checkpoint"], 3)
    run["add_wave"](1)
    streams.port_surge_alerts(spark, run["source"], store, run["checkpoint"], 3)
    counts = streams.current_daily_counts(spark, store)
    expected = _brute_force_alerts(counts.collect())
    got = {
        (r.i94port, r.arrival_date.toordinal(), r.arrivals, round(r.trailing_mean, 9))
        for r in streams.current_alerts(spark, store).collect()
    }
    assert got == expected


def test_surge_rule_matches_sql_on_odd_rows(spark, odd_landing, odd_duck):
    counts = streams._daily_counts(spark.read.parquet(f"{odd_landing}/arrivals.parquet"))
    assert_matches_sql(streams.surge_alerts(counts), odd_duck, oracles.statement("port_surges"))


def test_late_departure_withdraws_an_alert_across_restarts(spark, tmp_path):
    base = str(tmp_path)
    store = TableStore(spark, f"{base}/table")

    def deliver(folder, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/{folder}")

    def overdue():
        streams.follow_departures(spark, f"{base}/admissions", f"{base}/departures", store, f"{base}/checkpoint", 1)
        return sorted((r.cicid, r.days_over) for r in streams.overdue_departures(spark, store, "2016-12-31").collect())

    day = 20454.0  # 2016-01-01
    deliver("admissions", [(1.0, "12012016"), (2.0, "12212016"), (3.0, "D/S"), (4.0, "12312016"), (5.0, "13402016"), (6.0, None)], streams.ADMISSIONS)
    deliver("departures", [(7.0, day + 10), (2.0, day + 400)], streams.DEPARTURES)  # 7 leaves before its admission is known
    assert overdue() == [(1.0, 30), (2.0, 10)]
    assert overdue() == [(1.0, 30), (2.0, 10)]  # restart, nothing new
    deliver("admissions", [(7.0, "02012016"), (8.0, "12302016")], streams.ADMISSIONS)
    deliver("departures", [(1.0, day + 340.7)], streams.DEPARTURES)
    assert overdue() == [(2.0, 10), (8.0, 1)]
