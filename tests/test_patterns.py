"""Nearest stations, latest readings, frequent combinations and level changes against brute force."""

import datetime as dt
import itertools
import math
import random
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame

from layerkit.operators.asof import latest_reading
from layerkit.plans import patterns, weather
from layerkit.sources.tables import TableStore


def test_latest_reading_by_hand(spark):
    readings = [("a", 1, 10.0), ("a", 5, 50.0), ("a", 5, 51.0), ("b", 3, 30.0)]
    moments = [("a", 0), ("a", 1), ("a", 4), ("a", 5), ("a", 99), ("b", 2), ("c", 9)]
    found = latest_reading(
        spark.createDataFrame(moments, "k string, day int"), spark.createDataFrame(readings, "k string, read int, v double"),
        ["k"], "day", "read", ["v"],
    )
    assert sorted(map(tuple, found.collect())) == [("a", 1, 1, 10.0), ("a", 4, 1, 10.0), ("a", 5, 5, 51.0), ("a", 99, 5, 51.0)]


def _km(lat1, lon1, lat2, lon2):
    a, b, c, d = np.radians(lat1), np.radians(lon1), np.radians(lat2), np.radians(lon2)
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(1, np.sin((c - a) / 2) ** 2 + np.cos(a) * np.cos(c) * np.sin((d - b) / 2) ** 2)))


def test_airports_get_the_nearest_reporting_station(spark, tmp_path):
    rng = random.Random(4)
    months = [dt.datetime(2016, m, 1, tzinfo=dt.timezone.utc) for m in (1, 2, 3)]
    stations = [(f"S{i % 50}", "X", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    stations += [("Twin", "A", 10.0, 179.99), ("Twin", "B", 10.0, 179.99), ("Pole", "X", 89.9, 5.0)]

    def text(lat, lon):
        return f"{abs(lat):.2f}{'S' if lat < 0 else 'N'}", f"{abs(lon):.2f}{'W' if lon < 0 else 'E'}"

    readings = []
    for month, (city, country, lat, lon) in itertools.product(months, stations):
        value = rng.choice([1.5, 2.5, None, float("nan")]) if month == months[0] else 3.5 if city == "Pole" or month == months[1] else None
        readings.append((month, value, None, city, country, *text(lat, lon)))
    readings.append((months[0], 9.0, None, "Nowhere", "X", "north", "12E"))
    airports = [(f"A{i}", f"{rng.uniform(-180, 180):.3f}, {rng.uniform(-90, 90):.3f}") for i in range(200)]
    airports += [("DATELINE", "-179.99, 10.0"), ("SOUTH", "0, -90"), ("BAD", "12.5"), ("FAR", "500, 10"), ("NONE", None)]
    got = weather.airport_temperatures(
        spark.createDataFrame(airports, "ident string, coordinates string"),
        spark.createDataFrame(readings, "dt timestamp, AverageTemperature double, u double, City string, Country string, Latitude string, Longitude string"),
        TableStore(spark, str(tmp_path)),
    )
    expected = {}
    for ident, position in airports[:202]:
        lon, lat = map(float, position.split(","))
        for month in months:
            near = []
            for at, value, _, city, country, a, b in readings[:-1]:
                if at == month and value is not None and not math.isnan(value):
                    there = float(a[:-1]) * (-1 if a[-1] == "S" else 1), float(b[:-1]) * (-1 if b[-1] == "W" else 1)
                    near.append((_km(lat, lon, *there), city, country, value))
            expected[ident, month.date()] = min(near)
    rows = {(r.ident, r.dt.date()): (r.distance_km, r.station_city, r.station_country, r.average_temperature) for r in got.collect()}
    assert rows.keys() == expected.keys()
    for key, (distance, *station) in expected.items():
        assert rows[key][0] == pytest.approx(distance, abs=1e-6) and list(rows[key][1:]) == station
    assert rows["DATELINE", months[1].date()][1:3] == ("Twin", "A")


def test_frequent_patterns_match_brute_force(spark):
    rng = random.Random(8)
    rows = [(rng.choice([1.0, 2.0, None, float("nan")]), rng.choice("xxxxy") if i % 9 else None, float(i % 40), i % 3 == 0) for i in range(900)]
    got = patterns.frequent_patterns(spark.createDataFrame(rows, "a double, b string, c double, hit boolean"), ("a", "b", "c"), "hit", 5)
    plain = [tuple("nan" if v != v else v for v in row) for row in rows]
    hits, total = Counter(), Counter()
    for *values, hit in plain:
        for fixed in range(1, 8):
            key = (fixed, *[v if fixed >> i & 1 else None for i, v in enumerate(values)])
            total[key] += 1
            hits[key] += hit
    expected = {k: (n, total[k]) for k, n in hits.items() if n * 100 >= 5 * sum(r[3] for r in rows)}
    assert {tuple("nan" if v != v else v for v in r[:4]): (r.hits, r.total) for r in got.collect()} == expected
    assert len(expected) > 10


def _cheapest(counts, min_days, penalty):
    """Least cost over all divisions, by trying each of them."""
    n = len(counts)
    v = sum((b - a) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) / 2
    best = math.inf
    for k in range(n // min_days):
        for cuts in itertools.combinations(range(min_days, n - min_days + 1), k):
            parts = [counts[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            if min(map(len, parts)) >= min_days:
                best = min(best, sum(float(np.var(p)) * len(p) + penalty * v for p in parts))
    return best


def test_level_periods_are_the_cheapest():
    rng = random.Random(3)
    for _ in range(60):
        levels = [rng.choice([0, 4, 9]) for _ in range(4)]
        counts = np.array([levels[i // 4] + rng.randint(0, 3) for i in range(16)], float)
        v = float(np.mean(np.diff(counts) ** 2)) / 2
        found = patterns.level_periods(counts, 3, 2.0)
        assert found[0][0] == 0 and found[-1][1] == 15 and all(a[1] + 1 == b[0] for a, b in zip(found, found[1:]))
        cost = sum(float(np.var(counts[a : b + 1])) * (b - a + 1) + 2.0 * v for a, b in found)
        assert cost == pytest.approx(_cheapest(counts.tolist(), 3, 2.0)) and min(b - a for a, b in found) >= 2
    assert patterns.level_periods(np.full(366, 7.0), 28, 17.0) == [(0, 365)]


def test_port_levels_cover_the_year(spark, landing):
    rows = patterns.port_level_changes(spark, landing).collect()
    ports = {r[0] for r in spark.read.parquet(f"{landing}/arrivals.parquet").where("i94port is not null and arrdate >= 20454").select("i94port").distinct().collect()}
    by_port = {}
    for r in sorted(rows, key=lambda r: (r.i94port, r.first_day)):
        by_port.setdefault(r.i94port, []).append(r)
    assert by_port.keys() == ports
    for periods in by_port.values():
        assert periods[0].first_day == dt.date(2016, 1, 1) and periods[-1].last_day == dt.date(2016, 12, 31)
        assert all(a.last_day + dt.timedelta(1) == b.first_day for a, b in zip(periods, periods[1:]))
        assert all((p.last_day - p.first_day).days >= 27 for p in periods)
    assert any(len(p) > 1 for p in by_port.values())


def test_large_months_are_estimated_within_their_error(spark):
    # 30,000 travellers in January 2016, of whom 6,000 are back in February; 8,000 more in February and 10 in April.
    first_day = (dt.date(2016, 1, 1) - dt.date(1960, 1, 1)).days
    spans = [(0, 30_000, 0), (24_000, 38_000, 40), (0, 10, 100)]
    rows = [spark.range(a, b).selectExpr("double(id) admnum", f"double({first_day + day}) arrdate") for a, b, day in spans]
    sketches = [patterns.traveller_sketches(part, lg_k=10) for r in rows for part in (r.where("admnum % 3 = 0"), r.where("admnum % 3 < 2"), r.where("admnum % 3 = 2"))]
    found = {
        (r.arrival_month.month, r.later_month.month): r
        for r in patterns.returning_from_sketches(reduce(DataFrame.union, sketches), lg_k=10).collect()
    }
    assert set(found) == {(1, 2), (1, 4), (2, 4)}
    pair = found[1, 2]
    assert 0 < pair.standard_error < 1000 and abs(pair.returned - 6_000) < 3 * pair.standard_error
    assert abs(pair.travellers - 30_000) < 3 * 30_000 / 2**5
    assert found[2, 4].returned == 0
    assert patterns.returning_from_sketches(sketches[0].limit(0)).collect() == []


def test_rows_without_traveller_or_day_are_left_out_of_sketches(spark):
    rows = [(1.0, 20454.0), (1.0, 20454.0), (None, 20454.0), (float("nan"), 20454.0), (2.0, None), (1.0, 20500.0)]
    arrivals = spark.createDataFrame(rows, "admnum double, arrdate double")
    found = patterns.returning_from_sketches(patterns.traveller_sketches(arrivals)).collect()
    assert [(r.travellers, r.returned, r.standard_error) for r in found] == [(1, 1, 0.0)]
