"""Planning reports, version histories and port matching on small made-up rows with worked answers."""

import datetime as dt

from layerkit.plans.demand import arrivals_by_temperature, daily_presence
from layerkit.plans.incremental import add_versions, months_sharing_records
from layerkit.plans.ports import match_port_cities


def day(month: int, of_month: int, year: int = 2016) -> dt.date:
    return dt.date(year, month, of_month)


def test_presence_counts_both_ends_of_a_stay(spark):
    stays = [
        ("OHIO", day(12, 30, 2015), day(1, 2)),
        ("OHIO", day(1, 2), day(1, 2)),
        ("OHIO", day(1, 3), None),
        ("OHIO", day(1, 9), day(1, 5)),  # departs before it arrives
        ("UTAH", day(1, 1, 2017), None),
    ]
    rows = daily_presence(spark.createDataFrame(stays, "i94addr_value string, arrdate date, depdate date")).collect()
    found = {(r.i94addr_value, r.day): (r.present, r.undeparted) for r in rows}
    assert len(rows) == 2 * 366
    assert [found["OHIO", day(1, n)] for n in (1, 2, 3, 9)] == [(1, 0), (2, 0), (0, 1), (0, 1)]
    assert {v for (state, _), v in found.items() if state == "UTAH"} == {(0, 0)}


def test_warmer_months_with_more_arrivals_correlate(spark):
    arrivals = [("Rome", "GA", day(m, 1)) for m in (1, 2, 2, 3, 3, 3)] + [("Oslo", "MN", day(1, 1))]
    silver = spark.createDataFrame(arrivals, "application_city string, application_state string, arrdate date")
    readings = [("ROME", "United States", dt.datetime(2016, m, 1), t) for m, t in ((1, 10.0), (2, 20.0), (3, 30.0), (4, float("nan")), (5, None))]
    readings += [("Rome", "Italy", dt.datetime(2016, 1, 1), 99.0), ("Oslo", "United States", dt.datetime(2016, 1, 1), 1.0)]
    temps = spark.createDataFrame(readings, "City string, Country string, dt timestamp, AverageTemperature double")
    found = {r.application_city: r for r in arrivals_by_temperature(silver, temps).collect()}
    assert (found["Rome"].months, found["Rome"].arrivals, round(found["Rome"].correlation, 9)) == (3, 6, 1.0)
    assert (found["Oslo"].months, found["Oslo"].arrivals, found["Oslo"].correlation) == (1, 1, None)


def test_versions_are_numbered_and_replays_add_none(spark):
    columns = "cicid double, dtadfile string, airline string"
    empty = spark.createDataFrame([], f"{columns}, version int, replaced_on string, is_current boolean")
    first = spark.createDataFrame([(1.0, "20160105", "AA"), (1.0, "20160105", "AA"), (2.0, None, "BB")], columns)
    second = spark.createDataFrame([(1.0, "20160101", "CC"), (2.0, "20160201", "DD")], columns)
    history = add_versions(add_versions(add_versions(empty, first), second), second)
    assert sorted(map(tuple, history.collect()), key=lambda r: (r[0], r[3])) == [
        (1.0, "20160101", "CC", 1, "20160105", False),
        (1.0, "20160105", "AA", 2, None, True),
        (2.0, None, "BB", 1, "20160201", False),
        (2.0, "20160201", "DD", 2, None, True),
    ]


def test_ports_find_their_city_by_words(spark):
    cities = spark.createDataFrame(
        [("Port Ann ", "TX"), ("Port", "TX"), ("Lima", "OH"), ("Lima", "NY"), ("Lima", "NY"), ("Solo", "UT")], "city string, state_code string"
    )
    labels = ["PORT ANN TX (CHK)", "LIMA AIRPORT", "LIMA, NY #2", "SOLO PIER", "SOLO, PIER", "SOLO PIER OH", "ELSEWHERE", ""]
    ports = spark.createDataFrame([(x, 1) for x in labels], "i94port_value string, arrivals int")
    found = {r.i94port_value: (r.city_key, r.state_key) for r in match_port_cities(ports, cities).collect()}
    assert found == {"PORT ANN TX (CHK)": ("port ann", "tx"), "LIMA, NY #2": ("lima", "ny"), "SOLO PIER": ("solo", "ut")}


def test_a_file_is_merged_with_one_shuffle_of_its_rows(spark):
    columns = "cicid double, dtadfile string, airline string"
    empty = spark.createDataFrame([], f"{columns}, version int, replaced_on string, is_current boolean")
    history = add_versions(empty, spark.createDataFrame([(1.0, "20160105", "AA"), (None, None, "BB")], columns))
    assert history._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.version for r in history.collect()) == [1, 1]


def test_only_months_with_a_record_in_common_are_merged(spark):
    schema = "cicid double, i94mon double"
    stored = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (None, 2.0)], schema)
    files = spark.createDataFrame([(1.0, 3.0), (3.0, 3.0), (3.0, 4.0), (None, 5.0)], schema)
    assert months_sharing_records([stored, files]) == {1.0: {1.0, 3.0}, 2.0: {2.0}, 3.0: {1.0, 3.0, 4.0}, 4.0: {3.0, 4.0}, 5.0: {5.0}}
    many = spark.createDataFrame([(float(m % 70), float(m)) for m in range(140)], schema)
    assert all({m, (m + 70) % 140} <= found for m, found in months_sharing_records([many]).items())
