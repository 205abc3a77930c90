"""Files with differing columns load into one table, and the city regression matches least squares."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql.types import StructType

from layerkit.plans.demand import arrivals_drivers
from layerkit.plans.drift import load_drifting_files
from layerkit.sources.tables import TableStore


def test_drifting_files_by_hand(spark, tmp_path):
    frames = {
        "plain": spark.createDataFrame([(1.0, "a"), (2.0, None)], "id double, note string"),
        "turned": spark.createDataFrame([("b", 3)], "NOTE string, Id int"),
        "wide": spark.createDataFrame([(4.0, "x", "c")], "id double, more string, note string"),
        "narrow": spark.createDataFrame([(5.0,)], "id double"),
    }
    files = [f"{tmp_path}/{name}" for name in frames]
    for file, df in zip(files, frames.values()):
        df.write.parquet(file)
    store, schema = TableStore(spark, f"{tmp_path}/tables"), StructType.fromDDL("id double, note string")
    for order in (files, files[::-1], files):
        table, report = load_drifting_files(spark, order, schema, store, "t")
        assert sorted(map(tuple, table.collect())) == [(1.0, "a"), (2.0, None), (3.0, "b"), (4.0, "c"), (5.0, None)]
        drift = {r.file.rpartition("/")[2]: (r.additional, r.missing, r.retyped) for r in report.collect()}
        assert drift == {"plain": ([], [], []), "turned": ([], [], ["id"]), "wide": (["more"], [], []), "narrow": ([], ["note"], [])}


def test_regression_matches_least_squares(spark):
    rng = np.random.default_rng(7)
    cities = [(f"City {i}", "TX", int(rng.integers(1_000, 900_000)), int(rng.integers(1, 900)), float(rng.uniform(20, 50))) for i in range(30)]
    counts = [int(rng.integers(1, 40)) for _ in cities]
    silver = [(name.upper(), state, dt.date(2016, 5, 1)) for (name, state, *_), n in zip(cities, counts) for _ in range(n)]
    silver += [("CITY 1", "TX", dt.date(2015, 12, 31)), ("ELSEWHERE", "TX", dt.date(2016, 1, 1))]
    census = [(*c, "any") for c in cities] + [(*cities[0][:2], 5, None, float("nan"), "other"), ("Quiet", "TX", 9, 1, 30.0, "any"), ("City 2", "UT", 9, 1, 30.0, "any")]
    got = arrivals_drivers(
        spark.createDataFrame(silver, "application_city string, application_state string, arrdate date"),
        spark.createDataFrame(census, "city string, state_code string, total_population int, foreign_born int, median_age double, race string"),
    ).collect()
    x = np.array([[1, math.log(p), f / p, a] for _, _, p, f, a in cities])
    y = np.log(counts)
    b, residual, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * residual[0] / (len(y) - 4))
    assert [r.term for r in got] == ["intercept", "log_population", "foreign_born_share", "median_age"]
    for row, coefficient, error in zip(got, b, errors):
        assert row.coefficient == pytest.approx(coefficient, rel=1e-7) and row.standard_error == pytest.approx(error, rel=1e-7)
        assert row.cities == 30
