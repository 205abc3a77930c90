"""Distinct rows, row digests and column profiles on small made-up rows that are easily taken for equal."""

import pytest

from layerkit.operators import profile
from layerkit.operators.profile import column_profile, distinct_rows, row_digest

SCHEMA = "a string, b string, x double, n int"
NAN = float("nan")
ROWS = [
    (None, "1", 0.0, 1), ("1", None, 0.0, 1), ("", "1", 0.0, 1), ("1", "", 0.0, 1), ("1,", "", 0.0, 1), (",", "1:", 0.0, 1),
    ("1", "", -0.0, 1), ("1", "", -0.0, 2), ("1", "", NAN, 1), ("1", "", NAN, 1), ("1", "", None, 1), ("1", "", None, None), ("1", "", None, None),
]


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.mark.parametrize("bound", [2_000_000, 1])
def test_distinct_rows_are_those_of_spark(spark, rows, monkeypatch, bound):
    monkeypatch.setattr(profile, "MAX_BROADCAST_ROWS", bound)
    found = sorted(map(repr, distinct_rows(rows).collect()))
    assert found == sorted(map(repr, rows.distinct().collect()))
    assert len(found) == 10


def test_rows_without_a_copy_are_not_shuffled(rows):
    plan = distinct_rows(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "broadcast" in plan


def test_digests_tell_rows_apart_as_grouping_does(rows):
    digests = rows.groupBy(row_digest(rows).alias("d")).count()
    assert sorted(r["count"] for r in digests.collect()) == sorted(r["count"] for r in rows.groupBy(*rows.columns).count().collect())


def test_profile_holds_one_column_at_a_time(rows):
    found = {r.column_name: (r.null_count, r.nan_count, r.distinct_count) for r in column_profile(rows).collect()}
    assert found == {"a": (1, 0, 4), "b": (1, 0, 3), "x": (3, 2, 2), "n": (2, 0, 2)}
    assert "Generate explode" not in column_profile(rows)._jdf.queryExecution().optimizedPlan().toString()
