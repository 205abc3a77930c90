"""Comparison helpers: Spark results against DuckDB reference SQL or brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import DataFrame


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual, expected, digits: int = 6) -> None:
    """Multiset equality after rounding floats; reports a few differences."""
    a, e = normalized(actual, digits), normalized(expected, digits)
    if a != e:
        missing = list((e - a).items())[:5]
        extra = list((a - e).items())[:5]
        raise AssertionError(
            f"rows differ: {sum(a.values())} actual vs {sum(e.values())} expected; "
            f"missing {missing}; unexpected {extra}"
        )


def assert_matches_sql(df: DataFrame, con, sql: str, digits: int = 6) -> None:
    """``df`` equals the DuckDB statement's rows, columns in the same order."""
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    assert names == df.columns, (names, df.columns)
    assert_same_rows(spark_rows(df), result.fetchall(), digits)
