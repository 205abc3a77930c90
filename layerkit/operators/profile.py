"""Profiling: shape, ranges, repeated keys, previews and per-column profiles."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from layerkit.operators.broadcast import MAX_BROADCAST_ROWS


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: ``table_name``, ``row_count`` and ``column_count``."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def column_range(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row with ``min_<c>`` and ``max_<c>`` for each column.

    NULLs are ignored; for floating columns NaN sorts above every number,
    so a NaN is the maximum.  A column without values gives NULL.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    return df.agg(*aggs)


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values held by two or more rows, with their row count; NULLs group together."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col)).where(F.col(count_col) > 1)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row for each distinct row, as ``df.distinct()``; only rows that may have a copy are shuffled.

    Equal rows have equal hashes, so a row whose hash occurs once has no copy and
    stays where it is.  Rows that share a hash are compared in full.  If too many
    hashes are shared to broadcast them, all rows are grouped by theirs.
    """
    # Grouping returns -0.0 as 0.0, so rows that are not grouped do as well.
    floating = {f.name: F.col(f.name) + F.lit(0.0).cast(f.dataType) for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    hashed = df.withColumns(floating).withColumn("__hash", F.xxhash64(*df.columns))
    shared = duplicate_keys(hashed, ["__hash"], "__n").select("__hash")
    found = shared.count()
    if found > MAX_BROADCAST_ROWS:
        return hashed.repartition("__hash").distinct().drop("__hash")
    shared = F.broadcast(shared)
    single = hashed.join(shared, "__hash", "left_anti").drop("__hash")
    return single.union(hashed.join(shared, "__hash", "left_semi").drop("__hash").distinct())


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row of numbers and texts: equal where grouping by all columns finds rows equal.

    Texts are preceded by their length, so no two rows give the same input; NULL
    is empty, and 0.0 is added to numbers because -0.0 equals 0.0.
    """
    parts = []
    for f in df.schema.fields:
        column = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            value = F.concat(F.octet_length(column).cast("string"), F.lit(":"), column)
        elif isinstance(f.dataType, (DoubleType, FloatType)):
            value = (column + F.lit(0.0).cast(f.dataType)).cast("string")
        elif isinstance(f.dataType, NumericType):
            value = column.cast("string")
        else:
            raise TypeError(f"{f.name}: {f.dataType.simpleString()} is neither number nor text")
        parts += [F.coalesce(value, F.lit("")), F.lit(",")]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given.

    An ordered preview is a top-k: each task keeps its own best ``n`` rows
    and only those reach the final merge.
    """
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ``null_count``, ``nan_count`` and exact ``distinct_count``.

    NULL and NaN counts come from one aggregate without a shuffle.  Exact
    distinct counts read and deduplicate each column by itself, so a task never
    holds the values of more than one; NaN is one value and NULL is not counted.
    """
    fields = df.schema.fields
    floating = {f.name for f in fields if isinstance(f.dataType, (DoubleType, FloatType))}
    counts = []
    for f in fields:
        counts.append(F.count_if(F.col(f.name).isNull()).alias(f"{f.name}__null"))
        nan = F.count_if(F.isnan(f.name)) if f.name in floating else F.lit(0).cast("bigint")
        counts.append(nan.alias(f"{f.name}__nan"))
    missing = df.agg(*counts)
    missing_long = missing.selectExpr(
        f"stack({len(fields)}, "
        + ", ".join(f"'{f.name}', `{f.name}__null`, `{f.name}__nan`" for f in fields)
        + ") AS (column_name, null_count, nan_count)"
    )

    counted = []
    for f in fields:
        value = F.col(f.name).cast("double" if f.name in floating else "string").alias("value")
        values = df.select(value).where(F.col("value").isNotNull()).distinct()
        counted.append(values.agg(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("distinct_count")))
    distinct = reduce(DataFrame.union, counted)
    return (
        missing_long.join(distinct, "column_name", "left")
        .select(
            "column_name",
            F.col("null_count").cast("bigint"),
            F.col("nan_count").cast("bigint"),
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
        )
    )
