"""Carry the latest earlier reading to a moment (as-of join)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_reading(
    moments: DataFrame, readings: DataFrame, by: Sequence[str], moment: str, read_at: str, take: Sequence[str]
) -> DataFrame:
    """``moments`` (``by``, ``moment``) with ``read_at`` and ``take`` of the latest reading at or before each moment.

    Moments and readings of one ``by`` are laid on one timeline, along which a
    window carries the last reading forward, so a moment meets one reading and
    never all of them.  A timeline sits in one task: reduce the moments to
    distinct ones first, then it holds no more than a calendar does.  Moments
    before the first reading give no row; of readings at the same time the one
    with the greatest ``take`` counts.
    """
    reading = F.struct(F.col(read_at), *take)
    timeline = readings.select(*by, F.col(read_at).alias("__at"), reading.alias("__reading")).unionByName(
        moments.select(*by, F.col(moment).alias("__at")), allowMissingColumns=True
    )
    # At the same time readings come first, in order.
    so_far = Window.partitionBy(*by).orderBy("__at", F.asc_nulls_last("__reading"))
    so_far = so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = timeline.withColumn("__latest", F.last("__reading", ignorenulls=True).over(so_far))
    return carried.where(F.col("__reading").isNull() & F.col("__latest").isNotNull()).select(
        *by, F.col("__at").alias(moment), "__latest.*"
    )
