"""Broadcast only what is proven small.

A broadcast copies a table to every executor; that is only safe when its
size is known not to grow with the data.  The helpers here count the rows
of a candidate side and measure its texts (a cheap action on a small table) and
apply the broadcast hint only within bounds.  Above it the plain DataFrame is
returned and Spark plans a shuffle join, which adaptive execution may
still turn into a broadcast once it has measured the real size.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

#: Largest lookup or dimension broadcast without question, in rows.
MAX_BROADCAST_ROWS = 2_000_000
#: The same in bytes of its columns without a fixed width: texts, arrays and the like.
MAX_BROADCAST_BYTES = 256 << 20


def bounded_broadcast(df: DataFrame, rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows and ``MAX_BROADCAST_BYTES``, else ``df``.

    Pass ``rows`` when the count is already known, of rows that are short: this
    skips the action that counts and measures.
    """
    wide = [F.col(f"`{f.name}`") for f in df.schema.fields if not isinstance(f.dataType, (BooleanType, DateType, NumericType, TimestampType))]
    if rows is None and wide:
        rows, size = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(F.to_json(F.struct(*wide))))).first()
        return F.broadcast(df) if rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES else df
    return F.broadcast(df) if (df.count() if rows is None else rows) <= max_rows else df


def row_counts(df: DataFrame, key: str) -> Mapping[str, int]:
    """Rows per value of a low-cardinality ``key`` (for example the lookup name), in one action."""
    return {r[0]: r[1] for r in df.groupBy(key).count().collect()}
