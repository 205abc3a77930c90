"""Table contracts: not empty, no missing values, no repeated key.

A contract report is one row ``(table_name, row_count, incomplete_rows,
duplicate_keys, passed)`` computed in a single scan and a single shuffle:
rows are first aggregated per key value (with map-side partial
aggregation, so even a key held by a third of all rows leaves each task
as one row), then the per-key rows are summed.  Missing means NULL in any
not-null column, or NaN in a floating column; two NULL keys are the same
key.  An empty table reports zeros and fails.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

REPORT_COLUMNS = ["table_name", "row_count", "incomplete_rows", "duplicate_keys", "passed"]


@dataclass(frozen=True)
class TableContract:
    """The columns that must hold values and the composite key of a table."""

    table_name: str
    not_null: tuple[str, ...]
    unique_key: tuple[str, ...]


class QualityGateError(RuntimeError):
    """A layer failed its contracts; ``failing`` names the tables."""

    def __init__(self, layer: str, failing: Sequence[str], report: Sequence[dict]) -> None:
        super().__init__(f"{layer} quality gate failed for: {', '.join(failing)}")
        self.layer = layer
        self.failing = list(failing)
        self.report = list(report)


def missing_value(schema: StructType, columns: Iterable[str]) -> Column:
    """TRUE when any listed column is NULL, or NaN for FLOAT and DOUBLE columns."""
    types = {f.name: f.dataType for f in schema.fields}
    checks = []
    for c in dict.fromkeys(columns):
        check = F.col(c).isNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            check = check | F.isnan(F.col(c))
        checks.append(check)
    return reduce(lambda a, b: a | b, checks) if checks else F.lit(False)


def contract_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """One report row checking ``df`` against ``contract``."""
    per_key = df.groupBy(*dict.fromkeys(contract.unique_key)).agg(
        F.count(F.lit(1)).alias("__n"),
        F.count_if(missing_value(df.schema, contract.not_null)).alias("__bad"),
    )
    totals = per_key.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("__bad"), F.lit(0)).cast("bigint").alias("incomplete_rows"),
        F.count_if(F.col("__n") > 1).cast("bigint").alias("duplicate_keys"),
    )
    return totals.select(
        F.lit(contract.table_name).alias("table_name"),
        "row_count",
        "incomplete_rows",
        "duplicate_keys",
        ((F.col("row_count") > 0) & (F.col("incomplete_rows") == 0) & (F.col("duplicate_keys") == 0)).alias(
            "passed"
        ),
    )


def contract_reports(checks: Iterable[tuple[DataFrame, TableContract]]) -> DataFrame:
    """The reports of several tables as one DataFrame (one Spark job when collected)."""
    reports = [contract_report(df, c) for df, c in checks]
    return reduce(DataFrame.unionByName, reports)


def enforce(report: DataFrame, layer: str) -> list[dict]:
    """Collect a gate's report (one row per table) and raise if any table failed.

    The report is tiny: its size is the number of tables, not rows.
    """
    rows = [r.asDict() for r in report.collect()]
    failing = sorted(r["table_name"] for r in rows if not r["passed"])
    if failing:
        raise QualityGateError(layer, failing, rows)
    return rows
