"""Decoding joins (codes to labels) and case-insensitive enrichment joins.

Every join here is an equi-join, inner unless stated (``flag_matches`` and
``decode(how='left')`` keep every fact).  Lookups and dimensions are small
and bounded, so they are broadcast behind a row-count check and the large
fact side is never shuffled for them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerkit.functions.text import fold_case
from layerkit.operators.broadcast import MAX_BROADCAST_ROWS, bounded_broadcast


@dataclass(frozen=True)
class DecodeSpec:
    """Decode fact column ``column`` with lookup ``lookup`` into ``label``.

    ``numeric`` compares a numeric fact with the lookup code read as a
    DOUBLE (``try_cast``: a non-numeric code matches nothing and never
    raises).  The fact itself is never cast to text, since ``582.0`` as
    text would match no code.
    """

    column: str
    lookup: str
    numeric: bool = False
    label: str | None = None

    @property
    def label_name(self) -> str:
        return self.label or f"{self.column}_value"


def decode(
    facts: DataFrame,
    spec: DecodeSpec,
    lookup: DataFrame,
    how: str = "inner",
    lookup_rows: int | None = None,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Append ``spec.label_name`` by joining ``lookup`` (``code``, ``value``).

    With ``how='inner'`` a NULL or unknown code drops the row and a code
    with k labels yields k rows.  ``how='left'`` keeps every fact with a
    NULL label instead.  The facts keep their column order.
    """
    key = F.col("code").try_cast("double") if spec.numeric else F.col("code")
    side = lookup.select(key.alias("__code"), F.col("value").alias(spec.label_name))
    side = bounded_broadcast(side, lookup_rows, max_broadcast_rows)
    joined = facts.alias("__f").join(side.alias("__l"), F.col(f"__f.{spec.column}") == F.col("__l.__code"), how)
    return joined.select("__f.*", F.col(f"__l.{spec.label_name}"))


def decode_all(
    facts: DataFrame,
    specs: Sequence[DecodeSpec],
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    lookup_rows: Mapping[str, int] | None = None,
) -> DataFrame:
    """Chain :func:`decode` over several columns: a fold of broadcast hash joins.

    One lookup may serve several columns (citizenship and residence share
    the country lookup); each use gets its own aliases.
    """
    out = facts
    for spec in specs:
        rows = None if lookup_rows is None else lookup_rows.get(spec.lookup, 0)
        out = decode(out, spec, lookups[spec.lookup], how=how, lookup_rows=rows)
    return out


def enrich_ignore_case(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str, str]],
    take: Mapping[str, str],
    exact: Sequence[tuple[str, str]] = (),
    distinct_result: bool = False,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    dim_rows: int | None = None,
) -> DataFrame:
    """Inner-join ``facts`` to ``dim`` on lower-cased text keys and add columns.

    ``on`` pairs a fact column with a dimension column compared after
    lower-casing (no trimming); ``exact`` pairs compare as they are.
    ``take`` maps dimension columns to output names.  The dimension is
    reduced to its distinct (keys, taken values) before the join, so a
    dimension with one row per city and population group adds one row per
    distinct value, not one per group.  When ``facts`` rows are already
    distinct (an aggregate's output) the result is then distinct too;
    otherwise pass ``distinct_result`` to collapse equal output rows.
    Unmatched facts are dropped and the facts keep their own spelling.
    ``dim_rows``, an upper bound on the dimension's rows when already known,
    spares the count behind the broadcast check.
    """
    keys = [fold_case(d).alias(f"__k{i}") for i, (_, d) in enumerate(on)]
    keys += [F.col(d).alias(f"__e{i}") for i, (_, d) in enumerate(exact)]
    side = dim.select(*keys, *[F.col(c).alias(out) for c, out in take.items()]).distinct()
    side = bounded_broadcast(side, dim_rows, max_broadcast_rows)
    cond = [fold_case(F.col(f"__f.{f}")) == F.col(f"__d.__k{i}") for i, (f, _) in enumerate(on)]
    cond += [F.col(f"__f.{f}") == F.col(f"__d.__e{i}") for i, (f, _) in enumerate(exact)]
    out = facts.alias("__f").join(side.alias("__d"), cond, "inner").select(
        "__f.*", *[F.col(f"__d.{o}") for o in take.values()]
    )
    return out.distinct() if distinct_result else out


def flag_matches(
    facts: DataFrame,
    spec: DecodeSpec,
    lookup: DataFrame,
    flag: str | None = None,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Add a BOOLEAN ``flag`` (default ``__hit_<column>``): whether the code has a label.

    The lookup is reduced to its distinct non-NULL codes first, so a code
    with several labels cannot multiply rows; NULL codes get FALSE.
    """
    name = flag or f"__hit_{spec.column}"
    key = F.col("code").try_cast("double") if spec.numeric else F.col("code")
    codes = lookup.select(key.alias("__code")).where(F.col("__code").isNotNull()).distinct()
    codes = bounded_broadcast(codes.withColumn(name, F.lit(True)), lookup_rows)
    out = facts.join(codes, facts[spec.column] == codes["__code"], "left").drop("__code")
    return out.withColumn(name, F.coalesce(F.col(name), F.lit(False)))
