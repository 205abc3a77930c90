"""Column-name normalisation for raw landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame


def normalize_name(name: str) -> str:
    """Lower-case a name and replace each space and hyphen with ``_``.

    Nothing else changes: camel case is not split, nothing is trimmed and
    other characters (dots included) are kept.  Applying it twice changes
    nothing.
    """
    return name.lower().replace(" ", "_").replace("-", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalize_name`.

    Renaming goes through ``toDF`` so names holding dots are never parsed
    as struct paths.  Two raw names that normalise to one name raise
    instead of producing an ambiguous table.
    """
    names = [normalize_name(n) for n in df.columns]
    seen: dict[str, str] = {}
    for raw, new in zip(df.columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} both normalise to {new!r}")
        seen[new] = raw
    return df.toDF(*names)
