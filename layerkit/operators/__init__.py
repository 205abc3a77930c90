"""Reusable DataFrame operators: joins, quality contracts, profiling, sketches."""

from layerkit.operators.broadcast import bounded_broadcast, row_counts
from layerkit.operators.joins import DecodeSpec, decode, decode_all, enrich_ignore_case, flag_matches
from layerkit.operators.profile import (
    column_profile,
    column_range,
    distinct_rows,
    duplicate_keys,
    preview,
    row_digest,
    table_shape,
)
from layerkit.operators.quality import (
    QualityGateError,
    TableContract,
    contract_report,
    contract_reports,
    enforce,
    missing_value,
)

__all__ = [
    "DecodeSpec",
    "QualityGateError",
    "TableContract",
    "bounded_broadcast",
    "column_profile",
    "column_range",
    "contract_report",
    "contract_reports",
    "decode",
    "decode_all",
    "distinct_rows",
    "duplicate_keys",
    "enforce",
    "enrich_ignore_case",
    "flag_matches",
    "missing_value",
    "preview",
    "row_counts",
    "row_digest",
    "table_shape",
]
