"""Column expressions built from Spark's own functions (no Python UDFs)."""

from layerkit.functions.dates import epoch_days_to_date, month_start, sas_epoch
from layerkit.functions.names import normalize_column_names, normalize_name
from layerkit.functions.text import (
    explode_lines,
    first_token,
    fold_case,
    last_token,
    text_between,
    trim_chars,
)

__all__ = [
    "epoch_days_to_date",
    "explode_lines",
    "first_token",
    "fold_case",
    "last_token",
    "month_start",
    "normalize_column_names",
    "normalize_name",
    "sas_epoch",
    "text_between",
    "trim_chars",
]
