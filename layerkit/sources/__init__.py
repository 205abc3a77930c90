"""Landing-file scans, the layered table store and code-label extraction."""

from layerkit.sources.files import (
    csv_scan_delimited,
    csv_scan_inferred,
    csv_scan_strings,
    parquet_scan,
    text_scan,
)
from layerkit.sources.labels import DEFAULT_MARKERS, LOOKUP_TABLES, label_entries
from layerkit.sources.tables import TableStore, historic_timestamp_writes

__all__ = [
    "DEFAULT_MARKERS",
    "LOOKUP_TABLES",
    "TableStore",
    "csv_scan_delimited",
    "csv_scan_inferred",
    "csv_scan_strings",
    "historic_timestamp_writes",
    "label_entries",
    "parquet_scan",
    "text_scan",
]
