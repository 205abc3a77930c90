"""Structured Streaming versions of the arrivals jobs: append, dedup, running
counts, surge alerts, incremental silver and validation with quarantine."""

from layerkit.streaming.arrivals import (
    append_to_bronze,
    arrivals_stream,
    current_alerts,
    current_daily_counts,
    dedup_by_record_id,
    port_surge_alerts,
    quarantine_invalid,
    quarantined,
    running_daily_counts,
    silver_incremental,
    surge_alerts,
    validate_batch,
)

__all__ = [
    "append_to_bronze",
    "arrivals_stream",
    "current_alerts",
    "current_daily_counts",
    "dedup_by_record_id",
    "port_surge_alerts",
    "quarantine_invalid",
    "quarantined",
    "running_daily_counts",
    "silver_incremental",
    "surge_alerts",
    "validate_batch",
]
