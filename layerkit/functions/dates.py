"""Day-number and calendar expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Day zero of the day numbers carried by the arrivals records.
SAS_EPOCH = "1960-01-01"


def sas_epoch() -> Column:
    """The epoch as a DATE literal (constant-folded by Catalyst)."""
    return F.to_date(F.lit(SAS_EPOCH))


def epoch_days_to_date(c: Column | str, epoch: str = SAS_EPOCH) -> Column:
    """Date ``epoch`` plus the day number truncated toward zero.

    NULL and NaN give NULL rather than an error: ``try_cast`` turns a
    non-finite double into NULL under ANSI mode, and truncates fractions
    toward zero (20545.9 -> 20545, -1.9 -> -1).
    """
    days = (F.col(c) if isinstance(c, str) else c).try_cast("int")
    return F.date_add(F.to_date(F.lit(epoch)), days)


def month_start(c: Column | str) -> Column:
    """First day of the month of a DATE or TIMESTAMP, as a DATE."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")
