"""Session settings the jobs depend on.

Jobs never build their own ``SparkSession``; they take the caller's and
only adjust settings whose value changes results.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Session conf key naming the storage root of the layered tables.
ROOT_CONF = "spark.layerkit.storage.root"


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps in UTC.

    Temperature readings are instants at 00:00 UTC and arrival days are
    calendar dates; month extraction and date/timestamp comparisons are
    only correct when the session zone is UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Return the URI under which layered tables and stream state live.

    Order of preference: an explicit ``root``; the ``spark.layerkit.storage.root``
    session setting; the application's checkpoint folder (the shared folder
    a cluster names in ``spark.checkpoint.dir``); the SQL warehouse folder.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    checkpoint = spark.sparkContext.getCheckpointDir()
    if checkpoint:
        return checkpoint.rstrip("/") + "/layerkit"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/layerkit"
