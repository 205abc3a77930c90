"""Quality gates and the layered refresh.

The refresh rebuilds bronze, silver and gold in order.  Each layer's
tables are written first and then checked against their contracts; the
first layer with a failing table stops the run, so later layers keep their
previous contents (see :class:`layerkit.sources.tables.TableStore` for why
a stopped write never leaves a partial table).  Everything runs in one
Spark application; layers share data only through the stored tables.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from layerkit.operators.quality import QualityGateError, TableContract, contract_report, contract_reports, enforce
from layerkit.plans import contracts, gold, schemas
from layerkit.plans import landing as raw
from layerkit.plans.bronze import write_bronze, write_lookups
from layerkit.plans.silver import stored_entries, write_silver, write_silver_arrivals
from layerkit.session import use_utc
from layerkit.sources.labels import lookup_entries
from layerkit.sources.tables import TableStore

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")

REPORT = StructType(
    [
        StructField("table_name", StringType(), True),
        StructField("row_count", LongType(), True),
        StructField("incomplete_rows", LongType(), True),
        StructField("duplicate_keys", LongType(), True),
        StructField("passed", BooleanType(), True),
    ]
)
LAYER_REPORT = StructType([StructField("layer", StringType(), True), *REPORT.fields])

LAYER_CONTRACTS: dict[str, Sequence[TableContract]] = {
    "bronze": contracts.BRONZE,
    "silver": contracts.SILVER,
    "gold": contracts.GOLD_LAYER,
}


def layer_report(store: TableStore, layer: str) -> DataFrame:
    """Contract reports of a layer's stored tables, one row per table."""
    return contract_reports((store.read(layer, c.table_name), c) for c in LAYER_CONTRACTS[layer])


def check_layer(store: TableStore, layer: str) -> list[dict]:
    """Collect the layer's report; raise :class:`QualityGateError` when a table fails."""
    return enforce(layer_report(store, layer), layer)


def write_layer(
    spark: SparkSession, landing: str, store: TableStore, layer: str, read: raw.Reader = raw.read_raw
) -> None:
    """Build and write one layer from the landing folder (bronze) or the stored layer below."""
    if layer == "bronze":
        write_bronze(spark, landing, store, read)
    elif layer == "silver":
        write_silver(store)
    elif layer == "gold":
        counts = gold.gold_arrivals(store.read("silver", "i94_immigration"), store.read("silver", "us_city_demographic"))
        store.overwrite(gold.documented(counts), gold.LAYER, gold.TABLE)
    else:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")


@dataclass
class RefreshResult:
    """Gate reports of the layers that ran, and the layer that stopped the run."""

    reports: list[dict] = field(default_factory=list)
    failed_layer: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.failed_layer is None

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [tuple(r[f.name] for f in LAYER_REPORT.fields) for r in self.reports]
        return spark.createDataFrame(rows, LAYER_REPORT)


def refresh_layers(
    spark: SparkSession, landing: str, store: TableStore, start_layer: str = "bronze", read: raw.Reader = raw.read_raw
) -> RefreshResult:
    """Rebuild ``start_layer`` and the layers after it, gating each after its writes.

    Layers before ``start_layer`` are read from the store as they stand.
    The run stops after the first layer with a failing table; that layer
    stays written and later layers are neither built nor overwritten.
    """
    use_utc(spark)
    if start_layer not in LAYERS:
        raise ValueError(f"unknown layer {start_layer!r}; expected one of {LAYERS}")
    result = RefreshResult()
    for layer in LAYERS[LAYERS.index(start_layer) :]:
        write_layer(spark, landing, store, layer, read)
        try:
            rows = check_layer(store, layer)
        except QualityGateError as failure:
            rows = failure.report
            log.warning("%s", failure)
            result.failed_layer = layer
        result.reports += [{"layer": layer, **r} for r in rows]
        if result.failed_layer:
            break
    return result


def _gate_frame(spark: SparkSession, store: TableStore, layer: str) -> DataFrame:
    rows = [r.asDict() for r in layer_report(store, layer).collect()]
    return spark.createDataFrame([tuple(r[f.name] for f in REPORT.fields) for r in rows], REPORT)


# -- jobs ---------------------------------------------------------------------


def bronze_quality_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Write the nine bronze tables, then report their contracts (``check_layer`` raises on failure)."""
    use_utc(spark)
    store = TableStore.for_session(spark)
    write_layer(spark, landing, store, "bronze")
    return _gate_frame(spark, store, "bronze")


def silver_quality_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Write bronze and the four silver tables, then report the silver contracts."""
    use_utc(spark)
    store = TableStore.for_session(spark)
    write_layer(spark, landing, store, "bronze")
    write_layer(spark, landing, store, "silver")
    return _gate_frame(spark, store, "silver")


def gold_quality_gate(spark: SparkSession, landing: str) -> DataFrame:
    """Write gold from the landing inputs, then report the gold contract."""
    store = TableStore.for_session(spark)
    gold.gold_arrivals_build(spark, landing)
    return _gate_frame(spark, store, "gold")


def daily_layer_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild all layers; the union of the gate reports that ran, by layer."""
    store = TableStore.for_session(spark)
    return refresh_layers(spark, landing, store).to_frame(spark)


def layer_refresh_resume(spark: SparkSession, landing: str, start_layer: str = "silver") -> DataFrame:
    """Resume a refresh at ``start_layer`` over the stored earlier layers."""
    store = TableStore.for_session(spark)
    return refresh_layers(spark, landing, store, start_layer).to_frame(spark)


def delivered_files_refresh(spark: SparkSession, landing: str) -> DataFrame:
    """Rebuild all layers from the landing zone's own files (CSV, plain text, Parquet); the gold rows.

    Gold is returned as written even if it fails its own check.  When an
    earlier layer fails, the failing tables are logged, gold is not built and
    the result is empty.
    """
    store = TableStore.for_session(spark)
    result = refresh_layers(spark, landing, store, read=raw.read_delivered)
    if result.failed_layer in ("bronze", "silver"):
        return spark.createDataFrame([], schemas.GOLD)
    return store.read(gold.LAYER, gold.TABLE)


MOVED_COUNTS = StructType(
    [*[schemas.GOLD[key] for key in schemas.GOLD_KEYS], StructField("count_before", LongType()), StructField("count_after", LongType())]
)


def relabel_layers(store: TableStore, label_files: DataFrame) -> DataFrame:
    """Bring silver and gold up to revised description files; the gold counts that moved.

    The arrivals come from bronze and the cities from silver, as stored.  One
    row per gold group whose count differs: its keys, ``count_before`` and
    ``count_after``, 0 where the group is absent.  Files with the entries that are
    in force already, in whatever order, leave every table alone.  The lookups
    are replaced last, so a run that was stopped does its work when repeated.
    """
    entries = lookup_entries(label_files).persist()
    try:
        sides = stored_entries(store).withColumn("n", F.lit(-1)).unionByName(entries.withColumn("n", F.lit(1)))
        if sides.groupBy("lookup", "code", "value").agg(F.sum("n").alias("n")).where("n != 0").isEmpty():
            return store.spark.createDataFrame([], MOVED_COUNTS)
        before = store.read(gold.LAYER, gold.TABLE)
        write_silver_arrivals(store, entries)
        write_layer(store.spark, "", store, "gold")
        after = store.read(gold.LAYER, gold.TABLE)
        write_lookups(store, label_files)
    finally:
        entries.unpersist()
    # A city with two populations repeats its groups, hence the largest and not the sum.
    sides = before.withColumn("is_new", F.lit(False)).unionByName(after.withColumn("is_new", F.lit(True)))
    counts = [F.coalesce(F.max(F.when(F.col("is_new") == new, F.col("count"))), F.lit(0)) for new in (False, True)]
    moved = sides.groupBy(*schemas.GOLD_KEYS).agg(counts[0].alias("count_before"), counts[1].alias("count_after"))
    return moved.where("count_before != count_after")


def table_contract_report(
    spark: SparkSession,
    landing: str,
    table: str = raw.ARRIVALS,
    not_null: Sequence[str] = ("cicid", "i94yr", "arrdate"),
    unique_key: Sequence[str] = ("cicid",),
) -> DataFrame:
    """Check any raw table against a contract of not-null columns and a key, in one row."""
    df = raw.read_raw(spark, landing, table)
    return contract_report(df, TableContract(table, tuple(not_null), tuple(unique_key)))


def empty_tables_create(spark: SparkSession, landing: str) -> DataFrame:
    """Create the nine bronze tables empty where absent; existing tables stay untouched.

    One row per table: ``table_name``, ``existed`` and ``row_count`` after the job.
    """
    store = TableStore.for_session(spark)
    declared = {
        "i94_immigration": schemas.ARRIVALS,
        **{c.table_name: schemas.LOOKUP for c in contracts.LOOKUPS},
        "us_city_demographic": schemas.DEMOGRAPHICS,
        "world_temperature": schemas.TEMPERATURES,
        "airport_codes": schemas.AIRPORTS,
    }
    existed = {name: store.create_empty(schema, "bronze", name) for name, schema in declared.items()}
    counts = [
        store.read("bronze", name).agg(
            F.lit(name).alias("table_name"), F.lit(existed[name]).alias("existed"), F.count(F.lit(1)).alias("row_count")
        )
        for name in declared
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def main(argv: Sequence[str] | None = None) -> int:
    """Command line: ``python -m layerkit.plans.refresh LANDING [--root URI] [--start-layer L]``."""
    parser = argparse.ArgumentParser(description="Rebuild the bronze, silver and gold arrivals tables.")
    parser.add_argument("landing", help="folder holding the raw landing tables")
    parser.add_argument("--root", help="storage root of the layered tables")
    parser.add_argument("--format", default="parquet", help="table format (parquet or delta)")
    parser.add_argument("--start-layer", default="bronze", choices=LAYERS)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("layerkit-refresh").getOrCreate()
    store = TableStore.for_session(spark, args.root, args.format)
    result = refresh_layers(spark, args.landing, store, args.start_layer)
    for row in result.reports:
        print(row)
    if not result.succeeded:
        print(f"refresh stopped: {result.failed_layer} layer failed its quality gate")
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


#: The jobs of this module, each a function of (spark, landing folder).
JOBS = (
    "bronze_quality_gate",
    "silver_quality_gate",
    "gold_quality_gate",
    "daily_layer_refresh",
    "layer_refresh_resume",
    "delivered_files_refresh",
    "table_contract_report",
    "empty_tables_create",
)
