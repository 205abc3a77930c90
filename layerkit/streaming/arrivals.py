"""Arrivals ingested as a stream of landing files (Structured Streaming).

All jobs read the landing folder with the declared 28-column schema (no
inference), record their progress in a checkpoint folder, and write in a
way that survives a restart at any point without losing or doubling rows:

* deduplicated rows go to the Parquet file sink, whose commit log makes each
  micro-batch visible exactly once;
* bounded stateful results (counts per day and port) are committed from
  ``foreachBatch`` as a new version of a table in a :class:`TableStore`,
  complete each time, so readers see one committed version and a replayed
  batch commits the same rows;
* rows for the bronze and silver tables are appended to the store as batches
  named by stream and batch id, replaced whole on a retry.

Stateful operators keep their state in the RocksDB state store, which
spills to local disk and checkpoints incrementally, so state keyed by
record id can outgrow executor memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layerkit.functions.dates import epoch_days_to_date
from layerkit.operators.joins import flag_matches
from layerkit.plans.schemas import ARRIVALS
from layerkit.plans.silver import ARRIVAL_DECODES, silver_arrivals
from layerkit.sources.tables import TableStore

#: The arrivals table of the bronze and silver layers.
TABLE = "i94_immigration"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def arrivals_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arrivals files under ``source`` as a streaming DataFrame with the declared schema."""
    reader = spark.readStream.schema(ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a stateful query first starts)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``availableNow`` to consume everything, surfacing errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


# -- bronze append -------------------------------------------------------------


def _append_each(
    stream: DataFrame, checkpoint: str, write: Callable[[DataFrame, str], None], mode: str = "append"
) -> StreamingQuery:
    """Run ``write(rows, batch)`` for every micro-batch; a batch repeated after a restart keeps its name."""
    run = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    query = (
        stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write(batch, f"{run}-{batch_id}"))
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def append_to_bronze(
    spark: SparkSession, source: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append every arrivals file to bronze ``i94_immigration``, each micro-batch exactly once."""
    stream = arrivals_stream(spark, source, max_files_per_trigger)
    return _append_each(stream, checkpoint, lambda rows, batch: store.append(rows, "bronze", TABLE, batch))


# -- dedup ---------------------------------------------------------------------------


def dedup_by_record_id(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append each ``cicid`` once, however late its repeats come.

    The seen ids are streaming state with no watermark: a repeat weeks
    later is still dropped, and the state survives restarts.
    """
    use_rocksdb_state(spark)
    query = (
        arrivals_stream(spark, source, max_files_per_trigger)
        .dropDuplicates(["cicid"])
        .writeStream.format("parquet")
        .option("compression", "zstd")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(table)
    )
    return run_available(query)


# -- running daily counts -------------------------------------------------------------

DAILY_COUNTS = "arrival_date date, i94port string, arrivals bigint"

#: Layer and table names of the stream's own tables inside its store.
STREAM_LAYER = "stream"
COUNTS_TABLE = "daily_counts"
ALERTS_TABLE = "port_surge_alerts"


def _daily_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy(epoch_days_to_date("arrdate").alias("arrival_date"), "i94port").agg(
        F.count(F.lit(1)).alias("arrivals")
    )


def running_daily_counts(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    on_batch: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Keep counts per arrival day and port; late rows update their own day.

    No watermark: the state is one row per (day, port), bounded by the
    calendar and the ports, so nothing is dropped for being late.  Each
    micro-batch commits the complete counts as a new version of the store's
    counts table, so readers take one committed version - never a growing
    pile of partial updates - and a replayed batch commits the same counts.
    """
    use_rocksdb_state(spark)

    def each(batch: DataFrame, batch_id: int) -> None:
        counts = store.overwrite(batch, STREAM_LAYER, COUNTS_TABLE)
        if on_batch is not None:
            on_batch(counts, batch_id)

    query = (
        _daily_counts(arrivals_stream(spark, source, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(each)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)


def current_daily_counts(spark: SparkSession, store: TableStore) -> DataFrame:
    """The counts as of the latest completed micro-batch."""
    if not store.exists(STREAM_LAYER, COUNTS_TABLE):
        return spark.createDataFrame([], DAILY_COUNTS)
    return store.read(STREAM_LAYER, COUNTS_TABLE)


# -- port surges ------------------------------------------------------------------------

#: A surge needs at least this many arrivals on the day...
SURGE_MIN_ARRIVALS = 20
#: ...and more than this multiple of the trailing mean...
SURGE_FACTOR = 3.0
#: ...over this many preceding days.
SURGE_WINDOW_DAYS = 28

ALERTS = "i94port string, arrival_date date, arrivals bigint, trailing_mean double"


def surge_alerts(counts: DataFrame) -> DataFrame:
    """Port days with arrivals >= 20 and above three times the previous four weeks' mean.

    Empty days count as zero, so the trailing mean is the sum over the 28
    preceding calendar days divided by 28, defined once the window starts
    on or after the port's first arrival day.  The range window runs over
    daily counts per port, at most one row per calendar day.
    """
    days = counts.where(F.col("i94port").isNotNull()).withColumn("__day", F.unix_date("arrival_date"))
    per_port = Window.partitionBy("i94port")
    trailing = per_port.orderBy("__day").rangeBetween(-SURGE_WINDOW_DAYS, -1)
    scored = days.withColumns(
        {
            "__first": F.min("__day").over(per_port),
            "__sum": F.coalesce(F.sum("arrivals").over(trailing), F.lit(0)),
        }
    ).withColumn(
        "trailing_mean",
        F.when(F.col("__day") - SURGE_WINDOW_DAYS >= F.col("__first"), F.col("__sum") / F.lit(float(SURGE_WINDOW_DAYS))),
    )
    return scored.where(
        (F.col("arrivals") >= SURGE_MIN_ARRIVALS)
        & F.col("trailing_mean").isNotNull()
        & (F.col("arrivals") > SURGE_FACTOR * F.col("trailing_mean"))
    ).select("i94port", "arrival_date", "arrivals", "trailing_mean")


def port_surge_alerts(
    spark: SparkSession,
    source: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain daily counts and, after every batch, the alerts they imply.

    Late rows revise earlier days' counts, and the alerts are recomputed
    from the revised counts, so an alert can appear or disappear later.
    """

    def refresh_alerts(counts: DataFrame, batch_id: int) -> None:
        store.overwrite(surge_alerts(counts), STREAM_LAYER, ALERTS_TABLE)

    return running_daily_counts(spark, source, store, checkpoint, max_files_per_trigger, refresh_alerts)


def current_alerts(spark: SparkSession, store: TableStore) -> DataFrame:
    """Alerts as of the latest completed batch."""
    if not store.exists(STREAM_LAYER, ALERTS_TABLE):
        return spark.createDataFrame([], ALERTS)
    return store.read(STREAM_LAYER, ALERTS_TABLE)


# -- overdue departures ---------------------------------------------------------------------

ADMISSIONS = "cicid double, dtaddto string"
DEPARTURES = "cicid double, depdate double"
#: One row per change of what is known about a traveller; ``batch`` numbers the micro-batches.
STAYS = "cicid double, admitted_until date, departed date, batch bigint"
STAYS_TABLE = "stays"


def follow_departures(
    spark: SparkSession,
    admissions: str,
    departures: str,
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Match admissions with departures as the files of both come in, in any order.

    Both streams feed one state per record: the day the traveller may stay until
    and the first day of departure.  There is no watermark, since a departure may
    be delivered months late; the state, in RocksDB, grows with the records.  Each
    micro-batch appends only the records that changed, so a late departure
    withdraws an alert by a newer row and no earlier row is touched.
    """
    use_rocksdb_state(spark)

    def files(folder: str, schema: str) -> DataFrame:
        reader = spark.readStream.schema(schema)
        return (reader.option("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else reader).parquet(folder)

    # Eight digits; what forms no real date, such as 'D/S', gives none.
    until = F.when(F.col("dtaddto").rlike("^[0-9]{8}$"), F.try_to_date("dtaddto", "MMddyyyy"))
    admitted = files(admissions, ADMISSIONS).select("cicid", until.alias("admitted_until"), F.lit(None).cast("date").alias("departed"))
    left = files(departures, DEPARTURES).select("cicid", F.lit(None).cast("date").alias("admitted_until"), epoch_days_to_date("depdate").alias("departed"))
    known = admitted.union(left).groupBy("cicid").agg(F.max("admitted_until").alias("admitted_until"), F.min("departed").alias("departed"))

    def each(changed: DataFrame, batch: str) -> None:
        number = int(batch.rpartition("-")[2])
        store.append(changed.where("admitted_until is not null").withColumn("batch", F.lit(number).cast("bigint")), STREAM_LAYER, STAYS_TABLE, batch)

    return _append_each(known, checkpoint, each, "update")


def overdue_departures(spark: SparkSession, store: TableStore, report_day: str) -> DataFrame:
    """Travellers whose admitted-until day is before ``report_day`` and who have not left by then: ``cicid``, ``admitted_until``, ``days_over``."""
    stays = store.read(STREAM_LAYER, STAYS_TABLE) if store.exists(STREAM_LAYER, STAYS_TABLE) else spark.createDataFrame([], STAYS)
    latest = stays.groupBy("cicid").agg(F.max_by(F.struct("admitted_until", "departed"), "batch").alias("stay")).select("cicid", "stay.*")
    day = F.to_date(F.lit(report_day))
    return latest.where((F.col("admitted_until") < day) & (F.col("departed").isNull() | (F.col("departed") > day))).select(
        "cicid", "admitted_until", F.date_diff(day, "admitted_until").alias("days_over")
    )


# -- silver, incrementally ----------------------------------------------------------------


def silver_incremental(
    spark: SparkSession,
    source: str,
    lookups: Mapping[str, DataFrame],
    lookup_rows: Mapping[str, int],
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Decode each micro-batch as the silver build does and append it to silver ``i94_immigration``.

    Stream-static broadcast joins against the fixed lookups: the stream is
    never shuffled and no state is kept.
    """
    decoded = silver_arrivals(arrivals_stream(spark, source, max_files_per_trigger), lookups, lookup_rows)
    return _append_each(decoded, checkpoint, lambda rows, batch: store.append(rows, "silver", TABLE, batch))


# -- validation with quarantine ---------------------------------------------------------------

QUARANTINE = "cicid double, reason string"
QUARANTINE_TABLE = "i94_immigration_quarantine"


def failure_reason(df: DataFrame) -> F.Column:
    """The first failing decoded column, in decoding order: ``null_<col>`` or ``unknown_<col>``."""
    reason = F.lit(None).cast("string")
    for spec in reversed(ARRIVAL_DECODES):
        c = spec.column
        reason = (
            F.when(F.col(c).isNull(), F.lit(f"null_{c}"))
            .when(~F.col(f"__hit_{c}"), F.lit(f"unknown_{c}"))
            .otherwise(reason)
        )
    return reason


def validate_batch(
    batch: DataFrame, lookups: Mapping[str, DataFrame], lookup_rows: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Split arrivals into decoded silver rows and quarantined ``(cicid, reason)`` rows."""
    flagged = batch
    for spec in ARRIVAL_DECODES:
        flagged = flag_matches(flagged, spec, lookups[spec.lookup], lookup_rows=lookup_rows.get(spec.lookup, 0))
    flagged = flagged.withColumn("__reason", failure_reason(flagged))
    good = flagged.where(F.col("__reason").isNull()).select(*batch.columns)
    bad = flagged.where(F.col("__reason").isNotNull()).select("cicid", F.col("__reason").alias("reason"))
    return silver_arrivals(good, lookups, lookup_rows), bad


def quarantine_invalid(
    spark: SparkSession,
    source: str,
    lookups: Mapping[str, DataFrame],
    lookup_rows: Mapping[str, int],
    store: TableStore,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append valid arrivals to silver ``i94_immigration`` and the rest, with a reason, to its quarantine table.

    Both writes read the batch's files: decoded in memory, the rows are several
    times as large as there.
    """

    def each(batch: DataFrame, name: str) -> None:
        good, bad = validate_batch(batch, lookups, lookup_rows)
        store.append(good, "silver", TABLE, name)
        store.append(bad, "silver", QUARANTINE_TABLE, name)

    return _append_each(arrivals_stream(spark, source, max_files_per_trigger), checkpoint, each)


def quarantined(spark: SparkSession, store: TableStore) -> DataFrame:
    """All quarantined rows so far."""
    if not store.exists("silver", QUARANTINE_TABLE):
        return spark.createDataFrame([], QUARANTINE)
    return store.read("silver", QUARANTINE_TABLE)
