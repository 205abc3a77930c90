"""Incremental maintenance: keyed upserts, version histories and date-scoped gold refreshes.

All jobs consume monthly arrivals files - a landing folder partitioned by
``i94mon`` - in ascending month, the way monthly files arrive.  A file rewrites
only what it touches: the months that hold its record ids, or the arrival
dates it has rows for.  A replayed file changes nothing, so a job stopped
anywhere goes on by applying its last file again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, StructType

from layerkit.operators.broadcast import row_counts
from layerkit.plans import landing as raw
from layerkit.plans.bronze import bronze_cities
from layerkit.plans.gold import TABLE, add_city_population, documented, group_arrivals
from layerkit.plans.patterns import SKETCH_LG_K, returning_from_sketches, traveller_sketches
from layerkit.plans.schemas import ARRIVALS, GOLD, GOLD_KEYS, VERSION_COLUMNS
from layerkit.plans.silver import lookups_from_entries, silver_arrivals
from layerkit.session import use_utc
from layerkit.sources.labels import lookup_entries
from layerkit.sources.tables import TableStore


def _month_folders(spark: SparkSession, folder: str, month_col: str = "i94mon") -> dict[float, str]:
    """The ``<month_col>=<value>`` folders of ``folder`` by month, in ascending order; only names are listed."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()] if fs.exists(root) else []
    prefix = f"{month_col}="
    months = {float(p.getName()[len(prefix) :]): p.toString() for p in paths if p.getName().startswith(prefix)}
    return dict(sorted(months.items()))


def monthly_batches(spark: SparkSession, folder: str, month_col: str = "i94mon") -> list[tuple[float, DataFrame]]:
    """The monthly files of a landing folder partitioned by ``month_col``, in ascending month.

    Each batch reads only its own folder (the month column is restored from
    the folder name), so applying twelve files reads the data once, not
    twelve times.
    """
    batches = []
    for month, path in _month_folders(spark, folder, month_col).items():
        rows = spark.read.schema(ARRIVALS).option("basePath", folder).parquet(path)
        batches.append((month, rows.select(*[F.col(f.name).cast(f.dataType) for f in ARRIVALS.fields])))
    return batches


def upsert_latest(target: DataFrame, batch: DataFrame, key: str = "cicid", version_col: str = "dtadfile") -> DataFrame:
    """Merge ``batch`` into ``target`` keeping, per key, the row with the greatest version.

    A NULL version is lowest.  On a tie the stored row stays, so replaying
    a merged batch leaves the target unchanged; between tied differing
    rows of one batch any one remains.  The merge is one aggregation with
    ``max_by`` - combined inside each task before the shuffle, so a key
    repeated a million times never gathers in one place.
    """
    columns = target.columns
    tagged = target.select(*columns, F.lit(0).alias("__batch")).unionByName(
        batch.select(*columns, F.lit(1).alias("__batch"))
    )
    version = F.col(version_col)
    order = F.struct(version.isNotNull(), version, -F.col("__batch"))
    merged = tagged.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("__row"))
    return merged.select("__row.*")


def add_versions(history: DataFrame, batch: DataFrame, key: str = "cicid", version_col: str = "dtadfile") -> DataFrame:
    """``history`` with the rows of ``batch`` as further versions of their records.

    Rows of one ``key`` with equal ``version_col`` (NULL equals NULL) are one
    version; a stored row stays when a new one repeats it.  ``version`` counts
    from 1 in order of ``version_col``, NULL first, ``replaced_on`` is the next
    version's value and ``is_current`` marks the last.  Records without a row
    in the batch keep their numbers.  Rows are shuffled once, by record; copies
    collapse before the window, which therefore holds a record's versions and
    never its repeats.
    """
    columns = batch.columns
    tagged = history.select(*columns, "version", "replaced_on", "is_current", F.lit(0).alias("__new")).unionByName(
        batch.withColumn("__new", F.lit(1)), allowMissingColumns=True
    )
    stored_first = F.min_by(F.struct(*columns, "version", "replaced_on", "is_current"), "__new")
    # Spark rewrites a floating key when it groups by it and would shuffle again; an integer beside it stays.
    spread = tagged.withColumn("__hash", F.xxhash64(key)).repartition("__hash")
    versions = spread.groupBy("__hash", key, version_col).agg(stored_first.alias("__row"), F.max("__new").alias("__new"))
    record = Window.partitionBy("__hash", key)
    in_order = record.orderBy(F.col(version_col).asc_nulls_first())
    following = F.lead(F.struct(version_col)).over(in_order)
    numbered = versions.withColumns(
        {"__touched": F.max("__new").over(record) == 1, "__number": F.row_number().over(in_order), "__next": following}
    )
    return numbered.select(
        *[F.col(f"__row.{c}").alias(c) for c in columns],
        F.when(F.col("__touched"), F.col("__number")).otherwise(F.col("__row.version")).alias("version"),
        F.when(F.col("__touched"), F.col(f"__next.{version_col}")).otherwise(F.col("__row.replaced_on")).alias("replaced_on"),
        F.when(F.col("__touched"), F.col("__next").isNull()).otherwise(F.col("__row.is_current")).alias("is_current"),
    )


class MonthlyTable:
    """A table kept by file month, one stored table per month: arrival records, or what was gathered from them.

    ``merge(stored, batch)`` combines stored rows with those of a file.  It sees
    every stored row of the months that share a record with the file's month; only
    these months are written again, one after the other.  A reader meanwhile can
    see a record that moves to another month in both.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        schema: StructType,
        merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        layer: str = "bronze",
    ) -> None:
        self.store, self.name, self.schema, self.merge, self.layer = store, name, schema, merge, layer

    def _table(self, month: float) -> str:
        return f"{self.name}/i94mon={month}"

    def read(self, months: set[float] | None = None) -> DataFrame:
        """The stored rows, of all months or of those given."""
        spark = self.store.spark
        stored = _month_folders(spark, self.store.path(self.layer, self.name))
        paths = [self.store.current_path(self.layer, self._table(m)) for m in stored if months is None or m in months]
        paths = [p for p in paths if p]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace_month(self, month: float, rows: DataFrame) -> None:
        """Store ``rows`` in place of all that the month held."""
        self.store.overwrite(rows, self.layer, self._table(month), allow_schema_change=True)

    def apply_files(self, batches: list[tuple[float, DataFrame]]) -> None:
        """Merge the files of ``batches``, given with their months, one after the other."""
        shared = months_sharing_records([self.read(), *(batch for _, batch in batches)])
        for month, batch in batches:
            stored = _month_folders(self.store.spark, self.store.path(self.layer, self.name))
            self._apply(batch, {month} | {m for m in stored if m in shared.get(month, ())})

    def _apply(self, batch: DataFrame, months: set[float]) -> None:
        merged = self.merge(self.read(months), batch)
        merged = merged.persist() if len(months) > 1 else merged
        try:
            # The file's own month comes first, so a record that moves is never missing.
            for month in sorted(months, reverse=True):
                rows = merged.where(F.col("i94mon") == month)
                self.replace_month(month, rows)
        finally:
            merged.unpersist()


def months_sharing_records(tables: list[DataFrame], key: str = "cicid", month_col: str = "i94mon") -> dict[float, set[float]]:
    """For each month of ``tables``, the months in which one of its records occurs, itself included.

    Only ids and months are read, and each id is shuffled once, with its months as bits.
    """
    places = reduce(DataFrame.union, [t.select(key, month_col) for t in tables])
    months = sorted(r[0] for r in places.select(month_col).where(F.col(month_col).isNotNull()).distinct().collect())
    if not months:
        return {}
    # Beyond 62 months some have a bit in common and count as shared when one of them is.
    bits = {m: 1 << i % 62 for i, m in enumerate(months)}
    bit = F.element_at(F.create_map(*[F.lit(x) for pair in bits.items() for x in pair]), F.col(month_col))
    records = places.where(F.col(key).isNotNull()).groupBy(key).agg(F.bit_or(bit).alias("bits"))
    of_bit = [F.bit_or(F.when(F.col("bits").bitwiseAND(F.lit(b)) != 0, F.col("bits"))) for b in sorted(set(bits.values()))]
    found = dict(zip(sorted(set(bits.values())), records.agg(*of_bit).first()))
    return {m: {n for n in months if (found[bits[m]] or 0) & bits[n]} | {m} for m in months}


def upsert_monthly_files(spark: SparkSession, folder: str, store: TableStore, table: str) -> DataFrame:
    """Merge the monthly arrivals files of ``folder`` into ``table`` keyed by record id.

    The table holds one row per ``cicid`` after every file; an absent one starts empty.
    """
    target = MonthlyTable(store, table, ARRIVALS, upsert_latest)
    target.apply_files(monthly_batches(spark, folder))
    return target.read()


def record_version_history(spark: SparkSession, folder: str, store: TableStore, table: str) -> DataFrame:
    """Add the monthly arrivals files of ``folder`` to ``table``, which keeps every version of each record.

    The columns are those of the arrivals, ``version``, ``replaced_on`` and
    ``is_current`` (see :func:`add_versions`); an absent table starts empty.
    """
    schema = StructType([*ARRIVALS.fields, *VERSION_COLUMNS.fields])
    target = MonthlyTable(store, table, schema, add_versions)
    target.apply_files(monthly_batches(spark, folder))
    return target.read()


#: Travellers of one month of arrival, as far as one file holds them.
SKETCHES = StructType().add("month", DateType()).add("sketch", BinaryType())


def estimate_returning_travellers(
    spark: SparkSession, folder: str, store: TableStore, table: str, lg_k: int = SKETCH_LG_K
) -> DataFrame:
    """Sketch the travellers of the monthly files in ``folder``; return who comes back, over all files sketched so far.

    ``table`` keeps a sketch per file and month of arrival, so a new file is the only
    one read, and a corrected one replaces the sketches of its month.
    """
    stored = MonthlyTable(store, table, SKETCHES, layer="silver")
    for month, batch in monthly_batches(spark, folder):
        stored.replace_month(month, traveller_sketches(batch, lg_k))
    return returning_from_sketches(stored.read(), lg_k)


def _in_days(column: str, days: list) -> F.Column:
    """``column`` is one of ``days``; never NULL (a NULL day in the list matches NULL)."""
    known = [d for d in days if d is not None]
    test = F.coalesce(F.col(column).isin(known), F.lit(False)) if known else F.lit(False)
    return test | F.col(column).isNull() if None in days else test


#: Gold counts of one file: a folder per file, by month of arrival inside.
FILE_COUNTS = StructType([f for f in GOLD.fields if f.name != "total_city_population"]).add("arrival_month", DateType())


class GoldIncrementalRefresh:
    """Keep the gold table current as monthly arrivals files come in, for the first time or corrected.

    Gold counts are sums, so each file's decoded rows are counted per gold group
    and stored in the file's own folder, which a corrected file replaces as a
    whole.  The arrival dates that a file touches, or touched before it was
    corrected, are then recomputed from every file's counts for those dates.
    Gold is partitioned by arrival date, and only the touched dates are replaced;
    the files of all others stay as they are.  A date that a corrected file
    leaves without rows keeps an empty partition: one row without a count, which
    :meth:`gold` leaves out.  A job stopped at any point resumes by applying the file again.

    With ``keep_silver`` the decoded rows are stored as well, one folder per file.
    The labels are read once for all files; :meth:`close` frees them.
    """

    def __init__(self, spark: SparkSession, root: str, label_files: DataFrame, cities: DataFrame, keep_silver: bool = False) -> None:
        self.spark = spark
        self.silver_path = f"{root}/silver/i94_immigration_by_file"
        self.counts_path = f"{root}/silver/arrival_counts_by_file"
        self.replaced_path = f"{root}/silver/replaced_dates_by_file"
        self.gold_path = f"{root}/gold/{TABLE}"
        self.keep_silver = keep_silver
        self.entries = lookup_entries(label_files).persist()
        self.lookups = lookups_from_entries(self.entries)
        self.lookup_rows = row_counts(self.entries, "lookup")
        self.cities = cities.select("city", "state_code", "total_population").distinct()
        self.city_rows = self.cities.count()

    def close(self) -> None:
        self.entries.unpersist()

    def _dates(self, path: str) -> set:
        """Arrival dates in a stored folder; none where it does not exist."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        if not folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(folder):
            return set()
        return {r[0] for r in self.spark.read.schema("arrival_date date").parquet(path).distinct().collect()}

    def apply_file(self, file_rows: DataFrame, file_id: str) -> list:
        """Count one file in place of its earlier delivery and recompute the gold dates of both; returns those dates."""
        silver = silver_arrivals(file_rows, self.lookups, self.lookup_rows)
        if self.keep_silver:
            path = f"{self.silver_path}/file_id={file_id}"
            silver.write.mode("overwrite").parquet(path)
            silver = self.spark.read.schema(silver.schema).parquet(path)
        path, replaced = f"{self.counts_path}/file_id={file_id}", f"{self.replaced_path}/file_id={file_id}"
        before = self._dates(path)
        if before:
            # Written down first: once the counts are replaced, they no longer tell these dates.
            before |= self._dates(replaced)
            self.spark.createDataFrame([(d,) for d in before], "arrival_date date").coalesce(1).write.mode("overwrite").parquet(replaced)
        counts = group_arrivals(silver).withColumn("arrival_month", F.trunc("arrival_date", "month"))
        counts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("arrival_month").parquet(path)
        touched = list(before | self._dates(path))
        if not touched:
            return touched
        months = {None if d is None else d.replace(day=1) for d in touched}
        stored = self.spark.read.schema(FILE_COUNTS).parquet(self.counts_path)
        partial = stored.where(_in_days("arrival_month", list(months)) & _in_days("arrival_date", touched))
        # Each date stays in one task, which sums it, joins it and writes it as one file.  Opening
        # the files takes longer than filling them, so tasks follow the dates and not their size.
        tasks = min(len(touched), 4 * self.spark.sparkContext.defaultParallelism)
        summed = partial.repartition(tasks, "arrival_date").groupBy(*GOLD_KEYS).agg(F.sum("count").cast("bigint").alias("count"))
        recomputed = add_city_population(summed, self.cities, self.city_rows)
        if before:
            empty = self.spark.createDataFrame([(d,) for d in before], "arrival_date date")
            recomputed = recomputed.unionByName(empty, allowMissingColumns=True).repartition(tasks, "arrival_date")
        recomputed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_date").parquet(self.gold_path)
        return touched

    def silver(self) -> DataFrame:
        """The decoded rows of all files, with ``file_id``."""
        return self.spark.read.parquet(self.silver_path)

    def gold(self) -> DataFrame:
        """The current gold rows."""
        return documented(self.spark.read.schema(GOLD).parquet(self.gold_path).where("count is not null").select(*GOLD.fieldNames()))


def refresh_gold_from_monthly_files(
    spark: SparkSession, folder: str, landing: str, root: str, corrected: str | None = None, cities: str = raw.CITY_DEMOGRAPHICS
) -> DataFrame:
    """Apply the monthly arrivals files of ``folder`` in ascending month; return the maintained gold.

    The files of ``corrected``, if given, then replace those of their months, in
    silver and in gold.  Lookups and the table ``cities`` come from ``landing``.  The
    touched dates of one monthly file are at most a few months of days, so every list
    and filter built from them is bounded by the calendar, not by the data.
    """
    use_utc(spark)
    job = GoldIncrementalRefresh(
        spark,
        root,
        raw.read_raw(spark, landing, raw.LABEL_FILES),
        bronze_cities(raw.read_raw(spark, landing, cities)),
        keep_silver=corrected is not None,
    )
    try:
        for files in filter(None, (folder, corrected)):
            for month, batch in monthly_batches(spark, files):
                job.apply_file(batch, f"m{int(month):02d}")
    finally:
        job.close()
    return job.gold()


# -- gold versions ------------------------------------------------------------------


def publish_each_delivery(spark: SparkSession, folder: str, landing: str, store: TableStore, cities: str) -> None:
    """Write gold anew after every monthly file of ``folder``, each time over all files so far.

    A file is counted once; its counts are added to those of the files before.
    Every version carries the month of its newest file in the metadata of ``count``.
    """
    use_utc(spark)
    entries = lookup_entries(raw.read_raw(spark, landing, raw.LABEL_FILES))
    lookups, lookup_rows = lookups_from_entries(entries), row_counts(entries, "lookup")
    cities = bronze_cities(raw.read_raw(spark, landing, cities))
    working, total = TableStore(spark, store.root), None  # of the running totals the usual few versions stay
    for month, batch in monthly_batches(spark, folder):
        counts = group_arrivals(silver_arrivals(batch, lookups, lookup_rows))
        if total is not None:
            counts = counts.union(total).groupBy(*GOLD_KEYS).agg(F.sum("count").alias("count"))
        total = working.overwrite(counts, "silver", "arrival_counts")
        gold = documented(add_city_population(total, cities))
        about = {**gold.schema["count"].metadata, "last_month": int(month)}
        store.overwrite(gold.withMetadata("count", about), "gold", TABLE)


def gold_versions(store: TableStore) -> DataFrame:
    """One row per complete gold version in storage: ``last_month``, ``is_current``, ``gold_rows`` and ``arrivals``."""
    spark, current = store.spark, store.current_path("gold", TABLE)
    found = spark.createDataFrame([], "last_month int, is_current boolean, gold_rows bigint, arrivals bigint")
    for version in store.committed_versions("gold", TABLE):
        gold = spark.read.parquet(version)
        last_month = gold.schema["count"].metadata.get("last_month")
        found = found.union(
            gold.agg(
                F.lit(last_month).cast("int").alias("last_month"), F.lit(version == current).alias("is_current"),
                F.count(F.lit(1)).alias("gold_rows"), F.coalesce(F.sum("count"), F.lit(0)).alias("arrivals"),
            )
        )
    return found
