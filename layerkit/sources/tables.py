"""The layered table store: bronze, silver and gold tables under one root.

A table is addressed by ``(layer, name)`` and lives at ``<root>/<layer>/<name>``.

With the default Parquet format every write of a table goes to a new
version folder, named by time and a random part, so writers never share one.
Spark's job commit writes ``_SUCCESS`` into the folder only after every task
has committed, and readers take the newest version that has it.  A job stopped
mid-write therefore leaves the previous version in force: a reader never sees
a partial or doubled table, and a rerun simply commits the next version.  Of
the versions that an application writes itself, the newest few stay.  Those of
earlier applications are history: :meth:`TableStore.prune` counts them and
names those to remove, which is left to their owner.

With ``fmt="delta"`` (when the Delta Lake package is on the classpath)
the table is written in place with ``mode("overwrite")``, and Delta's own
log gives the same guarantee.
"""

from __future__ import annotations

import contextlib
import threading
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from layerkit.session import storage_root

_SUCCESS = "_SUCCESS"
_VERSION_PREFIX = "v"
#: Folder inside a version for appended batches (hidden when Spark lists the version itself).
_APPENDED = "_appended"
#: Versions of a table that one application leaves behind.
KEEP_VERSIONS = 5

#: Parquet settings that keep pre-1900 instants exact: 64-bit microsecond
#: timestamps (which filters can also be pushed into) and no Julian
#: calendar rebasing of old dates.
HISTORIC_TIMESTAMP_CONF = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}


_written_lock = threading.Lock()
#: Version folders this application has committed, oldest first, by table path.
_written: dict[str, list[str]] = {}
_conf_lock = threading.Lock()
_conf_users = 0
_conf_saved: dict[str, str | None] = {}


@contextlib.contextmanager
def historic_timestamp_writes(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`HISTORIC_TIMESTAMP_CONF` while writes are running.

    Several threads may write at once: the first one in saves and sets the
    settings, the last one out restores them.
    """
    global _conf_users
    with _conf_lock:
        if _conf_users == 0:
            _conf_saved.clear()
            _conf_saved.update({k: spark.conf.get(k, None) for k in HISTORIC_TIMESTAMP_CONF})
            for key, value in HISTORIC_TIMESTAMP_CONF.items():
                spark.conf.set(key, value)
        _conf_users += 1
    try:
        yield
    finally:
        with _conf_lock:
            _conf_users -= 1
            if _conf_users == 0:
                for key, value in _conf_saved.items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


class SchemaMismatchError(ValueError):
    """Raised when an overwrite would silently change a table's schema."""


class TableStore:
    """Read, replace and create layered tables under a root URI."""

    def __init__(
        self, spark: SparkSession, root: str, fmt: str = "parquet", keep_versions: int | None = KEEP_VERSIONS
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        #: Own versions that a write leaves; None removes none until :meth:`prune` is called.
        self.keep_versions = keep_versions

    @classmethod
    def for_session(cls, spark: SparkSession, root: str | None = None, fmt: str = "parquet") -> "TableStore":
        """A store at :func:`layerkit.session.storage_root`."""
        return cls(spark, storage_root(spark, root) + "/tables", fmt)

    # -- paths -----------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _fs(self, path: str):
        jvm = self.spark._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        return jpath.getFileSystem(self.spark._jsc.hadoopConfiguration()), jpath

    def versions(self, layer: str, name: str) -> list[str]:
        """Version folders of a table, newest first, whether committed or not."""
        return self._matching(f"{self.path(layer, name)}/{_VERSION_PREFIX}*")[::-1]

    def committed_versions(self, layer: str, name: str) -> list[str]:
        """Folders of the versions that are complete, newest first."""
        return [v.removesuffix(f"/{_SUCCESS}") for v in self._matching(f"{self.path(layer, name)}/{_VERSION_PREFIX}*/{_SUCCESS}")[::-1]]

    def _matching(self, pattern: str) -> list[str]:
        """Paths that match, in order of name; one call to the file system."""
        fs, path = self._fs(pattern)
        return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])

    def current_path(self, layer: str, name: str) -> str | None:
        """Folder of the newest committed version, or None when there is none."""
        if self.fmt != "parquet":
            return next(iter(self._matching(self.path(layer, name))), None)
        return next(iter(self.committed_versions(layer, name)), None)

    # -- operations ------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def read(self, layer: str, name: str) -> DataFrame:
        """The table's current contents."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} has no committed version under {self.root}")
        table = self.spark.read.format(self.fmt).load(path)
        batches = self._appended(path) if self.fmt == "parquet" else []
        return table.unionByName(self.spark.read.schema(table.schema).parquet(*batches)) if batches else table

    def _appended(self, version: str) -> list[str]:
        """Completely written batches that were appended to a version."""
        return [b.removesuffix(f"/{_SUCCESS}") for b in self._matching(f"{version}/{_APPENDED}/*/{_SUCCESS}")]

    def append(self, df: DataFrame, layer: str, name: str, batch: str) -> None:
        """Add ``df`` to the table as the batch of that name; writing a batch again replaces it.

        Rows already stored stay untouched and are not looked at, so a batch
        costs the same however many came before.  If the table is replaced while
        the batch is written, the batch is written again to the new version.
        A missing table is created with the columns of ``df``.
        """
        self.create_empty(df.schema, layer, name)
        if self.fmt != "parquet":
            # The table's own log drops a batch that it has already committed.
            app, _, number = batch.rpartition("-")
            df.write.format(self.fmt).mode("append").option("txnAppId", app).option("txnVersion", number).save(self.path(layer, name))
            return
        version, written_to = self.current_path(layer, name), None
        while version != written_to:
            self._check_schema(df, layer, name, version)
            self._save(df.write.format(self.fmt).mode("overwrite"), (), f"{version}/{_APPENDED}/{batch}")
            version, written_to = self.current_path(layer, name), version

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: Sequence[str] = (),
        allow_schema_change: bool = False,
    ) -> DataFrame:
        """Replace the whole table with ``df`` and return the table as written.

        Like a Delta table, an existing table refuses a write whose column
        names or types differ unless ``allow_schema_change`` is set.  Reruns
        on the same input leave exactly one copy of it.
        """
        current = self.current_path(layer, name)
        if current is not None and not allow_schema_change:
            self._check_schema(df, layer, name, current)
        if self.fmt != "parquet":
            self._save(df.write.format(self.fmt).mode("overwrite"), partition_by, self.path(layer, name))
            return self.spark.read.format(self.fmt).load(self.path(layer, name))
        target = f"{self.path(layer, name)}/{_VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._save(df.write.format(self.fmt).mode("errorifexists"), partition_by, target)
        self._forget_old(self.path(layer, name), target)
        return self.spark.read.format(self.fmt).load(target)

    def _forget_old(self, table: str, target: str) -> None:
        """Delete this application's own versions of a table beyond the newest ``keep_versions``."""
        with _written_lock:
            own = _written.setdefault(table, [])
            own.append(target)
            old = own[: -self.keep_versions] if self.keep_versions else []
            own[:] = own[len(old) :]
        for version in old:
            self._delete_own(version)

    def _delete_own(self, version: str) -> None:
        fs, path = self._fs(version)
        fs.delete(path, True)

    def prune(self, layer: str, name: str, keep: int) -> list[str]:
        """Free the storage of all but the newest ``keep`` complete versions, whoever wrote them.

        Removes those that this application wrote and returns the others, which
        belong to earlier applications and are left for their owner to remove.
        Versions that stay are not touched, and asking again changes nothing.
        """
        if keep < 1:
            raise ValueError("the current version of a table always stays")
        surplus = [v.rpartition("/")[2] for v in self.committed_versions(layer, name)[keep:]]
        table, left = self.path(layer, name), []
        for version in (f"{table}/{label}" for label in surplus):
            with _written_lock:
                own = version in _written.get(table, [])
                if own:
                    _written[table].remove(version)
            if own:
                self._delete_own(version)
            else:
                left.append(version)
        return left

    def _check_schema(self, df: DataFrame, layer: str, name: str, version: str) -> None:
        stored = self.spark.read.format(self.fmt).load(version).schema
        if _shape(stored) != _shape(df.schema):
            raise SchemaMismatchError(f"{layer}.{name}: stored {stored.simpleString()} differs from {df.schema.simpleString()}")

    def _save(self, writer, partition_by: Sequence[str], target: str) -> None:
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with historic_timestamp_writes(self.spark):
            writer.save(target)

    def create_empty(self, schema: StructType, layer: str, name: str) -> bool:
        """Create the table with ``schema`` and no rows unless it exists.

        Returns whether the table existed before; an existing table keeps
        its rows and schema.
        """
        if self.exists(layer, name):
            return True
        self.overwrite(self.spark.createDataFrame([], schema), layer, name)
        return False


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
