"""Find documents with equal texts by comparing the complete texts.

A corpus that fits no table is divided by hash until its parts do.  First each
task collapses the copies among its own rows, so a text that fills a third of
the corpus travels once per task and not once per row.  The texts that remain
are dealt into buckets by hash, in Spark's shuffle files, and each bucket
streams through one table of distinct texts.  A text that finds the table full
is passed on, and what was passed on is dealt anew by another hash, as often as
it takes.  The table is a ``dict``: it uses open addressing, and an entry
matches only if the whole text is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from itertools import count

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.common import durable, stored

#: Memory that one table may fill; a bucket holds half of it on average.
TABLE_BYTES = 64 << 20
#: What a row costs beside its text.
ROW_BYTES = 256
#: White space that does not count when texts are compared.
BLANKS = b" \t\n\v\f\r"

# A record is a text and the copies found so far.  Its best row is the least (shortness, no_id, id, row).
_BEST = ("shortness", "no_id", "id", "row")
_BEST_TYPES = "shortness int, no_id boolean, id long, row long"
_RECORD = f"record long, text binary, n long, {_BEST_TYPES}, digest binary"


def _collapse_task(batches: Iterator[pd.DataFrame], table_bytes: int) -> Iterator[pd.DataFrame]:
    """Every row with its ``record``; the first row of a record carries the text and speaks for the others."""
    numbers, table, rows, used = count(TaskContext.get().partitionId() << 33), {}, [], 0

    def flush() -> pd.DataFrame:
        # A record is known by the number of its first row.
        out = [(*own, row, e[0], *((text, e[1], *e[2]) if row == e[0] else [None] * 6)) for row, own, text, e in rows]
        return pd.DataFrame(out, columns=["own_no_id", "own_id", "own_row", "record", "text", "n", *_BEST])

    for batch in batches:
        for no_id, doc, raw, length in batch.itertuples(index=False):
            text, row = raw.translate(None, BLANKS), next(numbers)
            best = (-length, no_id, doc, row)
            entry = table.get(text)
            if entry is None:
                entry = table[text] = [row, 0, best]
                used += len(text)
            entry[1] += 1
            entry[2] = min(entry[2], best)
            rows.append((row, (no_id, doc), text if row == entry[0] else None, entry))
            used += ROW_BYTES
            if used > table_bytes:
                yield flush()
                table, rows, used = {}, [], 0
    yield flush()


def _settle_bucket(batches: Iterator[pd.DataFrame], table_bytes: int) -> Iterator[pd.DataFrame]:
    """The final count and best row of every record whose text found room; the others pass unchanged, with their text."""
    table, records, used = {}, [], 0
    columns = ["record", "text", "n", *_BEST, "digest"]
    for batch in batches:
        passed = []
        for record, text, n, *best in batch.itertuples(index=False):
            entry = table.get(text)
            if entry is None:
                if used > table_bytes:
                    passed.append((record, text, n, *best, None))
                    continue
                entry = table[text] = [0, best]
                used += len(text) + ROW_BYTES
            entry[0] += n
            entry[1] = min(entry[1], best)
            records.append((record, text))
        yield pd.DataFrame(passed, columns=columns)
    digests = {text: sha256(text).digest() for text in table}
    yield pd.DataFrame([(record, None, table[text][0], *table[text][1], digests[text]) for record, text in records], columns=columns)


def find_copies(docs: DataFrame, id_col: str = "doc_id", table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal if they are identical without ASCII white space; a null text
    counts as an empty one.  Of equal texts the longest original stays, then
    the smallest id (rows without id last); of rows that agree in both exactly
    one.  ``keep_id`` is the id of the row that stays, ``text_sha256`` the digest
    of the text without white space.  Ids are whole numbers; other columns are not read.
    """
    text, own = F.coalesce("text", F.lit("")), F.col(id_col).cast("long")
    rows = docs.select(
        own.isNull().alias("no_id"), F.coalesce(own, F.lit(0)).alias("id"), text.cast("binary").alias("text"), F.char_length(text).alias("length")
    )
    collapsed = rows.mapInPandas(
        lambda batches: _collapse_task(batches, table_bytes),
        f"own_no_id boolean, own_id long, own_row long, record long, text binary, n long, {_BEST_TYPES}",
    )
    rows = stored(collapsed)

    records = rows.where("n is not null").select("record", "text", "n", *_BEST)
    settled = []
    for seed in count():
        n_bytes = records.agg(F.sum(F.octet_length("text") + F.lit(ROW_BYTES))).first()[0]
        if not n_bytes and settled:
            break
        n_buckets = max(docs.sparkSession.sparkContext.defaultParallelism, 2 * (n_bytes or 0) // table_bytes + 1)
        dealt = records.repartition(n_buckets, F.xxhash64(F.lit(seed), "text"))
        dealt = durable(dealt.mapInPandas(lambda batches: _settle_bucket(batches, table_bytes), _RECORD))
        settled.append(dealt.where("text is null"))
        records = dealt.where("text is not null").drop("digest")
    verdicts = reduce(DataFrame.union, settled).select("record", "n", *_BEST, "digest")
    return rows.select("own_no_id", "own_id", "own_row", "record").join(verdicts, "record").select(
        F.when(~F.col("own_no_id"), F.col("own_id")).alias(id_col),
        F.when(~F.col("no_id"), F.col("id")).alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("own_row") == F.col("row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another one, and which of them stays."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"))
