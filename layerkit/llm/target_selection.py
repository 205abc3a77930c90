"""Draw the documents that resemble a target corpus.

Every word, pair and triple of consecutive words is a feature, filed in one of
a fixed number of buckets by its checksum.  A bucket that is more frequent in
the target than in the corpus speaks for a document, by the logarithm of that
ratio.  Documents are then drawn without replacement in proportion to the
likelihood ratio of their features: Gumbel noise from each id is added to the
logarithm and the highest sums win, so a draw can be repeated.

The texts are scanned once, by an overlapped regular expression over words
with single spaces between them, and the bucket numbers are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.common import durable, stored
from layerkit.llm.decontamination import words_of

#: A place where a word begins, and from there the word, the pair and the triple up to a word's end.
_NGRAMS = regex.compile(rb" ((([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+)(?= |$)")


def ngram_buckets(words: list[bytes], n_buckets: int) -> np.ndarray:
    """Buckets of all runs of one to three words."""
    text = b" " + b" ".join(words)
    spans = map(regex.Match.groups, _NGRAMS.finditer(text, overlapped=True))
    n = len(words)
    sums = np.fromiter(map(crc32, chain.from_iterable(spans)), np.uint32, 3 * n).reshape(n, 3)
    # The last words begin no triple, the very last no pair: these repeat the shorter run.
    return np.concatenate([sums[: n - 2, 0] if n > 2 else sums[:0, 0], sums[: max(0, n - 1), 1], sums[:, 2]]) % n_buckets


def _bucket_counts(features: DataFrame, n_buckets: int) -> np.ndarray:
    """How many features of all rows fall in each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for buckets in batch["buckets"]:
                total += np.bincount(np.frombuffer(buckets, np.uint16), minlength=n_buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(n_buckets, np.int64)
    for bucket, n in features.select("buckets").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    n_buckets: int = 10_000,
    seed: int = 42,
    id_col: str = "doc_id",
) -> DataFrame:
    """``(id, n_features, weight, score, rank)`` for every row of ``docs``.

    ``weight`` is the log-likelihood ratio of a text's features under ``target``
    and under ``docs``, in thousandths; ``score`` adds the noise of the row's id.
    Of the rows with at least ``min_words`` words the highest scores are drawn,
    ``percent`` of them, and numbered in ``rank`` from 1 (null: not drawn); ties go
    to the smaller id.  Upper-case ASCII letters count as lower-case ones.  A null
    text has no words, rows without id come last among equals, and no other
    column is read.  At most 65,536 buckets.
    """

    @F.pandas_udf("n_words long, buckets binary")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for words in map(words_of, texts):  # the words of one text at a time
            rows.append((len(words), ngram_buckets(words, n_buckets).astype(np.uint16).tobytes()))
        return pd.DataFrame(rows, columns=["n_words", "buckets"])

    features = stored(docs.select(F.col(id_col).alias("id"), scan("text").alias("f")).select("id", "f.*"))
    wanted = _bucket_counts(target.select(scan("text").alias("f")).select("f.*"), n_buckets)
    held = _bucket_counts(features, n_buckets)
    # One number per bucket, whatever the size of the corpus.
    ratios = ((wanted + 1) * (held.sum() + n_buckets)) / ((held + 1) * (wanted.sum() + n_buckets))
    gains = np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()])

    @F.pandas_udf("n_features long, weight long")
    def weigh(buckets: pd.Series) -> pd.DataFrame:
        found = [np.frombuffer(b, np.uint16) for b in buckets]
        return pd.DataFrame({"n_features": list(map(len, found)), "weight": [int(gains[b].sum()) for b in found]})

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))).cast("binary"), 256)
    noise = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = features.select("id", (F.col("n_words") >= min_words).alias("eligible"), weigh("buckets").alias("f")).select(
        "id", "eligible", "f.*", (F.col("f.weight") + noise).cast("long").alias("score")
    )

    # Sorted as a whole and kept that way; a row's rank is its place in its partition after all partitions before.
    in_order = durable(scored.orderBy(F.desc("eligible"), F.desc("score"), F.asc_nulls_last("id")))
    placed = in_order.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("place"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    parts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.count_if("eligible").alias("eligible"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("eligible").over(Window.partitionBy()).alias("all"))
    rank = F.col("earlier") + F.col("place") + 1
    return placed.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_col), "n_features", "weight", "score",
        F.when(rank <= F.floor(F.col("all") * percent / 100), rank).alias("rank"),
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that resembles the benchmark most, with the noise of the draw."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_like_target(docs, benchmark)
