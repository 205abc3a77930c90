"""Mix sources to target weights.

Documents are put in a random but repeatable order within their source by
hashing id and text.  A histogram of that order, summed up per source, tells
in which slice of the order the source's budget of words runs out; exact
running sums inside that one slice give the document at which it does.  The
cut is one row per source, so the texts themselves are never shuffled.
Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerkit.llm.common import WORD, durable, given, set_apart
from layerkit.operators.broadcast import bounded_broadcast


def n_words(text: Column) -> Column:
    """Words in a text (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], volume: float, max_epochs: int) -> DataFrame:
    """Words to take from each source: ``sizes`` (source, source_size) with ``target`` added.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``volume`` times all words.  A source gives at most ``max_epochs`` times its
    own words; what it cannot give is shared by weight among the others.  With
    sources sorted by how soon they fill up, the final level per weight is the
    largest one found by assuming that exactly the sources before are full.
    The window runs over one row per source.
    """
    every, by_name = Window.partitionBy(), Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(by_name) - 1) % len(weights)]
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    total = F.least(F.lit(float(volume)), F.lit(float(max_epochs))) * F.sum("source_size").over(every)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("weight", turn)
        .withColumn("most", F.col("source_size") * float(max_epochs))
        .withColumn("level", level)
        .withColumn("target", F.least(F.col("most"), F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    volume: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes, repeats counted).

    A source takes part whole as often as its target allows (epochs), then up to
    the exact word at which the target is reached; the document there gives
    only its first words to the count.  Null texts have size 0, null sources
    form one source, rows that repeat exactly share the cut evenly, and an
    empty table stays empty.  Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "taken")
    columns, docs = docs.columns, set_apart(docs)
    key = F.xxhash64(F.lit(seed), F.col(f"own_{id_col}"), F.col("own_text"))
    sized = durable(docs.select(F.col("own_source").alias("source"), n_words(F.col("own_text")).alias("size"), key.alias("key")))

    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    by_source = durable(by_source)
    rows = by_source.agg(F.sum("n")).first()[0] or 1
    # About as many slices as rows in a slice: both the sums and the last running sum stay small.
    bits = max(1, math.ceil(math.log2(rows) / 2))
    targets = source_targets(by_source.select("source", "source_size"), weights, volume, max_epochs)
    budget = F.round("target").cast("long")
    targets = durable(
        targets.withColumn("epochs", F.coalesce(F.floor(budget / F.col("source_size")), F.lit(0)))
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
    )
    n_sources = targets.count()

    sliced = sized.withColumn("slice", F.shiftrightunsigned("key", 64 - bits))
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    edge = (
        sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .join(_named(targets.select("source", "rest"), n_sources, "edge_source"), F.col("source").eqNullSafe(F.col("edge_source")))
        .where("before <= rest and rest < before + words")
        .select("edge_source", F.col("slice").alias("edge_slice"), F.col("rest") - F.col("before"))
        .toDF("edge_source", "edge_slice", "room")
    )
    within = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sliced.join(
            bounded_broadcast(edge, n_sources),
            F.col("source").eqNullSafe(F.col("edge_source")) & (F.col("slice") == F.col("edge_slice")),
        )
        .groupBy("source", "key", "room").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("copies"))
        .withColumn("before", F.coalesce(F.sum("words").over(within), F.lit(0)))
        .where("before <= room and room < before + words")
        .select(F.col("source").alias("cut_source"), F.col("key").alias("cut_key"), F.floor((F.col("room") - F.col("before")) / F.col("copies")).alias("cut_words"))
    )
    plan = durable(
        targets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left")
        .select(F.col("source").alias("plan_source"), "source_size", "target", "epochs", "cut_key", "cut_words")
    )

    # Order keys as unsigned numbers, as the slices do.
    def rank(c: Column) -> Column:
        return c.bitwiseXOR(F.lit(-(2**63)))

    extra = (
        F.when(F.col("cut_key").isNull(), 0)
        .when(rank(F.col("mix_key")) < rank(F.col("cut_key")), F.col("size"))
        .when(F.col("mix_key") == F.col("cut_key"), F.col("cut_words"))
        .otherwise(0)
    )
    return (
        docs.withColumn("mix_key", key)
        .withColumn("size", n_words(F.col("own_text")))
        .join(bounded_broadcast(plan, n_sources), F.col("own_source").eqNullSafe(F.col("plan_source")))
        .withColumn("taken", (F.col("epochs") * F.col("size") + extra).cast("long"))
        .select(*given(columns), "size", "source_size", "target", "taken")
    )


def _named(df: DataFrame, rows: int, source: str) -> DataFrame:
    return bounded_broadcast(df.withColumnRenamed("source", source), rows)


def drawn_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as ``taken`` touches it; the one at the cut stays whole."""
    times = F.when(F.col("size") > 0, F.ceil(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    docs = mixed.drop("size", "source_size", "target", "taken")
    repeated = mixed.select(*[F.col(f"`{c}`").alias(f"own_{c}") for c in docs.columns], F.explode(F.array_repeat(F.lit(1), times)))
    return repeated.select(*given(docs.columns))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a 5:2:1 mix of one and a half corpora takes from each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")
