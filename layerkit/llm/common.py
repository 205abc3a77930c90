"""Helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.operators.broadcast import bounded_broadcast

#: Words as runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def set_apart(df: DataFrame) -> DataFrame:
    """``df`` with every column renamed to ``own_<name>``, so that none can clash with an operator's working columns."""
    return df.toDF(*[f"own_{c}" for c in df.columns])


def given(columns: Sequence[str]) -> list[Column]:
    """The columns of a table that was set apart, under their names again."""
    return [F.col(f"`own_{c}`").alias(c) for c in columns]


def durable(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so a lost executor costs no recomputation.

    The folder is the one the application names in ``spark.checkpoint.dir``;
    only where none is set does it fall back to the SQL warehouse folder.
    """
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def _shared_folder(spark: SparkSession) -> str:
    if not spark.sparkContext.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(shared or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    return spark.sparkContext.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as Parquet in the shared checkpoint folder.

    Unlike :func:`durable` it is compressed, and later steps read only the
    columns they need, which pays for rows that carry whole texts.
    """
    spark = df.sparkSession
    path = f"{_shared_folder(spark)}/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_pair_blocks(df: DataFrame, group: Sequence[str], member: str, limit: int) -> DataFrame:
    """Split groups of over ``limit`` rows so that any two members still meet.

    Adds ``block``: members of a large group are dealt into ``parts`` hash
    classes and every pair of classes forms one block of about ``2 * limit``
    rows, so no task holds more, whatever the size of the group.  Rows of
    other groups stay single, in block 0.  Groups are matched null-safely.
    """
    large = (
        df.groupBy(*group)
        .agg(F.ceil(F.count(F.lit(1)) / limit).cast("int").alias("parts"))
        .where("parts > 1")
        .select(*[F.col(c).alias(f"large_{c}") for c in group], "parts")
    )
    n_large = large.count()
    if not n_large:
        return df.withColumn("block", F.lit(0))
    same = [F.col(c).eqNullSafe(F.col(f"large_{c}")) for c in group]
    mine = F.pmod(F.xxhash64(member), F.col("parts")).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), F.col("parts") - 1),
        lambda other: F.least(mine, other) * F.col("parts") + F.greatest(mine, other),
    )
    return (
        df.join(bounded_broadcast(large, n_large), same, "left")
        .withColumn("block", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(blocks)))
        .drop("parts", *[f"large_{c}" for c in group])
    )
