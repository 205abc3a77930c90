"""Remove boilerplate: lines that many different sites share.

The sites of each distinct line are counted with HyperLogLog sketches, which
merge by aggregation and stay small however often a line occurs.  Where a
sketch cannot tell on which side of the threshold a line falls, its distinct
sites are counted exactly.  Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm.common import durable, given, set_apart
from layerkit.operators.broadcast import bounded_broadcast

#: 2^10 registers: a standard error of about 3 percent.
SKETCH_BITS = 10
#: Share of the threshold on both sides within which sites are counted exactly: over five standard errors.
MARGIN = 0.2


def line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    bare = F.btrim(line, F.lit(" \t\n\v\f\r"))
    return F.when(bare != "", F.xxhash64(bare))


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """``line``: keys that occur on at least ``min_sites`` sites in ``lines`` (site, line)."""
    lines = lines.where("line is not null and site is not null")
    # A line that occurs less often than min_sites cannot be on as many sites.
    counted = (
        lines.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.hll_sketch_agg(F.xxhash64("site"), SKETCH_BITS).alias("sites"))
        .where(F.col("n") >= min_sites).select("line", F.hll_sketch_estimate("sites").alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN))
    )
    counted = durable(counted)
    near = counted.where(F.col("sites") <= min_sites * (1 + MARGIN)).select("line")
    exact = lines.join(bounded_broadcast(near), "line", "left_semi").distinct().groupBy("line").count().where(F.col("count") >= min_sites)
    return counted.where(F.col("sites") > min_sites * (1 + MARGIN)).select("line").union(exact.select("line"))


def remove_widespread_lines(docs: DataFrame, min_sites: int = 10, site_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text``, and ``n_lines`` and ``n_removed``.

    Lines compare without the white space around them; blank lines, null
    texts and documents without an id stay as they are, and occurrences
    without a site do not count.  Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    columns, docs = docs.columns, set_apart(docs)
    text = F.col("own_text")
    keys = F.array_distinct(F.transform(F.split(text, "\n"), line_key))
    # Texts are split and hashed once; all counting works on the hashes.
    hashed = durable(docs.select(F.col(f"own_{id_col}").alias("hit_id"), F.col(f"own_{site_col}").alias("site"), keys.alias("keys")))
    lines = hashed.select("hit_id", "site", F.explode("keys").alias("line"))
    common = durable(widespread_lines(lines.select("site", "line"), min_sites))
    hit = lines.join(bounded_broadcast(common), "line", "left_semi").groupBy("hit_id").agg(F.collect_set("line").alias("cut"))
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("cut", line_key(line)), F.lit(False)))
    return (
        docs.join(hit, F.col(f"own_{id_col}") == F.col("hit_id"), "left")
        .withColumn("n_lines", F.when(text.isNull(), 0).otherwise(F.size(lines)))
        .withColumn("kept", F.when(F.col("cut").isNull(), text).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_removed", F.when(F.col("cut").isNull(), 0).otherwise(F.size(lines) - F.size(kept)))
        .select(*[F.col("kept").alias("text") if c == "text" else own for c, own in zip(columns, given(columns))], "n_lines", "n_removed")
    )


def boilerplate_free_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_widespread_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
