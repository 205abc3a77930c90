"""From raw documents to training shards: five stages over one table.

Each stage takes the documents its predecessor kept and returns those it keeps
itself, with the columns of the table; the last one adds each row's shard.
Between stages the rows are written as Parquet and read again, so a stage that
fails can be run anew from the last table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerkit.llm import decontamination, mixing, sharding, simhash, toxicity
from layerkit.session import storage_root


def whole(docs: DataFrame) -> DataFrame:
    """``docs`` with each row packed in ``document`` beside what the operators read, so that none of its columns is replaced."""
    return docs.select("doc_id", "text", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the folder's labels, does not reject."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score_toxicity(whole(docs), model).where("toxicity < 0.5").select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and rows without an id.

    Of rows that repeat both id and text one stays.
    """
    groups = simhash.near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the folder's benchmark."""
    found = decontamination.find_benchmark(whole(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where("n_hit = 0").select("document.*")


def draw_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources in target proportions; a document drawn twice appears twice."""
    return mixing.drawn_documents(mixing.mix_sources(whole(docs))).select("document.*")


def pack_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row with its shard and its slot there."""
    return sharding.assign_shards(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("benchmark", drop_contaminated),
    ("mixing", draw_mix),
    ("sharding", pack_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; each stage's table stays under the storage root."""
    root = f"{storage_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
