"""Columns of the user's own tables come back unchanged, whatever their names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from layerkit.llm.decontamination import find_benchmark
from layerkit.llm.language import identify_languages
from layerkit.llm.line_spread import remove_widespread_lines
from layerkit.llm.mixing import drawn_documents, mix_sources
from layerkit.llm.sharding import assign_shards

#: Names that the operators use inside, and some of their results.
NAMES = (
    "anchor bundle bundle_shard component copies copy cut cut_key cut_source cut_words document edge_source epochs fingerprint found hit_id "
    "host_sums key kept known_host lines mix_key n n_hit order_key own_text place plan_source posterior rest share single_group site slice "
    "suffix sums text_group text_likelihood times toxicity words"
).split()


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["some shared line\nand words of number %d" % (i % 9) for i in range(60)] + [None, ""]
    rows = [(i, text, f"s{i % 12}", "en") for i, text in enumerate(texts)] + [(None, "no id", None, None), (None, "no id", None, None), (3, texts[3], "s3", "en")]
    plain = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    return plain.select("*", *[F.concat(F.lit(f"{name} "), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias(name) for name in NAMES])


def check(result, but=()):
    names = [n for n in NAMES if n not in but]
    rows = result.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("-")).alias("id"), *names).collect()
    assert all(r[n] == f"{n} {r.id}" for r in rows for n in names)
    return len(rows)


def test_operators(spark, docs):
    mixed = mix_sources(docs)
    assert check(mixed) == docs.count()
    assert check(drawn_documents(mixed)) > 0
    assert check(remove_widespread_lines(docs, 5)) == docs.count()
    benchmark = spark.createDataFrame([("b", "and words of number 4")], "item_id string, text string")
    assert check(find_benchmark(docs, benchmark, 4), but=["n_hit"]) == docs.count()
    assert check(assign_shards(docs, 3)) == docs.count()
    pages = docs.withColumns({"url": F.lit("http://a.example/x"), "html": F.col("text")})
    profiles = {"en": {"the": -1.0, "": -9.0}, "fr": {"les": -1.0, "": -9.0}}
    assert check(identify_languages(pages, profiles)) == docs.count()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_pipeline_stages(spark, docs, small_landing, name, stage):
    if name == "toxicity":  # its model needs labelled texts
        labelled = spark.read.parquet(f"{small_landing}/documents.parquet").select("doc_id", "text", "source", "lang")
        docs = labelled.unionByName(docs.where("doc_id < 50").withColumn("doc_id", F.col("doc_id") + 10**9), allowMissingColumns=True)
        rows = stage(spark, docs, small_landing)
        assert rows.columns == docs.columns and rows.where("toxicity is not null").exceptAll(docs).isEmpty()
        return
    result = stage(spark, docs, small_landing)
    assert check(result) > 0
    if name == "near_duplicates":
        ids = [r.doc_id for r in result.collect() if r.doc_id is not None]
        assert len(ids) == len(set(ids))
