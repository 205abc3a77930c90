import corpus_pipeline


def test_stages_keep_columns_and_run_to_shards(spark, small_landing):
    docs = spark.read.parquet(f"{small_landing}/documents.parquet")
    result = corpus_pipeline.run(spark, small_landing)
    assert set(docs.columns) < set(result.columns) and {"shard", "slot"} <= set(result.columns)
    ids = {r.doc_id for r in result.select("doc_id").collect()}
    assert ids and ids <= {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, small_landing).columns == docs.columns
        assert stage(spark, docs.limit(0), small_landing).collect() == []
