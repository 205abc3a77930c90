import random

import pytest

from layerkit.llm.toxicity import character_model, fit_toxicity, plain_text, restore, score_toxicity

WORDS = "morning garden river window letter yellow simple people number travel winter summer paper house music".split()
# Made-up stand-ins for insults.
BAD = ["grumblor", "snivvek", "dolterin"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(0)
    rows = []
    for i in range(900):
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 60))]
        toxic = int(i % 5 == 0)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(BAD))
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string, toxicity long").cache()


def test_disguised_words_are_restored(docs):
    model = character_model(docs)
    for disguised, plain in {"gr0mblor": "gromblor", "sn1vvek": "snivvek", "gaaarden": "garden", "w1nt3r": "winter", "yellow": "yellow"}.items():
        assert restore(disguised, model).strip() == plain
    assert plain_text("a d.o.l.t.e.r.i.n", model) == "a dolterin"
    assert plain_text("You S N I V V E K, go", model) == "you snivvek, go"


def test_very_long_tokens_take_linear_time(docs):
    model = character_model(docs)
    rng = random.Random(3)
    assert plain_text("a" + "-" * 300_000, model) == "a" + "-" * 300_000
    restored = restore("".join(rng.choices("abcdefghij0123456789+/", k=100_000)), model)
    assert len(restored) > 50_000


def test_held_out_texts_are_told_apart(spark, docs, corpus):
    labels = docs.selectExpr("doc_id", "cast(toxicity as int) toxic").where("doc_id % 3 != 0").union(spark.sql("select 5000L, 1 union all select null, null"))
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.toxicity for r in score_toxicity(docs.drop("toxicity"), model).collect()}
    held_out = [r for r in corpus if r[0] % 3 == 0]
    assert sum((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in held_out) >= 0.97 * len(held_out)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "river sn1vvek music"), (4, "river " * 30_000), (5, "s n i v v e k")], "doc_id long, text string")
    odd_scores = {r.doc_id: r.toxicity for r in score_toxicity(odd, model).collect()}
    assert odd_scores[1] == odd_scores[2] < 0.5 and odd_scores[4] < 0.5
    assert odd_scores[3] >= 0.5 and odd_scores[5] >= 0.5


def test_tables_without_texts_or_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(none, model).collect() == []
    assert 0 <= score_toxicity(docs.limit(1), model).first().toxicity <= 1
