import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from layerkit.llm.token_prefixes import MODEL_FILE, PrefixCounter, count_tokens, longest_prefix, tokens_of_prefix


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    pieces = ["a", "b", "the", "re", "in", " ", "  ", "\n", "▁", "1", "<s>", "é", "日", "👧", "ing", "\t"]
    made = ["".join(rng.choice(pieces) for _ in range(50)) for _ in range(150)]
    return ["", " ", "x" * 300, "日本語のテキスト", "<s> </s> <0x0A>", "    def f(x):\n        return x", "\x00\x01", *made]


def test_every_prefix_matches_the_library(model, texts):
    counter, library = PrefixCounter(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in texts:
        expected = [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        assert counter.prefixes(text).tolist() == expected
        assert counter.total(text) == expected[-1]


def test_truncation_questions(spark, model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, t, "clash") for i, t in enumerate([None, *texts, "long text " * 20000])]
    docs = spark.createDataFrame(rows + rows[3:5], "doc_id long, text string, n_tokens string")
    assert [r.n_tokens for r in count_tokens(docs, model).orderBy("doc_id").limit(3).collect()] == [0, 0, len(library.encode(" "))]
    kept = count_tokens(docs, model, keep_prefixes=True)
    got = kept.select("text", "n_tokens", tokens_of_prefix(F.col("prefix_tokens"), 20).alias("at_20"), longest_prefix(F.col("prefix_tokens"), 12).alias("within_12")).collect()
    assert len(got) == len(rows) + 2
    for r in got:
        text = r.text or ""
        assert r.n_tokens == len(library.encode(text)) and r.at_20 == len(library.encode(text[:20]))
        assert r.within_12 == max(i for i in range(min(len(text), 200) + 1) if len(library.encode(text[:i])) <= 12)
