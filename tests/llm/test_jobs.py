"""Columns that the jobs derive from their operators' results, against plain Python."""

import hashlib
import os
import random
import re
import uuid
import zlib
from collections import Counter

import pytest
import sentencepiece

from layerkit.llm import decontamination, mixing, repeats, sharding, token_prefixes, toxicity
from layerkit.session import storage_root

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def items():
    rng = random.Random(5)
    return {f"item-{i}": " ".join(f"{rng.choice('abcdef')}{rng.randrange(90)}" for _ in range(n)) for i, n in enumerate([30, 12, 10, 4, 0])}


@pytest.fixture(scope="module")
def texts(items):
    """Texts by id: made-up prose, some with a benchmark item, a shared passage or nothing in it."""
    rng = random.Random(6)

    def prose(n):
        return " ".join(rng.choice(["river", "stone", "Äpfel", "talks", "quiet", "seven"]) + str(rng.randrange(1000)) for _ in range(n))

    shared, found = prose(80), list(items.values())
    rows = [f"{prose(20)} {shared} {prose(9)}", f"{shared} {prose(30)}", f"{prose(8)}, {found[0].upper()}! {found[3]}", found[1], found[2][:-1], prose(5000)]
    return dict(enumerate([*rows, prose(12), "", None, rows[3]]))


@pytest.fixture(scope="module")
def corpus(spark, texts, items):
    folder = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = [(i, text, "en", "ab"[i % 2]) for i, text in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def by_id(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_benchmark_overlap(spark, corpus, texts, items):
    def words(text):
        return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))

    expected = {}
    for i, text in texts.items():
        doc, hit, found = words(text), set(), set()
        for item, wanted in ((k, words(v)) for k, v in items.items()):
            n = min(10, len(wanted))
            windows = {tuple(wanted[j : j + n]) for j in range(len(wanted) - n + 1)} if n else set()
            for start in range(len(doc) - n + 1):
                if tuple(doc[start : start + n]) in windows:
                    hit.update(range(start, start + n))
                    found.add(item)
        expected[i] = len(doc), len(hit), len(found), sha256(",".join(sorted(found)).encode()), bool(hit)
    # Not document 4, which spells the last of an item's ten words otherwise.
    assert [i for i, e in expected.items() if e[4]] == [2, 3, 9]
    assert by_id(decontamination.benchmark_overlap(spark, corpus)) == expected


def test_repeat_free_documents(spark, corpus, texts):
    data = {i: (text or "").encode() for i, text in texts.items()}
    count = Counter(d[j : j + 400] for d in data.values() for j in range(len(d) - 399))
    expected = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for j in range(len(d) - 399):
            if count[d[j : j + 400]] > 1:
                gone[j : j + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected[i] = len(d), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept)
    assert sum(e[1] > 0 for e in expected.values()) == 2
    assert by_id(repeats.repeat_free_documents(spark, corpus)) == expected


def test_document_token_counts(spark, corpus, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_prefixes.MODEL_FILE))
    tokens = {i: len(library.encode(text or "")) for i, text in texts.items()}
    assert max(tokens.values()) > 4096
    expected = {i: (len((text or "").encode()), tokens[i], tokens[i] > 4096) for i, text in texts.items()}
    assert by_id(token_prefixes.document_token_counts(spark, corpus)) == expected


def test_even_shards(spark, corpus, texts):
    got = by_id(sharding.even_shards(spark, corpus))
    assert got.keys() == texts.keys() and got[3][3] == got[9][3]  # equal texts
    slots = {}
    for i, (size, checksum, law, shard, slot, grown) in got.items():
        data = (texts[i] or "").encode()
        assert (size, checksum, law, grown) == (len(data) + 1, zlib.crc32(data), "bytes", None) and 0 <= shard < 8
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())


def test_source_mix(spark, corpus, texts):
    rows = {r.doc_id: r for r in mixing.source_mix(spark, corpus).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in texts.items()}
    assert {i: r.size for i, r in rows.items()} == size
    for k in (0, 1):
        own = [r for i, r in rows.items() if i % 2 == k]
        assert {r.source_size for r in own} == {sum(r.size for r in own)} and len({r.target for r in own}) == 1
        assert all(0 <= r.taken <= 2 * r.size for r in own)
    # Weights of 5 to 2 share 1.5 times all words, but no source gives more than twice its own.
    total, a, b = sum(size.values()), rows[0].source_size, rows[1].source_size
    target_a = min(2 * a, 1.5 * total * 5 / 7)
    target_b = min(2 * b, 1.5 * total - target_a)
    assert rows[1].target == pytest.approx(target_b) and rows[0].target == pytest.approx(min(2 * a, 1.5 * total - target_b))


def test_document_toxicity_holds_a_fifth_out(spark, small_landing):
    got = by_id(toxicity.document_toxicity(spark, small_landing))
    assert len(got) == spark.read.parquet(f"{small_landing}/documents.parquet").count()
    for i, (held_out, score, predicted) in got.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)
