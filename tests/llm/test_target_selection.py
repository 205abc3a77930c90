import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from layerkit.llm.target_selection import benchmark_like_documents, draw_like_target, ngram_buckets

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute(docs, target):
    """Counts, weights and the draw, one document after the other."""
    found = [(doc, *features(text)) for doc, text in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for _, text in target for b in features(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    rows, order = [], []
    for doc, n_words, buckets in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc, len(buckets), weight, score, None])
        if n_words >= 20:
            order.append((-score, doc is None, doc or 0, len(rows) - 1))
    for rank, (*_, i) in enumerate(sorted(order)[: 5 * len(order) // 100], 1):
        rows[i][4] = rank
    return sorted(map(tuple, rows), key=str)


def test_scan_finds_all_runs_of_words():
    for text in ("", "one", "one two", "a b c", "a b a b é c 12"):
        words = text.encode().split()
        assert sorted(ngram_buckets(words, 10_000)) == sorted(features(text)[1])


def test_matches_brute_force(spark):
    rows = [(i, f"Doc {i % 9} speaks, of thing-{i % 13}; " * (i % 7), "clash") for i in range(300)]
    rows += [(900, None, "x"), (901, "", "x"), (902, "ÉTÉ no_id1 " * 8000, None), (None, "No id here " * 9, "x"), rows[6], rows[6]]
    target = [("a", "speaks of thing 4, and speaks"), ("b", None), (None, "thing 4 again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    drawn = draw_like_target(docs.repartition(6), spark.createDataFrame(target, "item_id string, text string"))
    assert sorted(map(tuple, drawn.collect()), key=str) == brute([r[:2] for r in rows], target)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a few words " * 10)], "doc_id long, text string")
    assert draw_like_target(docs.limit(0), docs).collect() == []
    assert draw_like_target(docs, docs.limit(0)).select("n_features", "rank").collect() == [(87, None)]


def test_job_over_a_folder(spark, small_landing):
    read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{small_landing}/{name}.parquet").select(key, "text").collect()]
    result = benchmark_like_documents(spark, small_landing)
    assert dict(result.dtypes) == dict.fromkeys(("doc_id", "n_features", "weight", "score", "rank"), "bigint")
    assert sorted(map(tuple, result.collect()), key=str) == brute(read("documents", "doc_id"), read("benchmark", "item_id"))
