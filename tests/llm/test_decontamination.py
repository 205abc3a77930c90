import random
import re

from layerkit.llm import decontamination
from layerkit.llm.decontamination import find_benchmark


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        phrase = words(item_text)
        n = min(10, len(phrase))
        windows = {tuple(phrase[i : i + n]) for i in range(len(phrase) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(item)
    return len(own), len(hit), sorted(found)


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(8)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 1500)  # several blocks

    def prose(n):
        return " ".join(rng.choice("the a Of cat é dog's 7up tree".split()) + rng.choice(["", ",", "x", "y"]) for _ in range(n))

    items = [(str(i), prose(rng.choice([1, 3, 9, 10, 11, 30]))) for i in range(40)] + [("98", None), ("99", "!?"), ("5", "again the same id")]
    docs = []
    for i in range(150):
        text = prose(rng.randint(0, 60))
        for _ in range(rng.randint(0, 3)):
            piece = rng.choice(items)[1] or ""
            text += rng.choice([" ", "\n", "x"]) + piece.upper()[: rng.choice([40, 400])]
        docs.append((i, text, "clash"))
    docs += [(900, None, None), (901, "", None), (None, docs[3][1], None), docs[3], (902, prose(30_000), None)]
    benchmark = spark.createDataFrame([*items, (None, "no id at all")], "item_id string, text string")
    got = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string, items string"), benchmark).collect()
    assert len(got) == len(docs)
    for r in got:
        assert (r.n_words, r.n_hit, r["items"]) == brute(r.text, items), r.doc_id
        assert r.near_items == []
    assert any(r["items"] for r in got)


def test_proximity(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = [(1, passage), (2, passage.replace("delta", "big delta")), (3, passage.replace("delta", "") + " and so on delta"), (4, "alpha")]
    benchmark = spark.createDataFrame([("p", passage)], "item_id string, text string")
    got = find_benchmark(spark.createDataFrame(docs, "doc_id long, text string"), benchmark, slack=1).collect()
    assert {r.doc_id: (r["items"], r.near_items) for r in got} == {1: (["p"], ["p"]), 2: ([], ["p"]), 3: ([], []), 4: ([], [])}


def test_empty_tables(spark):
    docs, none = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark(docs, none).collect()] == [(2, 0)]
    assert find_benchmark(docs.limit(0), none).collect() == []
