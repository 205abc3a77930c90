import random
from collections import Counter

from layerkit.llm import repeats
from layerkit.llm.repeats import remove_repeats, repeated_windows


def brute(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def collection(rng):
    def prose(n):
        return "".join(rng.choice("abcdeé \n") for _ in range(n))

    passages = [prose(rng.randint(50, 400)) for _ in range(8)]
    texts = []
    for _ in range(120):
        parts = [rng.choice([prose(rng.randint(0, 120)), rng.choice(passages)[rng.randint(0, 30) : rng.randint(60, 400)]]) for _ in range(rng.randint(0, 6))]
        texts.append("".join(parts))
    return texts + [None, "", "short", "ab" * 150, texts[5], texts[5], "start" + prose(90_000)]


def test_index_matches_brute_force():
    rng = random.Random(6)
    for _ in range(20):
        texts = [bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 90))) for _ in range(12)]
        seen = Counter(t[i : i + 9] for t in texts for i in range(len(t) - 8))
        assert [w.tolist() for w in repeated_windows(texts, 9)] == [[i for i in range(len(t) - 8) if seen[t[i : i + 9]] > 1] for t in texts]


def test_removal_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeats, "VARIANTS", 8)  # crowded anchors are split
    monkeypatch.setattr(repeats, "INDEX_BYTES", 5000)
    texts = collection(random.Random(2))
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, anchor string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(docs, 60).collect()}
    assert got == dict(enumerate(brute(texts, 60)))
    assert sum(r[1] > 0 for r in got.values()) > 50


def test_passages_go_from_the_given_length_on(spark):
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choice("abcdefghij ") for _ in range(n))

    sizes = [300, 350, 399, 400, 401, 500, 600]
    passages = {size: "<" + prose(size - 2) + ">" for size in sizes}
    rows = [(i * 10 + copy, f"{copy}{prose(200)}{copy}{passages[size]}{copy}{prose(200)}") for i, size in enumerate(sizes) for copy in range(2)]
    removed = {r.doc_id: r.n_removed for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert removed == {i * 10 + copy: size if size >= 400 else 0 for i, size in enumerate(sizes) for copy in range(2)}


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
