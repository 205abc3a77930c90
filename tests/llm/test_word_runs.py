import random

import pytest

from layerkit.llm.word_runs import collapse_runs, longest_runs, lyndon_lengths, text_runs


def brute_runs(words, min_length):
    """All maximal stretches with each period; a stretch counts under its smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(min_length, 2 * period) and (start, length) not in found:
                found[start, length] = period
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def brute_collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def some_texts(rng):
    texts = []
    for _ in range(400):
        words, size = [], rng.randint(1, 4)
        while len(words) < rng.randint(0, 90):
            phrase = [rng.choice("abcdéf"[: size + 1]) for _ in range(rng.randint(1, 9))]
            words += phrase * rng.randint(1, 4) + phrase[: rng.randint(0, 3)]
        texts.append(words)
    return texts


def test_lyndon_lengths_match_brute_force():
    rng = random.Random(1)
    for _ in range(300):
        text = [rng.randint(0, 3) for _ in range(rng.randint(1, 25))]
        ends = range(1, len(text) + 1)
        longest = [
            max(j for j in ends if j > i and all(text[i:j] < text[k:j] for k in range(i + 1, j))) - i for i in range(len(text))
        ]
        assert lyndon_lengths(text).tolist() == longest


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_brute_force(min_length):
    texts = some_texts(random.Random(min_length))
    found = text_runs([[w.encode() for w in words] for words in texts], min_length)
    assert found == [brute_runs(words, min_length) for words in texts]
    assert sum(map(len, found)) > 100


def test_collapsed_texts(spark):
    texts = [" ".join(w) for w in some_texts(random.Random(9))] + [None, "", " \t", "\none  two\r\n", "again " * 50_000, "a b " * 30_000 + "c"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id " * 7, "x")] * 2
    got = collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert got.columns == ["doc_id", "runs", "collapsed"]
    expected = []
    for doc, text, _ in rows:
        words = (text or "").split()
        runs = brute_runs(words, 12) if len(words) < 1000 else {"again": [(0, 50_000, 1)], "a": [(0, 60_000, 2)]}[words[0]]
        expected.append((doc, runs, brute_collapse(words, runs)))
    assert sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()), key=str) == sorted(expected, key=str)


def test_longest_run_and_ties(spark):
    phrase = "a b c d e f g "
    texts = ["x " + phrase * 2 + "y " + "k l m n o p q " * 2, "q " * 13 + "r s " * 6, "nothing is repeated in here, not one single phrase of it", None]
    rows = longest_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in rows] == [(2, 1, 14, 7, 2000), (2, 0, 13, 1, 13000), (0, None, None, None, None), (0, None, None, None, None)]
    assert all(len(r.runs_sha256) == len(r.collapsed_sha256) == 64 for r in rows)


def test_empty_table(spark):
    assert longest_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
