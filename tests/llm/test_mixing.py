import re

import pytest

from layerkit.llm.mixing import drawn_documents, mix_sources

SCHEMA = "doc_id long, text string, source string, size string"


def brute_targets(sizes, weights, volume, most):
    """Water-filling by repeated resharing."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_, target = volume * sum(sizes.values()), set(order), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


@pytest.fixture(scope="module")
def rows():
    made = [(i, "word " * (1 + i * 7 % 50), ["a", "b", "c", "é", None][min(i % 9, 4)], "clash") for i in range(600)]
    odd = [(900, None, "a", None), (901, "", "b", None), (902, " \t\n", None, None), (903, "long " * 20000, "c", None), (None, "no id", "a", None)]
    return made + odd + [made[0]] * 3


def test_targets_and_cuts(spark, rows):
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA))
    assert mixed.columns == ["doc_id", "text", "source", "size", "source_size", "target", "taken"]
    got = mixed.collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    expected = brute_targets(sizes, (5, 2, 1), 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    for r in got:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(expected[r.source]) and 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
    for source in sizes:
        assert abs(taken[source] - expected[source]) <= 4


def test_repeatable_and_drawn(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    first, again = mix_sources(docs), mix_sources(docs.repartition(7))
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))
    times = {}
    for r in drawn_documents(first).collect():
        times[r.doc_id] = times.get(r.doc_id, 0) + 1
    assert set(times.values()) <= {1, 2, 4, 8} and 900 not in times


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
