import random
import re

import numpy as np
import xxhash

from layerkit.llm import simhash
from layerkit.llm.components import connected_components
from layerkit.llm.simhash import fingerprint, fingerprint_links, near_duplicates


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def components(pairs, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def close_pairs(prints):
    items = sorted(prints.items())
    return [(a, b) for i, (a, x) in enumerate(items) for b, y in items[i + 1 :] if (x ^ y).bit_count() <= 4]


def test_groups_match_all_pairs(spark):
    rng = random.Random(3)
    base = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(300)) for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "two words", "É four word text"] + base
    for text in base * 12:  # near copies: one word changed
        words = text.split()
        words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    rows = [(i * 3 + 1, t, "clash") for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows + rows[-2:], "doc_id long, text string, node string")).collect()
    assert len(got) == len(rows) + 2
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    expected = components(close_pairs(prints), prints)
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in got} == {(i, f"{p:016x}", expected[i]) for i, p in prints.items()}
    assert len(set(expected.values())) < len(rows) / 2


def test_long_text_is_read_whole():
    text = " ".join(str(i % 977) for i in range(70_000))
    assert fingerprint(text, 4) % 2**64 == plain_fingerprint(text)


def test_crowded_groups_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP_LIMIT", 60)
    rng = np.random.default_rng(0)
    prints = {}
    for centre in rng.integers(0, 2**63, 6).tolist():
        for _ in range(90):
            value = centre
            for bit in rng.integers(0, 63, 5).tolist():
                value ^= 1 << bit
            prints.setdefault(value, len(prints))
    nodes = {n: p for p, n in prints.items()}
    links = fingerprint_links(spark.createDataFrame([(p, n) for p, n in prints.items()], "fingerprint long, node long"))
    found = [tuple(r) for r in links.collect()]
    assert all((nodes[a] ^ nodes[b]).bit_count() <= 4 for a, b in found)
    assert components(found, nodes) == components(close_pairs(nodes), nodes)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 60)] + [(7, 7), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    nodes = {n for p in pairs for n in p}
    assert got == components(pairs, nodes)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []
