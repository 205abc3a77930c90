import random
import zlib

from layerkit.llm.sharding import assign_shards, best_fit_decreasing, even_packing

SCHEMA = "doc_id long, text string, shard string"


def test_best_fit_matches_a_plain_search():
    rng = random.Random(5)
    for _ in range(50):
        sizes = sorted((rng.randint(1, 60) for _ in range(80)), reverse=True)
        rooms, expected = [], []
        for size in sizes:
            fits = [(room, i) for i, room in enumerate(rooms) if room >= size]
            shard = min(fits)[1] if fits else len(rooms)
            if not fits:
                rooms.append(100)
            rooms[shard] -= size
            expected.append(shard)
        assert best_fit_decreasing(sizes, 100) == expected
        loads = [0] * 5
        for size, shard in zip(sizes, even_packing(sizes, 5)):
            loads[shard] += size
        assert max(loads) - min(loads) <= 60


def test_even_shards_keep_equal_texts_together(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 300) + str(i % 700) for i in range(3000)] + ["copy"] * 400 + [None, "", None]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "no id", None), (7, texts[7], None)]
    got = assign_shards(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    loads, slots, homes = {}, {}, {}
    for r in got:
        data = (r.text or "").encode()
        assert r["size"] == len(data) + 1 and r.text_crc32 == zlib.crc32(data)
        loads[r.shard] = loads.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        assert homes.setdefault(r.text or "", r.shard) == r.shard
    assert sorted(loads) == list(range(8)) and max(loads.values()) - min(loads.values()) < 0.01 * max(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_empty_and_tiny_tables(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).collect() == []
    assert [(r.shard, r.slot) for r in assign_shards(spark.createDataFrame([(1, None, None)], SCHEMA)).collect()] == [(0, 0)]
