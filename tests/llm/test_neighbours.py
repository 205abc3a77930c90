import numpy as np
from pyspark.sql import functions as F

from layerkit.llm import neighbours
from layerkit.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, rank string"


def exact(rows, k=10):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float32).astype(np.float64)
    found = {}
    for q in np.flatnonzero(ids % 100 == 0):
        distance = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        order = [i for i in np.lexsort((ids, distance)) if i != q][:k]
        found[int(ids[q])] = [(int(ids[i]), distance[i]) for i in order]
    return found


def test_recall_and_exact_scores(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BUCKET_VECTORS", 40)  # full buckets are split
    monkeypatch.setattr(neighbours, "BUCKET_QUERIES", 3)
    rng = np.random.default_rng(4)
    rows = [(i, (rng.normal(size=24) * rng.uniform(0.9, 1.1)).tolist()) for i in range(3000)]
    rows += [(3000 + i, rows[100][1]) for i in range(60)]  # repeated vectors: ties go to the smaller id
    bad = [(5000, None), (5001, [0.0] * 24), (5100, [float("nan")] * 24), (5101, [None] * 24), (5102, [float("inf")] * 24), (5103, [])]
    got = nearest_vectors(spark.createDataFrame([(*r, "clash") for r in rows + bad], SCHEMA), F.col("vec_id") % 100 == 0).collect()
    expected, hits = exact(rows), 0
    by_query = {}
    for r in sorted(got, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert by_query.keys() == expected.keys()
    vectors = {i: np.array(v, np.float32).astype(np.float64) for i, v in rows}
    for query, found in by_query.items():
        assert len(found) == 10 and found == sorted(found, key=lambda f: (f[1], f[0]))
        assert all(abs(s - np.linalg.norm(vectors[query] - vectors[i])) < 1e-12 for i, s in found)
        hits += len({i for i, _ in found} & {i for i, _ in expected[query]})
    assert hits >= 0.9 * 10 * len(expected)
    assert [i for i, _ in by_query[100]] == list(range(3000, 3010))


def test_few_vectors_are_all_found(spark):
    rows = [(0, [1.0, 0.0]), (1, [-1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.0, -5.0]), (100, [1.0, 0.0])]
    got = nearest_vectors(spark.createDataFrame([(*r, None) for r in rows], SCHEMA), F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 100), (0, 2, 2), (0, 3, 1), (0, 4, 3), (100, 1, 0), (100, 2, 2), (100, 3, 1), (100, 4, 3)]
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
