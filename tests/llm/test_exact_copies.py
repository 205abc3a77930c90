import hashlib
import re

import pandas as pd

from layerkit.llm import exact_copies
from layerkit.llm.exact_copies import document_copies, find_copies


def brute(rows):
    """(id, keep_id, group_size, kept, digest) by grouping whole texts."""
    groups = {}
    for i, (doc, text, *_) in enumerate(rows):
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc is None, doc or 0, doc, i))
    out = []
    for text, members in groups.items():
        best = min(members)
        out += [(m[3], best[3], len(members), m is best, hashlib.sha256(text.encode()).hexdigest()) for m in members]
    return out


def test_matches_brute_force(spark):
    rows = [(i, f"text number {i % 70} " * (1 + i % 5), None, "x") for i in range(400)]
    rows += [(1000 + i, "the same words everywhere" + " " * (i % 3), "a", None) for i in range(300)]
    rows += [(2000, None, "a", "x"), (2001, "", "b", "x"), (2002, " \t\r\n", "b", "x"), (2003, "é x", "b", "x"), (2004, "éx", "b", "x")]
    rows += [(None, "text number 1 ", "a", "x"), (None, "only once, no id", "a", "x"), (3000, "long " * 50_000, "a", "x"), (3001, "long" * 50_000, "a", "x")]
    rows += [rows[0]] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string, record string, keep_id string")
    expected = sorted(brute(rows), key=str)
    assert sorted(map(tuple, find_copies(docs.repartition(5)).collect()), key=str) == expected
    # Tables that hold a few texts: copies meet in later rounds, too.
    assert sorted(map(tuple, find_copies(docs.repartition(5), table_bytes=2000).collect()), key=str) == expected


def test_full_tables_pass_texts_on(spark):
    texts = [b"a" * 900, b"b" * 900, b"c" * 900, b"a" * 900]
    batch = pd.DataFrame([(i, t, 1, -900, False, i, i) for i, t in enumerate(texts)], columns=["record", "text", "n", "shortness", "no_id", "id", "row"])
    out = pd.concat(exact_copies._settle_bucket(iter([batch]), 1500))
    assert sorted(out[out["text"].notna()]["record"]) == [2]
    assert dict(zip(out["record"], out["n"])) == {0: 2, 1: 1, 2: 1, 3: 2}


def test_empty_table(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_job_over_a_folder(spark, small_landing):
    docs = spark.read.parquet(f"{small_landing}/documents.parquet").select("doc_id", "text").collect()
    result = document_copies(spark, small_landing)
    assert dict(result.dtypes) == {"doc_id": "bigint", "keep_id": "bigint", "group_size": "bigint", "kept": "boolean", "text_sha256": "string"}
    assert sorted(map(tuple, result.collect())) == sorted(brute(docs))
