import random

from layerkit.llm.line_spread import remove_widespread_lines

SCHEMA = "doc_id long, text string, source string, n_lines string"


def test_matches_exact_counts(spark):
    rng = random.Random(9)
    lines = [f"line {i}" for i in range(60)] + ["", "  "]
    rows = []
    for i in range(800):
        site = f"s{rng.randint(0, 40)}"
        # Low line numbers are common everywhere, high ones stay on few sites.
        text = "\n".join(rng.choice([" ", ""]) + lines[min(int(rng.expovariate(0.08)), 61)] for _ in range(rng.randint(0, 8)))
        rows.append((i, text, site, "clash"))
    rows += [(900, None, "s1", None), (901, "line 0\nown", None, None), (None, "line 0", "s2", None), rows[4], (902, "tail\n" * 50_000 + "line 0", "s3", None)]
    sites = {}
    for _, text, site, _ in rows:
        for line in (text or "").split("\n"):
            if line.strip() and site is not None:
                sites.setdefault(line.strip(), set()).add(site)
    common = {line for line, seen in sites.items() if len(seen) >= 10}
    assert 5 < len(common) < 55
    got = remove_widespread_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)

    def expected(doc_id, text, source):
        if text is None:
            return (doc_id, None, source, 0, 0)
        parts = text.split("\n")
        kept = parts if doc_id is None else [p for p in parts if p.strip() not in common]
        return (doc_id, "\n".join(kept), source, len(parts), len(parts) - len(kept))

    assert sorted(map(str, (tuple(r) for r in got))) == sorted(str(expected(*r[:3])) for r in rows)


def test_empty_table(spark):
    assert remove_widespread_lines(spark.createDataFrame([], SCHEMA)).collect() == []
