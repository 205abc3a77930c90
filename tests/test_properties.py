"""Properties checked on generated inputs, each batch evaluated in one Spark job."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from layerkit.functions.dates import epoch_days_to_date
from layerkit.functions.names import normalize_name
from layerkit.functions.text import first_token, last_token
from layerkit.sources.labels import label_entries

SETTINGS = settings(max_examples=15, deadline=None)

# Codes and labels as the description files hold them: no '=', ';' or line
# breaks, and no padding characters at either end (padding is added below).
_inner = st.text(alphabet=st.characters(blacklist_characters="=;\r\n'\t ", blacklist_categories=("Cs",)), min_size=1, max_size=8)
_label = st.builds(lambda a, b: f"{a} {b}" if b else a, _inner, st.one_of(st.just(""), _inner))


@st.composite
def blocks(draw):
    entries = draw(st.lists(st.tuples(_inner, _label), min_size=1, max_size=12))
    line_end = draw(st.sampled_from(["\r\n", "\n", "\r"]))
    lines = []
    for code, label in entries:
        quote_code = draw(st.booleans())
        pad = draw(st.sampled_from([" ", "\t", "  ", " \t"]))
        c = f"'{code}'" if quote_code else code
        lines.append(f"{pad}{c}{draw(st.sampled_from(['=', ' = ', chr(9) + '=' + chr(9)]))}'{label}'{pad}")
    text = "/* MARK: generated block */" + line_end + line_end.join(lines) + " ;" + line_end + "tail = 'x' ;"
    return entries, text


@SETTINGS
@given(st.lists(blocks(), min_size=1, max_size=3))
def test_label_blocks_round_trip(spark, cases):
    texts = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "id int, content string")
    parsed = label_entries(texts, ["MARK"]).select("code", "value")
    expected = sorted(e for entries, _ in cases for e in entries)
    assert sorted(tuple(r) for r in parsed.collect()) == expected


@SETTINGS
@given(st.lists(st.text(alphabet=", ABc-", max_size=12), min_size=1, max_size=20))
def test_port_splits_match_python(spark, labels):
    df = spark.createDataFrame([(s,) for s in labels], "v string")
    got = [(r.c, r.s) for r in df.select(first_token("v").alias("c"), last_token("v").alias("s")).collect()]
    assert got == [(s.split(", ")[0], s.split(", ")[-1]) for s in labels]


@SETTINGS
@given(
    st.lists(
        st.one_of(st.none(), st.just(math.nan), st.floats(min_value=-20000, max_value=40000, allow_nan=False)),
        min_size=1,
        max_size=30,
    )
)
def test_day_numbers_match_python(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d double")
    got = [r.day for r in df.select(epoch_days_to_date("d").alias("day")).collect()]
    want = [
        None if d is None or math.isnan(d) else dt.date(1960, 1, 1) + dt.timedelta(days=int(d)) for d in days
    ]
    assert got == want


@SETTINGS
@given(st.lists(st.text(alphabet="Ab -_.9", max_size=10), min_size=1, max_size=20))
def test_name_rule_is_idempotent_and_matches_the_spark_expression(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    spark_rule = [r.m for r in df.select(F.regexp_replace(F.lower("n"), "[ -]", "_").alias("m")).collect()]
    assert spark_rule == [normalize_name(n) for n in names]
    assert all(normalize_name(normalize_name(n)) == normalize_name(n) for n in names)
