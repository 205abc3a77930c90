"""Unit tests of the operators on small rows built here, odd rows included."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from layerkit.functions.dates import epoch_days_to_date
from layerkit.functions.names import normalize_column_names, normalize_name
from layerkit.functions.text import first_token, last_token
from layerkit.operators.joins import DecodeSpec, decode, enrich_ignore_case
from layerkit.operators.quality import TableContract, contract_report
from layerkit.plans import ports
from layerkit.plans.gold import gold_arrivals
from layerkit.plans.silver import silver_temperatures
from layerkit.session import storage_root
from layerkit.sources.files import text_scan
from layerkit.sources.labels import label_entries, lookup_entries

# Made-up description text for the tests: CRLF line ends, tabs, a doubled quote,
# a second '=' in a label, a block inside a comment and repeated lines.
LABELS = (
    "/* I94CIT: countries */\r\n"
    "  value cntry\r\n"
    "   1 = 'RED '\r\n"
    "   2 = 'O''X, Y' ;\r\n"
    "/* I94PORT: ports */\r\n"
    "\t'060'\t=\t'A=B'\r\n"
    "\t'QD '\t=\t'CITY, ST (CHK)'  \r\n"
    "\t'QD '\t=\t'CITY, ST (CHK)'  \r\n"
    ";\r\n"
    "/* I94VISA: purposes\r\n"
    "   1 = Low\r\n"
    "*/\r\n"
    "run ;\r\n"
)


def _entries(spark, text, markers):
    return {(r.marker, r.code, r.value) for r in label_entries(spark.createDataFrame([(text,)], "content string"), markers).collect()}


def test_label_blocks_cover_every_edge_case(spark):
    got = label_entries(spark.createDataFrame([(LABELS,)], "content string"), ["I94CIT", "I94PORT", "I94VISA"])
    rows = sorted((r.marker, r.code, r.value) for r in got.collect())
    assert rows == [
        ("I94CIT", "1", "RED"),
        ("I94CIT", "2", "O''X, Y"),
        ("I94PORT", "060", "A"),
        ("I94PORT", "QD", "CITY, ST (CHK)"),
        ("I94PORT", "QD", "CITY, ST (CHK)"),
        ("I94VISA", "1", "Low"),
    ]


def test_cr_only_and_lf_only_line_ends_split(spark):
    assert _entries(spark, "X1\r a = 'b'\r c = 'd' ;", ["X1"]) == {("X1", "a", "b"), ("X1", "c", "d")}
    assert _entries(spark, "X1\n a = 'b'\n c = 'd' ;", ["X1"]) == {("X1", "a", "b"), ("X1", "c", "d")}


@pytest.mark.parametrize("text", ["no marker here ;", "I94CIT 1 = 'a' and no terminator"])
def test_missing_marker_or_terminator_fails(spark, text):
    with pytest.raises(PySparkException):
        label_entries(spark.createDataFrame([(text,)], "content string"), ["I94CIT"]).collect()


def test_text_files_parse_like_the_table(spark, landing):
    content = spark.read.parquet(f"{landing}/label_files.parquet").first().content
    folder = f"{storage_root(spark)}/text-files-{uuid.uuid4().hex}"
    fs_path = folder.replace("file:", "")
    os.makedirs(fs_path)
    with open(f"{fs_path}/labels.sas", "w", newline="") as out:
        out.write(content)
    from_text = lookup_entries(text_scan(spark, folder)).collect()
    from_table = lookup_entries(spark.read.parquet(f"{landing}/label_files.parquet")).collect()
    assert sorted(map(tuple, from_text)) == sorted(map(tuple, from_table))


def test_normalize_names():
    assert [normalize_name(n) for n in ["Unit Price", "Tax-free", "NetTotal", "a.b c"]] == [
        "unit_price",
        "tax_free",
        "nettotal",
        "a.b_c",
    ]
    assert normalize_name(normalize_name("Foreign-born")) == "foreign_born"


def test_normalize_column_names_refuses_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Unit Price` int, `unit-price` int")
    with pytest.raises(ValueError):
        normalize_column_names(df)
    assert normalize_column_names(spark.createDataFrame([(1,)], "`Foreign-born` int")).columns == ["foreign_born"]


def test_temperature_cutoff_is_strict_and_keeps_nan(spark):
    rows = [
        (dt.datetime(2010, 1, 1, 0, 0, 0), 1.0, "United States"),
        (dt.datetime(2010, 1, 1, 0, 0, 1), float("nan"), "United States"),
        (dt.datetime(2012, 1, 1), None, "United States"),
        (dt.datetime(2012, 1, 1), 2.0, "united states"),
    ]
    df = spark.createDataFrame(rows, "dt timestamp, averagetemperature double, country string")
    out = silver_temperatures(df).collect()
    assert len(out) == 1 and out[0].dt == dt.datetime(2010, 1, 1, 0, 0, 1)


def test_not_null_filter_keeps_nan_but_dropna_does_not(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (None,)], "v double")
    assert df.where(F.col("v").isNotNull()).count() == 2
    assert df.dropna(subset=["v"]).count() == 1


def test_decode_drops_null_and_unknown_and_multiplies_shared_codes(spark):
    facts = spark.createDataFrame([("A",), ("B",), (None,), ("a",)], "port string")
    lookup = spark.createDataFrame([("A", "one"), ("A", "uno"), ("C", "three")], "code string, value string")
    out = decode(facts, DecodeSpec("port", "ports"), lookup)
    assert sorted((r.port, r.port_value) for r in out.collect()) == [("A", "one"), ("A", "uno")]


def test_numeric_decode_reads_the_code_as_a_number(spark):
    facts = spark.createDataFrame([(582.0,), (float("nan"),), (None,)], "cit double")
    lookup = spark.createDataFrame([("582", "X"), ("x", "bad"), ("582.0", "Y")], "code string, value string")
    out = decode(facts, DecodeSpec("cit", "countries", numeric=True), lookup)
    assert sorted(r.cit_value for r in out.collect()) == ["X", "Y"]


def test_port_label_split(spark):
    df = spark.createDataFrame([("A, B, C",), ("A B",), ("A,B",), ("CITY, ST (CHK)",), (None,)], "v string")
    out = [(r.c, r.s) for r in df.select(first_token("v").alias("c"), last_token("v").alias("s")).collect()]
    assert out == [("A", "C"), ("A B", "A B"), ("A,B", "A,B"), ("CITY", "ST (CHK)"), (None, None)]


def test_day_numbers_to_dates(spark):
    df = spark.createDataFrame([(0.0,), (20545.9,), (-1.9,), (None,), (float("nan"),)], "d double")
    out = [r.day for r in df.select(epoch_days_to_date("d").alias("day")).collect()]
    assert out == [dt.date(1960, 1, 1), dt.date(2016, 4, 1), dt.date(1959, 12, 31), None, None]


SILVER = (
    "i94cit_value string, i94res_value string, application_state string, application_city string, "
    "arrdate date, i94mode_value string, i94visa_value string"
)
CITIES = "city string, state_code string, total_population int, race string"


def test_city_join_collapses_race_rows(spark):
    day = dt.date(2016, 4, 1)
    silver = spark.createDataFrame([("A", "B", "ST", "TOWN", day, "Air", "Business")] * 3, SILVER)
    cities = spark.createDataFrame([("Town", "st", 100, r) for r in ("x", "y", "z")], CITIES)
    out = gold_arrivals(silver, cities).collect()
    assert len(out) == 1 and out[0]["count"] == 3 and out[0].total_city_population == 100
    assert out[0].application_city == "TOWN"


def test_city_with_two_populations_gives_two_rows_and_fails_the_gold_contract(spark):
    day = dt.date(2016, 4, 1)
    silver = spark.createDataFrame([("A", "B", "ST", "TOWN", day, "Air", "Business")], SILVER)
    cities = spark.createDataFrame([("Town", "ST", 100, "x"), ("town", "ST", 120, "y"), ("Town ", "ST", 1, "z")], CITIES)
    gold = gold_arrivals(silver, cities)
    assert sorted(r.total_city_population for r in gold.collect()) == [100, 120]
    keys = [c for c in gold.columns if c not in ("count", "total_city_population")]
    report = contract_report(gold, TableContract("g", tuple(keys) + ("count",), tuple(keys))).first()
    assert report.duplicate_keys == 1 and not report.passed


def test_enrich_is_inner_and_case_insensitive_without_trimming(spark):
    facts = spark.createDataFrame([("Alpha",), ("beta",), ("Gamma ",)], "name string")
    dim = spark.createDataFrame([("ALPHA", 1), ("BETA", 2), ("gamma", 3)], "key string, size int")
    out = enrich_ignore_case(facts, dim, on=[("name", "key")], take={"size": "size"})
    assert sorted((r.name, r.size) for r in out.collect()) == [("Alpha", 1), ("beta", 2)]


def test_airport_lookup_is_exact(spark, landing):
    assert ports.airport_by_iata(spark, landing, "no such code").count() == 0
    assert ports.airport_by_iata(spark, landing, "los").where(F.col("iata_code") != "los").count() == 0


def test_lookup_changes_between_versions(spark):
    # Made-up description texts: code 2 relabelled, code 3 removed, code 4 added, code 5 with two labels.
    old = "I94CIT\n 1 = 'A'\n 2 = 'B'\n 3 = 'C'\n 5 = 'E'\n 5 = 'F' ;"
    new = "I94CIT\n 1 = 'A'\n 2 = 'B2'\n 4 = 'D'\n 5 = 'F'\n 5 = 'E' ;"
    frame = lambda text: spark.createDataFrame([(text,)], "content string")
    got = ports.lookup_changes(
        frame(old + "\nI94PORT ;\nI94MODE ;\nI94ADDR ;\nI94VISA ;"),
        frame(new + "\nI94PORT ;\nI94MODE ;\nI94ADDR ;\nI94VISA ;"),
    )
    rows = sorted((r.lookup, r.code, r.change, r.old_value, r.new_value) for r in got.collect())
    assert rows == [
        ("i94cit_res", "2", "relabelled", "B", "B2"),
        ("i94cit_res", "3", "removed", "C", None),
        ("i94cit_res", "4", "added", None, "D"),
    ]
