"""Reports and refreshes on a small landing zone whose results are worked out by hand."""

import csv
import datetime as dt
import uuid

import pytest

from layerkit.plans import arrival_reports, bronze, refresh, silver, weather
from layerkit.plans import landing as raw
from layerkit.plans.schemas import AIRPORTS, ARRIVALS, DEMOGRAPHICS, TEMPERATURES_RAW
from layerkit.session import storage_root, use_utc
from layerkit.sources.tables import TableStore
from tests.helpers import assert_same_rows, spark_rows

LABELS = """
I94CIT
  101 = 'ALBANIA'
  102 = 'BELGIUM' ;
I94PORT
  'BOS' = 'BOSTON, MA'
  'CAM' = 'CAMBRIDGE, MA'
  'NYC' = 'NEW YORK, NY' ;
I94MODE
  1 = 'Air' ;
I94ADDR
  'MA' = 'MASSACHUSETTS' ;
I94VISA
  1 = 'Business'
  2 = 'Pleasure' ;
"""
MARCH_1 = dt.date(2016, 3, 1)


def day_number(day):
    return float((day - dt.date(1960, 1, 1)).days)


def arrival(cicid, port="BOS", day=MARCH_1, stay=None, **other):
    """An arrival record of an Albanian tourist by air; ``stay`` is the days until departure."""
    row = dict.fromkeys(ARRIVALS.fieldNames())
    row |= {"cicid": float(cicid), "i94yr": 2016.0, "i94cit": 101.0, "i94res": 101.0, "i94port": port, "i94mode": 1.0, "i94addr": "MA", "i94visa": 2.0}
    row |= {"arrdate": day_number(day), "depdate": None if stay is None else day_number(day) + stay, "visatype": "B2"} | other
    return tuple(row.values())


ROWS = [
    arrival(1, stay=3, dtaddto="03032016"),
    arrival(2, stay=5, dtaddto="03102016"),
    arrival(3, "NYC", stay=-1, dtaddto="D/S"),
    arrival(4, "NYC", dtaddto="03102016"),
    arrival(5, "CAM", dt.date(2016, 4, 2), stay=0, i94visa=1.0, visatype="B1"),
    arrival(6, "NYC", i94cit=102.0, stay=9, dtaddto="03032016"),
    # Without a label: these never reach silver.
    arrival(7, "XXX"), arrival(8, "XXX", i94cit=999.0), arrival(9, i94cit=None), arrival(10, i94visa=2.5),
]
CITIES = [
    ("Boston", "Massachusetts", 30.0, 1, 1, 100, 1, 1, 2.0, "MA", "White", 5),
    ("Boston", "Massachusetts", 30.0, 1, 1, 100, 1, 1, 2.0, "MA", "Asian", 6),
    ("New York", "New York", 30.0, 1, 1, 200, 1, 1, 2.0, "NY", "White", 5),
]


def reading(year, month, degrees, city="Boston", country="United States"):
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc), degrees, 0.1, city, country, "42.59N", "71.05W"


READINGS = [
    # Sixteen equal Januaries and one odd: it lies sqrt(16) deviations off.
    *[reading(year, 1, 1.0, "Oslo", "Norway") for year in range(1901, 1917)], reading(1917, 1, 9.0, "Oslo", "Norway"),
    # Of ten readings the odd one is only three deviations off, and missing ones do not count.
    *[reading(year, 2, 0.0, "Oslo", "Norway") for year in range(1901, 1909)], reading(1909, 2, 7.0, "Oslo", "Norway"),
    reading(1910, 2, None, "Oslo", "Norway"), reading(1911, 2, float("nan"), "Oslo", "Norway"),
    reading(1899, 1, None, "Oslo", "Norway"), reading(1920, 5, None, "Oslo", "Norway"),
    reading(2009, 3, 50.0), reading(2011, 3, 1.0), reading(2012, 3, 3.0), reading(2013, 3, float("nan")), reading(2012, 4, 8.0),
]


@pytest.fixture(scope="module")
def worked(spark):
    """The landing tables above, as a folder."""
    use_utc(spark)
    folder = f"{storage_root(spark)}/worked-{uuid.uuid4().hex}"
    tables = {
        raw.ARRIVALS: (ROWS, ARRIVALS), raw.CITY_DEMOGRAPHICS: (CITIES, DEMOGRAPHICS), raw.CITY_TEMPERATURES: (READINGS, TEMPERATURES_RAW),
        raw.LABEL_FILES: ([("labels.txt", LABELS)], "path string, content string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(raw.raw_path(folder, name))
    return folder


def gold(country, city, state, day, visa, *counts):
    return (country, "ALBANIA", state, city, day, "Air", visa, *counts)


EXPECTED = {
    arrival_reports.top_ports_by_month: [
        (MARCH_1, 1, "NEW YORK, NY", 3), (MARCH_1, 2, "BOSTON, MA", 2), (dt.date(2016, 4, 1), 1, "CAMBRIDGE, MA", 1),
    ],
    arrival_reports.stay_length_by_visa: [("Pleasure", 3, 17 / 3, 3, 9, 1, 1), ("Business", 1, 0.0, 0, 0, 0, 0)],
    arrival_reports.unmatched_code_values: [("i94port", "XXX", 2), ("i94cit", "999.0", 1), ("i94visa", "2.5", 1)],
    # Records 1 and 6 left after the 3rd: on the 4th and the 10th.
    arrival_reports.visa_overstays: [("B2", 4, 3, 2, 2 / 3, 4.0), ("B1", 0, 0, 0, None, None)],
    weather.temperature_anomalies: [(*reading(1917, 1, 0, "Oslo", "Norway")[:1], "Oslo", "Norway", "42.59N", "71.05W", 9.0, 4.0)],
    weather.temperature_gap_fill: [
        (reading(year, month, 0)[0], city, country, "42.59N", "71.05W", filled)
        for year, month, city, country, filled in [
            (1910, 2, "Oslo", "Norway", 7 / 9), (1911, 2, "Oslo", "Norway", 7 / 9), (1920, 5, "Oslo", "Norway", None),
            (2013, 3, "Boston", "United States", 18.0),
        ]
    ],
    # Readings up to 2010 and the missing one do not count; Cambridge has no demographic row.
    weather.arrivals_with_climate_normals: [
        gold("ALBANIA", "BOSTON", "MA", MARCH_1, "Pleasure", 2, 100, 2.0, 2),
        gold("ALBANIA", "NEW YORK", "NY", MARCH_1, "Pleasure", 2, 200, None, 0),
        gold("BELGIUM", "NEW YORK", "NY", MARCH_1, "Pleasure", 1, 200, None, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_report(spark, worked, job):
    assert_same_rows(spark_rows(job(spark, worked)), EXPECTED[job])


# -- revised labels -----------------------------------------------------------------

REVISED = LABELS.replace("CAMBRIDGE", "BOSTON").replace("102 = 'BELGIUM'", "999 = 'CHAD'").replace("'NYC'", "'XXX' = 'NEW YORK, NY'\n  'NYC'")
MOVED = [
    gold("ALBANIA", "BOSTON", "MA", dt.date(2016, 4, 2), "Business", 0, 1),  # Cambridge is called Boston now
    gold("BELGIUM", "NEW YORK", "NY", MARCH_1, "Pleasure", 1, 0),  # 102 is unknown now
    gold("ALBANIA", "NEW YORK", "NY", MARCH_1, "Pleasure", 2, 3),  # record 7
    gold("CHAD", "NEW YORK", "NY", MARCH_1, "Pleasure", 0, 1),  # record 8
]


@pytest.fixture()
def layers(spark, worked):
    store = TableStore(spark, f"{storage_root(spark)}/worked-{uuid.uuid4().hex}")
    store.overwrite(raw.read_raw(spark, worked, raw.ARRIVALS), "bronze", "i94_immigration")
    bronze.write_lookups(store, raw.read_raw(spark, worked, raw.LABEL_FILES))
    store.overwrite(raw.read_raw(spark, worked, raw.CITY_DEMOGRAPHICS), "silver", "us_city_demographic")
    silver.write_silver_arrivals(store)
    refresh.write_layer(spark, worked, store, "gold")
    return store


def label_file(spark, text):
    return spark.createDataFrame([("labels.txt", text)], "path string, content string")


def test_revised_labels_move_counts(spark, layers):
    assert_same_rows(spark_rows(refresh.relabel_layers(layers, label_file(spark, REVISED))), MOVED)
    ports = {r.cicid: r.i94port_value for r in layers.read("silver", "i94_immigration").collect()}
    assert ports == {1: "BOSTON, MA", 2: "BOSTON, MA", 3: "NEW YORK, NY", 4: "NEW YORK, NY", 5: "BOSTON, MA", 7: "NEW YORK, NY", 8: "NEW YORK, NY"}


def test_equal_labels_leave_every_table_alone(spark, layers):
    tables = [("silver", "i94_immigration"), ("gold", "grouped_immigration_data"), ("bronze", "i94port")]
    before = [layers.current_path(*t) for t in tables]
    reordered = "/* I94 codes */\n" + ";".join(reversed(LABELS.strip().split(";"))) + ";"
    moved = refresh.relabel_layers(layers, label_file(spark, reordered))
    assert moved.collect() == [] and moved.columns[-2:] == ["count_before", "count_after"]
    assert [layers.current_path(*t) for t in tables] == before


def test_stopped_relabelling_is_done_when_repeated(spark, layers, monkeypatch):
    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "write_layer", stopped)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.relabel_layers(layers, label_file(spark, REVISED))
    assert_same_rows(spark_rows(refresh.relabel_layers(layers, label_file(spark, REVISED))), MOVED)


# -- files as delivered ----------------------------------------------------------------


def test_refresh_from_delivered_files(spark, worked, tmp_path):
    def write(name, sep, schema, rows):
        (tmp_path / name).mkdir()
        with open(tmp_path / name / "part.csv", "w", newline="") as out:
            csv.writer(out, delimiter=sep).writerows([schema.fieldNames(), *rows])

    raw.read_raw(spark, worked, raw.ARRIVALS).write.parquet(str(tmp_path / raw.ARRIVALS))
    (tmp_path / raw.LABEL_FILES).mkdir()
    (tmp_path / raw.LABEL_FILES / "labels.txt").write_text(LABELS)
    write(raw.CITY_DEMOGRAPHICS, ";", DEMOGRAPHICS, CITIES)
    write(raw.CITY_TEMPERATURES, ",", TEMPERATURES_RAW, [("2012-03-01T00:00:00Z", *reading(2012, 3, 3.0)[1:])])
    write(raw.AIRPORT_CODES, ",", AIRPORTS, [("KBOS", "large_airport", 'Logan, "Boston"', 20, "NA", "US", "US-MA", "Boston", "KBOS", "BOS", "BOS", "-71.0, 42.3")])
    assert_same_rows(
        spark_rows(refresh.delivered_files_refresh(spark, str(tmp_path))),
        [
            gold("ALBANIA", "BOSTON", "MA", MARCH_1, "Pleasure", 2, 100),
            gold("ALBANIA", "NEW YORK", "NY", MARCH_1, "Pleasure", 2, 200),
            gold("BELGIUM", "NEW YORK", "NY", MARCH_1, "Pleasure", 1, 200),
        ],
    )
    assert [r.name for r in TableStore.for_session(spark).read("bronze", "airport_codes").collect()] == ['Logan, "Boston"']
