import os
import sys
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

RAW_TABLES = (
    "arrivals", "label_files", "city_demographics", "city_temperatures", "airport_codes",
    "year_end_arrivals", "label_revisions", "city_census", "recent_temperatures",
)


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("layerkit")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("layerkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.layerkit.storage.root", str(root / "store"))
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def landing() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_landing() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_landing() -> str:
    return data_dir("odd")


def duck_views(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(landing):
    return duck_views(landing)


@pytest.fixture(scope="session")
def odd_duck(odd_landing):
    return duck_views(odd_landing)
