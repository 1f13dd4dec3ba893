import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tierlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tierlake-tests-"))
    yield session


@pytest.fixture(scope="session")
def zone() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_zone() -> str:
    return os.path.join(data_root(), "odd")


def duck(zone_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["income_records", "density_records", "price_records", "price_reloads", "model_runs", "scored_rows"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{zone_dir}/{t}.parquet')")
    return con
