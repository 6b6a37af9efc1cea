import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from slatehouse import Warehouse, build_session
from tests.messy_tables import generate_messy_tables, generate_sparse_tables
from tests.support import Action, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimizing compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        # A zone with daylight saving time exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Keep even small test datasets spread across several partitions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def actions(spark, monkeypatch):
    """Return a list that records an ``Action`` for every Parquet write and ``collect`` call."""
    recorded_actions = []
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_collect = dataframe_cls.collect

    def record_and_write(writer, path):
        recorded_actions.append(Action.of(writer._df, path))
        original_write(writer, path)

    def record_and_collect(df):
        recorded_actions.append(Action.of(df))
        return original_collect(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(dataframe_cls, "collect", record_and_collect)
    return recorded_actions


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=1))


@pytest.fixture(scope="session")
def sparse_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("sparse"), generate_sparse_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
