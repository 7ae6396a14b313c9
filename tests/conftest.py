"""Shared fixtures: a single Spark session, plus test datasets, lakes and warehouses."""

import os
from pathlib import Path

import pytest

from skyledger.session import build_session
from skyledger.sources.lake import FolderLake
from skyledger.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.samples import write_dataset
from tests.support import collect_sorted_tuples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Many machines have no UTF-8 locale, so results must not depend on one.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def ask(spark, tmp_path_factory):
    """Return a helper that runs a query on the given tables and collects the sorted rows.

    Pass column names to collect only those columns.
    """

    def run_query(query, *columns, **tables):
        data_dir = write_dataset(tmp_path_factory.mktemp("dataset"), **tables)
        return collect_sorted_tuples(query(spark, data_dir), *columns)

    return run_query


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark, "test")


@pytest.fixture
def lake_root(tmp_path):
    return tmp_path / "the lake"


@pytest.fixture
def lake(spark, lake_root):
    return FolderLake(spark, str(lake_root), tasks=2)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins to simulate data that is too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
