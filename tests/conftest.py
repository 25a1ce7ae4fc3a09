import os
import time

import pytest

from tests.support.awkward import write_edge_case_tables
from tests.support.naive import Tables
from tests.support.settings import large_scale_plans
from trawline.session import build_session


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward",
        help="data sets on which every query is checked: folders under TEST_DATA_DIR, 'awkward' and 'empty'",
    )


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps are converted to the time zone of the Python process.
    os.environ["TZ"] = "UTC"
    time.tzset()
    spark_conf = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("trawline-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    write_edge_case_tables(tables_dir := tmp_path_factory.mktemp("awkward"), seed=2)
    return Tables(tables_dir)


@pytest.fixture
def at_scale(spark):
    """Force small test inputs to use the query plans intended for large datasets."""
    with large_scale_plans(spark):
        yield
