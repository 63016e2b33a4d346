import os

import pytest
from pyspark.sql import SparkSession

from zonepulse.session import SESSION_SETTINGS


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder within TEST_DATA_DIR to run queries on",
    )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--dataset", "sf0.01")
    )


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
