import os

import pytest

from holdshort.session import build_session
from holdshort.sources.table import Table
from tests.odd_data import write_edge_case_datasets


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def _get_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of the datasets with 20,000 flights."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the datasets with 2,000 flights."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Generate a directory of small datasets with many nulls, duplicates and dirty values."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_datasets(output_dir)
    return str(output_dir)


@pytest.fixture
def table(spark, tmp_path):
    """Return a handle to a table that does not exist yet."""
    return Table(spark, str(tmp_path / "table"))
