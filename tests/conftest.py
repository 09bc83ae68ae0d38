from __future__ import annotations

import os

import pytest

from ratehouse.session import build_session
from ratehouse.sources.warehouse import Warehouse
from tests.awkward_tables import INPUT_TABLES, write_edge_case_tables
from tests.support import write_table


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with one that has a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("empty")
    for spec in INPUT_TABLES:
        write_table(path, spec, [])
    return str(path)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
