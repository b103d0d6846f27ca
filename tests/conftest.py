import uuid

import pytest

from rosterlens.session import start_session
from tests.awkward_data import write_edge_case_tables
from tests.support import connect_duckdb, sample_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Keep small inputs in many partitions so that tests exercise partition boundaries.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", params=["sf0.01", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "awkward":
        return write_edge_case_tables(
            sample_folder("sf0.001"), tmp_path_factory.mktemp("awkward")
        )
    return sample_folder(request.param)


@pytest.fixture(scope="session")
def db(data_dir):
    return connect_duckdb(data_dir)


@pytest.fixture
def table_name(spark):
    """Return a factory for table names unique to the current test."""
    prefix = f"t{uuid.uuid4().hex[:10]}"
    return lambda name: f"{prefix}_{name}"


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
