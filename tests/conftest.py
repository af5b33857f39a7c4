import os
from pathlib import Path

import pytest

from tests.support.awkward_chain import generate_edge_case_data
from tests.support.tables import write_extracts
from tillhouse.jobs.tables import attach_extracts
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[4, 2]",  # Four cores, and one retry per failed task.
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Small Arrow batches force executor-side helpers to carry state across batches.
            "spark.sql.execution.arrow.maxRecordsPerBatch": "64",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_data(seed=1)
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    """Return an extracts directory, parametrized over the sample and edge-case datasets."""
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.001")


@pytest.fixture
def warehouse_with(spark, tmp_path):
    """Return a factory that builds a warehouse from the given rows, leaving other tables empty."""

    def build_warehouse(**tables):
        warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
        warehouse.apply(
            "attach", attach_extracts, write_extracts(tmp_path / "extracts", **tables)
        )
        return warehouse

    return build_warehouse


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
