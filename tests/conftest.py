"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from riskloom.plans.workflow import run_stages
from riskloom.queries.features import SAMPLE_DOMAINS
from riskloom.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session options for one test and restore them afterwards."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def sample_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def tiny_dir():
    """Return the sample data directory with 400 labelled payments."""
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    """Return the sample data directory with 4,000 labelled payments."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory):
    """Return a directory containing the tiny dataset with edge-case values injected."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(tiny_dir), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def stages_dir(spark, awkward_dir, tmp_path_factory):
    """Run the first three stages on the edge-case tables and return the working directory."""
    work_dir = str(tmp_path_factory.mktemp("stages"))
    run_stages(
        spark,
        awkward_dir,
        work_dir,
        commercial_domains=SAMPLE_DOMAINS,
        stop_after="encoded",
    )
    return work_dir
