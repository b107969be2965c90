"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from nearsay.session import build_session
from nearsay.settings import Setting

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "nearsay-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Without its native library, Hadoop spawns a process for every file it writes.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tables_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.01")


@pytest.fixture(scope="session")
def small_data_dir(tables_dir):
    return os.path.join(tables_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_data_dir(tables_dir):
    """Return the directory of edge-case tables, which contain nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(path := os.path.join(tables_dir, "odd")):
        pytest.skip("TEST_DATA_DIR holds no folder odd")
    return path


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Override size limits for one test so that small inputs exercise the large-input code paths."""
    overridden_keys = []

    def set_limit(setting: Setting, value: int):
        overridden_keys.append(setting.key)
        spark.conf.set(setting.key, str(value))

    yield set_limit
    for key in overridden_keys:
        spark.conf.unset(key)
