import os
from pathlib import Path

import pytest

from quadrel.session import build_session
from tests.awkward_tables import make_edge_case_tables
from tests.helpers import write_tables

TEST_SETTINGS = {
    # AQE would coalesce the small test data into one partition and hide cross-partition bugs.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    # Test queries are too short-lived to benefit from the optimising JIT compiler (C2).
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=512m"
    ),
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="data for the query tests: awkward, empty, a folder under TEST_DATA_DIR or an absolute path; repeatable",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables") or ["awkward", "sf0.001"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        4,
        TEST_SETTINGS
        | {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shared_tables() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(request.getfixturevalue("shared_tables") / request.param)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings, and restore the original values on teardown."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
