import os
from pathlib import Path

import pytest

from newsflow.plans.joins import BROADCAST_LIMIT_SETTING
from newsflow.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.builders import write_dataset


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving, far from Seoul, to expose results that depend on the session time zone.
    settings = {
        "spark.master": os.environ.get("TEST_SPARK_MASTER", "local[*]"),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "6g",
        "spark.stage.maxConsecutiveAttempts": "200",
    }
    session = build_session("newsflow-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """The folder that holds the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to run the tests on the sample datasets.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("samples") / "sf0.01")
    if request.param == "awkward":
        return request.getfixturevalue("awkward")
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def set_conf(spark):
    """Set Spark config values for one test. Use only for otherwise unset keys, as teardown unsets them."""
    keys = []

    def set_value(key: str, value: str) -> None:
        keys.append(key)
        spark.conf.set(key, value)

    yield set_value
    for key in keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(set_conf):
    """Disable broadcast joins and partition coalescing to exercise the query plans used for large tables."""
    set_conf(BROADCAST_LIMIT_SETTING, "-1")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
