import os

import pytest

from loadprint.operators import skew
from loadprint.session import build_session

pytest.register_assert_rewrite("tests.support")


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        "loadprint tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared").as_uri(),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Row counts are read from stage metrics, and Spark retains only 1,000 stages by default.
            "spark.ui.retainedStages": "100000",
            "spark.log.level": "ERROR",
            # Use a time zone with daylight saving to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Europe/Brussels",
        },
    )


@pytest.fixture(scope="session")
def data_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_data_dir("sf0.1")


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    """Treat every lookup table as too large to broadcast, as it would be for a large meter fleet."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
