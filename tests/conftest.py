import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from logweir.session import build_session
from tests.odd_feeds import write_edge_case_feeds


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    """Provide the sample feeds, then small edge-case feeds with ties, nulls and boundary values."""
    if request.param == "sample":
        return sample_dir
    return write_edge_case_feeds(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_option(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def awkward_time_zone(configure: Callable[[str, str], None]) -> None:
    """Run tests at UTC+12:45 to catch time zone bugs, since all results are defined in UTC."""
    configure("spark.sql.session.timeZone", "Pacific/Chatham")
