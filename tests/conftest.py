from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfshift.session import local_session
from tests.made_up import make_dirty_warehouse


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        help="compare jobs with their SQL on this folder of TEST_DATA_DIR, and not on the damaged copy of sf0.01",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(8, settings={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict[str, str]], None]) -> None:
    """Force large-scale query plans on small data: many shuffle partitions and no automatic broadcast joins."""
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile(small: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    return make_dirty_warehouse(small, tmp_path_factory.mktemp("hostile"))
