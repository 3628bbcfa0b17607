import os
from pathlib import Path

import pytest

from plymill.session import build_session
from plymill.sources.files import Folder
from plymill.sources.warehouse import Warehouse
from tests.support import shrink_limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Allow two failures per task so that tests can trigger task retries.
    session = build_session("local[*,3]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples) -> str:
    return str(samples / "sf0.1")


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path))


@pytest.fixture
def warehouse(folder, tmp_path) -> Warehouse:
    return Warehouse(folder / "warehouse", prefix=f"{tmp_path.name}_")


@pytest.fixture
def tiny_limits(monkeypatch):
    shrink_limits(monkeypatch)
