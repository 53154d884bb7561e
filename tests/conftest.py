import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from strongroom.runtime import SLICE_ROWS_SETTING
from strongroom.session import session_builder
from strongroom.sources.store import Store
from tests.support import settings

_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        session_builder("strongroom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        # Tests run thousands of tiny jobs, too short for the optimizing JIT compiler to pay off.
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    # This zone has a DST transition within the test data (10 March 2024). Results must not change.
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def as_if_large() -> Iterator[None]:
    """Treat keys with a few dozen rows as hot, and disable automatic broadcast joins."""
    with settings(
        {SLICE_ROWS_SETTING: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default and the skew-handling query plans."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
