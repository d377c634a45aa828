import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from tests.support import LARGE_INPUT_CONF, configured
from tierwise.session import SHARED_FOLDER_CONF_KEY, build_session
from tierwise.storage.namespace import ScratchNamespace


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession shared by all tests, configured to retry failed tasks once."""
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny query plans, so the optimising JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SHARED_FOLDER_CONF_KEY, None):
        session.sparkContext.setCheckpointDir(str(temp_dir / "shared"))
    yield session
    ScratchNamespace.drop_all(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def namespace(spark):
    with ScratchNamespace(spark, "test") as scratch:
        yield scratch


@pytest.fixture
def configure(spark):
    """Provide a function that overrides a Spark setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(configured(spark, {name: value}))


@pytest.fixture
def as_if_huge(configure):
    for name, value in LARGE_INPUT_CONF.items():
        configure(name, value)


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test with both the small-input and the large-input query plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
