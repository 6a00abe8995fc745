import os
from pathlib import Path

import pytest

from ledger_metrics import Settings, Store
from ledger_metrics.session import build_session

pytest.register_assert_rewrite("tests.compare", "tests.brute_force")

# The tests run thousands of tiny stages, so the JVM is tuned for startup time rather than throughput.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:MetaspaceSize=1g "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms3g -Xmn600m"
)
TEST_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": JVM_OPTIONS,
}


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that uses all cores and retries failed tasks once to mimic a cluster."""
    session = build_session("local[*,2]", TEST_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Create an empty store that treats every block as confirmed."""
    return Store(
        spark, str(tmp_path / "store"), Settings(consensus_depth=0, domain_depth=0)
    )
