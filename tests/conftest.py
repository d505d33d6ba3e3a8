import os

import pytest
from pyspark.sql import SparkSession

from tests.samples import generate_dirty_tables, write_exports
from trustlake import limits
from trustlake.session import build_session
from trustlake.sources.lakehouse import Lakehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.getActiveSession() or build_session(
        "trustlake-tests", spark_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """Return a session with very low size thresholds, so that small inputs exercise the large-table code paths.

    It also uses a time zone far from UTC. Neither change should affect any result.
    """
    session = spark.newSession()
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.session.timeZone": "Australia/Sydney",
        limits.TILE_ROWS.setting: 6,
        limits.DIRECT_PAIRS.setting: 0,
        limits.TASK_ROWS.setting: 40,
        limits.BROADCAST_BYTES.setting: 2000,
    }
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "cramped"])
def session(request: pytest.FixtureRequest) -> SparkSession:
    """Parametrize a test over the default and low-threshold sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("messy"), **generate_dirty_tables())
