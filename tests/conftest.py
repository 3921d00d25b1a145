import os

import duckdb
import pytest
from pyspark.sql import SparkSession

from tallydock.lake.store import Lake
from tallydock.operators import quotes, running
from tallydock.runtime.session import build_session
from tests.model.landing import LandingArea

# Thousands of tiny Spark jobs run faster with the JVM's optimizing compiler disabled.
_JAVA_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=600m -XX:+UseSerialGC -Xms1g"


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that jobs are compared on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    if active_session := SparkSession.getActiveSession():
        return active_session
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.icu.caseMappings.enabled": "false",
        # Use a zone with daylight saving time; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    _prune_hadoop_defaults(session)
    return session


def _prune_hadoop_defaults(session):
    """Unset Hadoop defaults for unused services, since the configuration is copied for every scan, task and file."""
    getattr(session._jvm, "org.apache.hadoop.mapred.JobConf")()
    hadoop_conf = session._jsc.hadoopConfiguration()
    unused_pattern = r"^(yarn|dfs|ha|ipc|ftp|net|nfs|hadoop\.(?!tmp)|mapreduce\.(?!file|input|output)|fs\.(s3a|azure|viewfs))"
    for key in list(hadoop_conf.getValByRegex(unused_pattern)):
        hadoop_conf.unset(key)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample(request):
    """Return the directory that contains the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def area(sample):
    return LandingArea(sample)


@pytest.fixture(scope="session")
def duck(sample):
    connection = duckdb.connect()
    for name in os.listdir(sample):
        connection.read_parquet(os.path.join(sample, name)).create_view(
            name.removesuffix(".parquet")
        )
    return connection


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the code paths for data too large to broadcast and files that span multiple blocks."""
    monkeypatch.setattr(running, "BLOCK_LINES", 4)
    monkeypatch.setattr(quotes, "FAN_IN", 3)
    spark.conf.set("spark.tallydock.broadcast.maxRows", "-1")
    yield
    spark.conf.unset("spark.tallydock.broadcast.maxRows")


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test twice: once with the default settings and once with ``as_if_huge``."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
    return request.param
