import os
from pathlib import Path

import pytest

from ownerline.session import session_builder
from tests.awkward import generate_edge_case_tables
from tests.support import Tables

DEFAULT_TABLES = ["awkward-1", "sf0.001"]
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:MaxNewSize=1g -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseTransparentHugePages"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="compare on these tables: a folder under TEST_DATA_DIR, 'empty', or 'awkward-<seed>'; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        datasets = metafunc.config.getoption("tables", None) or getattr(
            metafunc.module, "TABLES", DEFAULT_TABLES
        )
        metafunc.parametrize("tables", datasets, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Daylight saving and a half-hour offset expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    # Allow one retry per task to mimic a cluster.
    session = (
        session_builder("ownerline-tests")
        .master("local[*, 2]")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> Tables:
    kind, _, seed = request.param.partition("-")
    if kind in ("awkward", "empty"):
        return Tables.write(
            tmp_path_factory.mktemp(kind),
            **(generate_edge_case_tables(int(seed)) if seed else {})
        )
    return Tables(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def medium_tables(data_root) -> Tables:
    return Tables(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(data_root) -> Tables:
    return Tables(data_root / "sf0.1")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_conf = {}

    def set_conf(overrides: dict):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)
