import os
from pathlib import Path

import pytest

from starloom.session import map_concurrently, session_builder
from starloom.sources.store import BUCKETS_CONFIG_KEY, Store
from tests.made_up_tables import write_edge_case_tables, write_empty_tables
from tests.support import assert_matches_sql

# The tests run thousands of tiny jobs, so query planning and compilation dominate the runtime.
SMALL_JOB_SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    BUCKETS_CONFIG_KEY: "3",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("starloom-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(map=SMALL_JOB_SPARK_CONF)
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # This time zone has DST transitions and once skipped a whole day; results must not depend on it.
        .config("spark.sql.session.timeZone", "Pacific/Apia")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder)
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request) -> str:
    """Parametrize a test over the sample, edge-case and empty dataset folders."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture
def check_on_every_folder(spark, sample_folder, awkward_folder, empty_folder):
    """Compare a query with its reference SQL on every dataset, concurrently to save time."""

    def check_query(query, sql, ordered=False, without=()):
        def check_folder(folder):
            assert_matches_sql(
                query(spark, folder).drop(*without), sql, folder, ordered=ordered
            )

        map_concurrently(
            spark, check_folder, [sample_folder, awkward_folder, empty_folder]
        )

    return check_query


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
