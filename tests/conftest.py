"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests import made_up

# The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
_QUICK_JVM = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session whose time zone has a DST transition within the data; this must not affect results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _QUICK_JVM)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "FATAL")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: two weeks of realistic traffic (about 40,000 passages) and 1,000 documents."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrise a test over the edge-case and sample data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def side_by_side() -> Iterator[Callable]:
    """Run all selected cases of a parametrised test in a thread pool, since one small job cannot saturate the cores."""
    futures: dict[str, Future] = {}
    pool = ThreadPoolExecutor(5)

    def run_concurrently(
        request: pytest.FixtureRequest, case_fn: Callable[..., None]
    ) -> None:
        if request.node.nodeid not in futures:
            for item in request.session.items:
                if item.function is request.function:
                    futures[item.nodeid] = pool.submit(case_fn, **item.callspec.params)
        futures[request.node.nodeid].result()

    yield run_concurrently
    pool.shutdown(cancel_futures=True)
