import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from saldo.session import materialize, create_session_builder
from saldo.sources.warehouse import Warehouse
from tests import odd_ledger


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a time zone with DST to expose unintended conversions of local timestamps.
        .config("spark.sql.session.timeZone", "Europe/Berlin")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


def _get_sample_dir(scale_factor):
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{base_dir}/sf{scale_factor}"


@pytest.fixture(scope="session")
def small_sample_dir():
    return _get_sample_dir("0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return _get_sample_dir("0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return _get_sample_dir("0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Return a directory of small tables in which nearly every row is an edge case."""
    return odd_ledger.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark, data_dir):
    """Run queries concurrently for the module's selected tests that use the ``result`` fixture."""
    queries = dict.fromkeys(
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )

    def run_query(query):
        return materialize(query(spark, data_dir))

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running_queries, query):
    return running_queries[query].result()
