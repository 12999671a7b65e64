import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from statcube.operators.skew import MIN_HOT_ROWS_SETTING
from statcube.plans.registry import QUERIES
from statcube.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Tests run many short-lived code paths, so using only the C1 JIT compiler is fastest.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    spark_conf = {
        "spark.driver.extraJavaOptions": java_options,
        # Retry a failed task once, as a cluster would.
        "spark.master": "local[8,2]",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = local_session(**spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory containing sample data for every input table."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def hot_keys(spark):
    """Lower the hot-key threshold so that small inputs exercise the skew-handling plans."""
    spark.conf.set(MIN_HOT_ROWS_SETTING, "1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def finished_queries() -> dict:
    return {}


@pytest.fixture
def result_of(spark, request, finished_queries):
    """Return a function that fetches a query's result in a test parametrised by query ``name``.

    Planning dominates small queries, so the first case runs all selected queries concurrently.
    """
    test_func = request.function

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    def get_result(name: str, data_dir: str):
        if (test_func, name) not in finished_queries:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                for case_name in (case.callspec.params["name"] for case in cases):
                    finished_queries[test_func, case_name] = pool.submit(
                        run_query, case_name, data_dir
                    )
        return finished_queries.pop((test_func, name)).result()

    return get_result
