import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from syllabase.scratch import CHECKPOINT_DIR_KEY
from syllabase.session import start_session
from syllabase.sources.warehouse import Warehouse
from tests.rough_input import generate_dirty_tables
from tests.support import write_landing_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = start_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={folder}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(folder / "tables"),
            # Use a time zone with daylight saving time to expose zone-dependent results.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR_KEY: str(folder / "shared"),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample():
    """A landing folder with realistic data volume and data quality issues."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough(tmp_path_factory):
    """A small landing folder consisting mostly of key collisions, duplicates and malformed rows."""
    return write_landing_tables(
        tmp_path_factory.mktemp("rough"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """A landing folder whose tables have no rows."""
    return write_landing_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="module")
def case_pool():
    pool = ThreadPoolExecutor(6)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def concurrently(request, case_pool):
    """Return a decorator that runs a parametrized test body for all selected cases concurrently.

    Spark jobs on small input are mostly idle, so this is several times faster. Each case still passes
    or fails independently. The body may use only its parameters and fixtures of a wider scope.
    """
    pool, futures = case_pool

    def run(test_body):
        if request.node not in futures:
            for case in request.session.items:
                if case.function is request.function:
                    futures[case] = pool.submit(test_body, **case.callspec.params)
        futures[request.node].result()

    return run
