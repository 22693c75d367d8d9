import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from streamlearn.cli.ready_made import discover_builtin_jobs
from streamlearn.sources import parquet
from streamlearn.storage.locations import Location
from tests.dataset import Dataset
from tests.made_up_tables import write_synthetic_tables

SYNTHETIC = "made_up"
# Jobs are tested against each of these datasets: the synthetic tables, or a subdirectory of
# TEST_DATA_DIR. Set TEST_TABLES=sf0.01,sf0.1 for a longer run.
TABLE_SETS = os.environ.get("TEST_TABLES", f"{SYNTHETIC},sf0.001").split(",")
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        .config("spark.driver.extraJavaOptions", _FAST_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture
def settings(spark):
    """Override Spark session config for the duration of a test."""
    with ExitStack() as stack:

        def set_conf(name, value):
            stack.callback(spark.conf.set, name, spark.conf.get(name))
            spark.conf.set(name, value)

        yield set_conf


@pytest.fixture
def file_by_file(monkeypatch):
    """Limit every stream to one file per micro-batch."""
    monkeypatch.setattr(parquet, "_TRIGGER_BYTES_PER_CORE", 1)


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    return Dataset(write_synthetic_tables(tmp_path_factory.mktemp(SYNTHETIC)))


@pytest.fixture(scope="session", params=TABLE_SETS)
def data(request):
    if request.param == SYNTHETIC:
        return request.getfixturevalue(SYNTHETIC)
    return _load_external_dataset(request.param)


@pytest.fixture
def run(spark, data):
    """Run a built-in job on `data`, caching the result across tests."""
    return lambda job: _get_job_result(job, spark, data.path)


@cache
def _load_external_dataset(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the table set {name}", False
        )
    return Dataset(Path(os.environ["TEST_DATA_DIR"]) / name)


def _get_job_result(job, spark, data_dir):
    return _run_module_jobs(job.__module__, spark, data_dir)[job].result()


@cache
def _run_module_jobs(module, spark, data_dir):
    """Run a module's jobs concurrently, since jobs on small tables spend most time waiting."""
    jobs = [job for job in discover_builtin_jobs().values() if job.__module__ == module]
    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(job, spark, data_dir) for job in jobs}
