import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.job_checks import submit_job_checks
from tests.messy_store import generate_messy_tables
from tests.plan_watch import install_plan_checks
from tests.support import make_purchase, write_tables
from tillwise.session import build_session
from tillwise.sources.storage import remove_scratch_folders


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as monkeypatch:
        install_plan_checks(monkeypatch)
        yield session
    remove_scratch_folders(session)


@pytest.fixture(scope="session")
def shuffling_spark(spark) -> SparkSession:
    """Return a session with auto-broadcast joins and partition coalescing disabled, to simulate a large cluster."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "This test needs the sample tables: set TEST_DATA_DIR to the folder that holds sf0.01.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session", autouse=True)
def job_outcomes(request, spark, shuffling_spark, messy_dir, tmp_path_factory):
    """Submit the selected end-to-end job checks up front so they run concurrently with the other tests."""
    one_line_dir = write_tables(
        tmp_path_factory.mktemp("one_line"), transaction_data=[make_purchase(1, 1, 1)]
    )
    datasets = {
        "messy_without_broadcasts": (shuffling_spark, messy_dir),
        "one_line": (spark.newSession(), one_line_dir),
    }
    if "TEST_DATA_DIR" in os.environ:
        datasets["sample"] = (spark.newSession(), request.getfixturevalue("sample_dir"))
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job"
    ]
    executor = ThreadPoolExecutor(3)
    futures = {}
    for dataset, (session, input_dir) in datasets.items():
        job_names = [
            case["name"] for case in selected_cases if case["store"] == dataset
        ]
        futures[dataset] = submit_job_checks(
            executor,
            session,
            job_names,
            input_dir,
            str(tmp_path_factory.mktemp("published")),
        )
    yield futures
    executor.shutdown(cancel_futures=True)
