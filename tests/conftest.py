from __future__ import annotations

import os
import re
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from ledgerhouse.operators.slicing import LARGE_GROUP_ROWS_SETTING
from ledgerhouse.session import build_session
from tests.banks import write_edge_case_dataset, write_bank_dataset
from tests.comparing import get_physical_plan

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    # A time zone with daylight saving, far from UTC, exposes any result that depends on the session time zone.
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["whole groups", "sliced groups"])
def any_slicing(request: pytest.FixtureRequest, spark: SparkSession) -> SparkSession:
    """Run the test with the default session, then with one that treats just a few rows as a large group."""
    return (
        low_slicing_threshold_spark(spark)
        if request.param == "sliced groups"
        else spark
    )


def low_slicing_threshold_spark(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set(LARGE_GROUP_ROWS_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def banks(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Map each bank dataset's name to its data directory."""
    test_data_dir = Path(os.environ["TEST_DATA_DIR"])
    generated_dir = tmp_path_factory.mktemp("banks")
    return {
        "small": str(test_data_dir / "sf0.001"),
        "medium": str(test_data_dir / "sf0.01"),
        "large": str(test_data_dir / "sf0.1"),
        "awkward": write_edge_case_dataset(generated_dir / "awkward"),
        "empty": write_bank_dataset(generated_dir / "empty"),
    }


@pytest.fixture(scope="module")
def started_cases(
    request: pytest.FixtureRequest, spark: SparkSession, banks: dict[str, str]
) -> Iterator[dict[str, Future]]:
    """Run a module's test cases concurrently, since scheduling overhead dominates small jobs."""

    def run_job(job, bank: str):
        session = (
            low_slicing_threshold_spark(spark)
            if bank == "awkward"
            else spark.newSession()
        )
        df = job(session, banks[bank])
        assert not re.search(
            "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoopJoin",
            get_physical_plan(df),
        )
        return df.toArrow()

    cases = [
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        case.nodeid: pool.submit(
            run_job, case.callspec.params["job"], case.callspec.params["bank"]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request: pytest.FixtureRequest, started_cases: dict[str, Future]):
    """Return the output of the test's ``job`` parameter on its ``bank`` dataset as an Arrow table.

    Also asserts that the job's physical plan has no Python UDFs, Cartesian products or nested loop joins.
    """
    return started_cases[request.node.nodeid].result()
