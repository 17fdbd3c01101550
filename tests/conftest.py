from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session
from starmart.sources.scratch import ScratchSpace
from tests.awkward import generate_edge_case_rows
from tests.support import data_dir, get_executed_plan, settings, write_extract

# The tests run thousands of tiny jobs that gain nothing from JIT optimization, compression or
# Spark UI job history.
LOW_OVERHEAD_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.broadcast.compress": "false",
    "spark.shuffle.compress": "false",
    "spark.shuffle.checksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "starmart tests",
        {
            **LOW_OVERHEAD_SETTINGS,
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            # Use a large UTC offset with daylight saving time to expose time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_partitions(spark) -> Iterator[None]:
    """Simulate large data by disabling automatic broadcast joins and partition coalescing."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the executed plans of intermediate tables written to scratch storage in a test."""
    plans, original_store = [], ScratchSpace.store

    def capture_plan_and_store(scratch, df):
        if df.inputFiles():
            plans.append(get_executed_plan(df.select("*")))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchSpace, "store", capture_plan_and_store)
    return plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_extract(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_extract(tmp_path_factory.mktemp("empty"), {})
