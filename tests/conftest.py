import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from wattfleet.catalog import Catalog
from wattfleet.scaling.limits import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from wattfleet.session import build_session
from wattfleet.standard import build_standard_catalog

pytest.register_assert_rewrite("tests.compare")

SMALL_LIMITS = {MAX_GROUP_ROWS.setting: "40", MAX_BROADCAST_ROWS.setting: "1"}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead outweighs the speedup for the many tiny jobs in the tests.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Use a time zone with DST to expose code that converts wall-clock timestamps via the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def catalog() -> Catalog:
    return build_standard_catalog()


@pytest.fixture
def small_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the row limits so that a few dozen rows trigger the query plans for very large groups."""
    for key, value in SMALL_LIMITS.items():
        spark.conf.set(key, value)
    yield
    for key in SMALL_LIMITS:
        spark.conf.unset(key)


@pytest.fixture(params=["direct", "split"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default limits and with ``small_limits``."""
    if request.param == "split":
        request.getfixturevalue("small_limits")


@pytest.fixture
def tasks_started(spark: SparkSession) -> Callable[[Callable[[], object]], int]:
    """Return a function that counts the Spark tasks an action runs, including file listing tasks."""

    def count_tasks(action: Callable[[], object]) -> int:
        sc = spark.sparkContext
        job_group = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(job_group)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(tracker.getStageInfo(stage).numTasks for stage in stages)

    return count_tasks
