import os
from pathlib import Path
from threading import Event, Thread

import pytest

from chirplake.operators import groups
from chirplake.session import build_session
from chirplake.sources.lake import Lake
from chirplake.streaming.progress import Progress
from chirplake.workspace import Workspace

# The tests run thousands of tiny jobs whose runtime is dominated by code compilation.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=1g"

# Inject fewer failures than Spark's stage attempt limit, and use enough tasks that some start after a failure.
LOSSES = 3
TASKS = 24


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("tests", "local[*]", settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def lake(tmp_path):
    return Lake.under(str(tmp_path / "the lake"))


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"))


@pytest.fixture
def workspace(spark):
    return Workspace(spark, "test")


@pytest.fixture
def as_if_large(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for hot keys and large tables."""
    monkeypatch.setattr(groups, "ROWS_PER_SLICE", 4)
    monkeypatch.setattr(groups, "BROADCAST_ROWS", 8)


@pytest.fixture
def disturbed_stages(spark):
    """Drop all shuffle output and cached blocks during the first shuffle-read stages, and yield those stage IDs."""
    spark_env = spark._jsc.sc().env()
    tracker = spark.sparkContext.statusTracker()
    stop_event, affected_stage_ids = Event(), set()

    def inject_failures():
        while len(affected_stage_ids) < LOSSES and not stop_event.wait(0.01):
            active_stages = map(
                tracker.getStageInfo,
                set(tracker.getActiveStageIds()) - affected_stage_ids,
            )
            if stage := next(
                (stage for stage in active_stages if stage and stage.numTasks >= TASKS),
                None,
            ):
                affected_stage_ids.add(stage.stageId)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                for rdd_id in list(spark._jsc.getPersistentRDDs()):
                    spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = Thread(target=inject_failures)
    thread.start()
    yield affected_stage_ids
    stop_event.set()
    thread.join()


@pytest.fixture
def failing_session(spark, disturbed_stages):
    """Yield a session with enough tasks per stage to trigger fault injection, then assert that it was triggered."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", TASKS)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield session
    assert disturbed_stages
