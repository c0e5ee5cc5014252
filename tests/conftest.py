"""Shared fixtures for the Spark session and test datasets."""

from threading import Event, Thread

import pytest

from eventmart.session import build_session
from eventmart.sources.workspace import Outputs
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import get_sample_tables_dir

SECONDS_BETWEEN_LOSSES, MAX_LOSSES = 0.3, 40


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a non-UTC time zone with DST, since results must not depend on the time zone."""
    settings = {
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("eventmart-tests", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return a dataset large enough to check statistical bounds and train meaningful models."""
    return get_sample_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def tables_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def outputs(tmp_path):
    return Outputs(str(tmp_path / "out"))


@pytest.fixture
def losing_work(spark):
    """Simulate executor loss by repeatedly dropping shuffle outputs and cached blocks while the test runs."""
    jsc = spark.sparkContext._jsc
    spark_env, stop_event = jsc.sc().env(), Event()

    def simulate_executor_loss() -> None:
        for _ in range(MAX_LOSSES):
            if stop_event.wait(SECONDS_BETWEEN_LOSSES):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    fault_injector = Thread(target=simulate_executor_loss)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
