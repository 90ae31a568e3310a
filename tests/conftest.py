import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.session import build_session
from tests.awkward_site import generate_edge_case_tables
from tests.support import write_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # On tiny data, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "2g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.ui.retainedExecutions": "10",
        # Far from UTC, to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="module")
def side_by_side(request):
    """Yield a function that submits ``task`` to a thread pool for each selected parameter value.

    Jobs on tiny data leave most cores idle. Sharing the session also verifies that concurrent jobs
    do not interfere with each other.
    """
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_all(param_name: str, task) -> dict:
        tests = (
            item for item in request.session.items if item.module is request.module
        )
        values = (
            item.callspec.params[param_name]
            for item in tests
            if hasattr(item, "callspec")
        )
        return {value: pool.submit(task, value) for value in dict.fromkeys(values)}

    yield submit_all
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a data directory whose rows cover every boundary condition."""
    return write_site(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_site() -> str:
    """Return the path to four weeks of realistic traffic, enough to evaluate estimates and models."""
    data_root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR is not set"
    )
    return os.path.join(data_root, "sf0.01")
