from pathlib import Path

import pytest

from tablemill import scratch
from tablemill.session import build_session
from tests.awkward_tables import write_edge_case_tables
from tests.support import LARGE_SCALE_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tablemill-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a zone with daylight saving time to expose code that depends on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    """Force small inputs through the salting and slicing code paths used for large inputs."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def own_scratch(tmp_path_factory, monkeypatch):
    """Redirect this test's scratch tables to an isolated directory and return its path."""
    folder = tmp_path_factory.mktemp("scratch")
    original_scratch_path = scratch.scratch_path
    monkeypatch.setattr(
        scratch,
        "scratch_path",
        lambda *args: str(folder / Path(original_scratch_path(*args)).name),
    )
    return folder


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    """Return a directory with small versions of all tables, containing nulls, duplicates, ties and extreme values."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)
