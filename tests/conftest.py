import os

import pytest

from tests import awkward
from tests.rows import collect_sorted
from tests.settings import unfriendly
from wakeline.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Limit Spark UI history, since thousands of tiny jobs would exhaust the default heap.
    retention_conf = {
        "spark.ui.retainedStages": "50",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8"} | retention_conf
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of realistic, medium-sized sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small edge-case tables, consisting mostly of ties, boundary values, nulls and duplicates."""
    return awkward.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward.generate_table_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def unfriendly_session(spark):
    with unfriendly(spark):
        yield


@pytest.fixture
def report(spark, tmp_path_factory):
    """Return a function that runs a report job on the given table rows and collects the sorted result."""
    return lambda job, **rows: collect_sorted(
        job(spark, awkward.write_tables(tmp_path_factory.mktemp("tables"), rows))
    )
