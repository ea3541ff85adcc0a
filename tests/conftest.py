import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from statmill.session import build_session
from tests import hostile
from tests.support import FORCE_DISTRIBUTED_CONF, session_settings

# Each example is a full table and triggers a Spark job, so prefer a few large examples.
settings.register_profile(
    "spark",
    max_examples=12,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spread_out(spark):
    """Force small inputs through the code paths for large lookup tables and skewed keys."""
    with session_settings(spark, FORCE_DISTRIBUTED_CONF):
        yield


@pytest.fixture(params=["compact", "spread_out"])
def either_route(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "spread_out":
        request.getfixturevalue("spread_out")


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory):
    return hostile.write_tables(tmp_path_factory.mktemp("hostile"))


@pytest.fixture
def data_dir(tmp_path):
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
