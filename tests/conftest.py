from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from skyledger.session import apply_defaults, build_session
from skyledger.sources.warehouse import Warehouse
from tests.builders import CLUSTER_LIKE_CONF

# Each example runs a Spark job over many cases, which is too slow for deadlines or shrinking.
settings.register_profile(
    "spark",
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
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "UTC",
            "spark.driver.memory": "6g",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            # Reduce class loading and plan rendering, which take much of the runtime of thousands of tiny jobs.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def cluster_like(spark):
    """Return a session that uses multiple partitions and shuffle joins even for small data."""
    session = apply_defaults(spark.newSession())
    for key, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def replica(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "replica")
