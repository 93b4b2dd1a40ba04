from __future__ import annotations

import os
from pathlib import Path

import pytest

from termwatch.session import create_local_session
from tests.awkward import write_edge_case_delivery
from tests.support import write_delivery


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests inspect query plans as text, so the plans must not be truncated.
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    session = create_local_session(8, conf=conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample deliveries sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> Path:
    """A sample dataset with 200 students."""
    return data_root / "sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> Path:
    """A sample dataset with 2,000 students."""
    return data_root / "sf0.01"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    """A synthetic dataset with nulls, duplicates, edge-case strings and skewed keys."""
    return write_edge_case_delivery(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    """A dataset whose tables are all empty."""
    return write_delivery(tmp_path_factory.mktemp("empty"))
