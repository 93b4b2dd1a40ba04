from __future__ import annotations

from random import Random

import pytest

from tests.support import spark_conf


@pytest.fixture
def random() -> Random:
    return Random(7)


@pytest.fixture
def scattered(spark):
    """Simulate large-scale execution: disable partition coalescing and auto-broadcast, and use tiny Arrow batches."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.shuffle.partitions": "5",
    }
    with spark_conf(spark, conf):
        yield
