import pytest

from epilake.session import session_settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture
def as_if_huge(spark):
    """Force large-input code paths on small data: no auto broadcast, no partition coalescing, small Arrow batches."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
    }
    with session_settings(spark, settings):
        yield
